"""Which rows the declared keys allow.

A row is accepted if it breaks none of its table's constraints, given the rows
accepted in the tables that it refers to.  So tables are judged in the order of
their foreign keys, and a rejected patient takes along their appointments, the
screenings of those and their follow-ups.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.schema import PRIMARY_KEYS, RAW_SCHEMAS
from ..sources.store import materialize
from .quality import FOREIGN_KEYS, NOT_NULL, UNIQUE
from .sql_fragments import CURRENT_APPOINTMENT_CTE


def dependency_levels() -> list[list[str]]:
    """The tables in groups, each referring only to tables of earlier groups."""
    levels: list[list[str]] = []
    judged: set[str] = set()
    while len(judged) < len(RAW_SCHEMAS):
        ready = [t for t in RAW_SCHEMAS if t not in judged and all(parent in judged for _, parent in FOREIGN_KEYS.get(t, ()))]
        levels.append(ready)
        judged |= set(ready)
    return levels


def _mark_repeated(rows: DataFrame, key: str) -> DataFrame:
    """Adds ``repeated``: true for all but one of the rows that share a key, the smallest by their columns in order.

    Copies are counted before they meet, so a key with very many rows is no burden.
    """
    several = materialize(rows.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key))
    if several.isEmpty():
        return rows.withColumn("repeated", F.lit(False))
    whole = F.struct(*rows.columns)
    different = rows.join(several, key, "left_semi").select(*rows.columns).groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    smallest = different.groupBy(F.col(key).alias("shared_key")).agg(F.min(whole).alias("smallest"))
    each = different.join(smallest, F.col(key) == F.col("shared_key")).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    kept = whole.eqNullSafe(F.col("smallest")) & (F.col("copy") == 1)
    alone = rows.join(several, key, "left_anti").select(*rows.columns, F.lit(False).alias("repeated"))
    return alone.union(each.select(*rows.columns, (~kept).alias("repeated")))


def judge_rows(rows: DataFrame, table: str, accepted: Mapping[str, DataFrame]) -> DataFrame:
    """``rows`` of a table with ``reasons``: the names of the constraints that each one breaks, ascending.

    ``accepted`` holds the accepted rows of the tables that this one refers to.  Of rows
    that share a unique value, the one with the lowest primary key has it rightly.  A
    null value breaks only its not-null constraint.
    """
    key, columns = PRIMARY_KEYS[table], rows.columns
    judged = _mark_repeated(rows, key)
    broken = [(F.col(key).isNull() | F.col("repeated"), "pk")]
    broken += [(F.col(c).isNull(), f"nn_{c}") for c in NOT_NULL.get(table, ())]
    for c in UNIQUE.get(table, ()):
        owners = rows.groupBy(F.col(c).alias(f"shared_{c}")).agg(F.min(key).alias(f"owner_{c}"), F.count("*").alias("n")).where("n > 1").drop("n")
        judged = judged.join(owners, F.col(c) == F.col(f"shared_{c}"), "left")
        broken.append((F.col(key) > F.col(f"owner_{c}"), f"uq_{c}"))
    for c, parent in FOREIGN_KEYS.get(table, ()):
        judged = judged.join(accepted[parent].select(F.col(PRIMARY_KEYS[parent]).alias(f"parent_{c}")), F.col(c) == F.col(f"parent_{c}"), "left")
        broken.append((F.col(c).isNotNull() & F.col(f"parent_{c}").isNull(), f"fk_{c}"))
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(is_broken, name) for is_broken, name in broken])))
    return judged.select(*columns, reasons.alias("reasons"))


def _quarantined_rows_sql() -> str:
    parts = [CURRENT_APPOINTMENT_CTE]
    for table in (t for level in dependency_levels() for t in level):
        key = PRIMARY_KEYS[table]
        columns = ", ".join(f"{f.name} NULLS FIRST" for f in RAW_SCHEMAS[table].fields)
        broken = [(f"{key} IS NULL OR row_number() OVER (PARTITION BY {key} ORDER BY {columns}) > 1", "pk")]
        broken += [(f"{c} IS NULL", f"nn_{c}") for c in NOT_NULL.get(table, ())]
        broken += [(f"{c} IS NOT NULL AND {key} > min({key}) OVER (PARTITION BY {c})", f"uq_{c}") for c in UNIQUE.get(table, ())]
        broken += [
            (f"{c} IS NOT NULL AND {c} NOT IN (SELECT {PRIMARY_KEYS[parent]} FROM judged_{parent} WHERE len(reasons) = 0)", f"fk_{c}")
            for c, parent in FOREIGN_KEYS.get(table, ())
        ]
        cases = ", ".join(f"CASE WHEN {condition} THEN '{name}' END" for condition, name in broken)
        source = "current_appointment" if table == "appointment" else table
        parts.append(f"judged_{table} AS (SELECT {key} AS id, {key}, list_sort(list_filter([{cases}], lambda x: x IS NOT NULL)) AS reasons FROM {source})")
    rejected = " UNION ALL ".join(f"SELECT '{t}' AS \"table\", id, reasons FROM judged_{t} WHERE len(reasons) > 0" for t in RAW_SCHEMAS)
    return f"WITH {', '.join(parts)} {rejected}"


QUARANTINED_ROWS_SQL = _quarantined_rows_sql()
