"""Data-quality audits of the raw extracts.  They report and never alter rows.

Each audit reads a table once: the row checks of a table are one aggregation
of conditional counts, unpivoted into ``(table, check, n_violations)`` rows;
foreign keys are checked by left-joining each child table to the distinct
keys of its parents (no fan-out, since parent keys are made distinct) and
counting the misses in the same aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import exact_age, parse_date
from ..functions.ratios import count_where, rounded_ratio
from ..sources.schema import PRIMARY_KEYS, RAW_SCHEMAS
from .current import current_appointments
from .sql_fragments import CURRENT_APPOINTMENT_CTE, sql_date, sql_rounded_pct

DEFAULT_AS_OF = "2025-06-01"

# Closed domains of the categorical columns (exact, case-sensitive text).
STATUS_DOMAIN = ("Completed", "No-Show", "Cancelled", "Scheduled")
GENDER_DOMAIN = ("F", "M", "O")
RESULT_DOMAIN = ("Negative", "Positive", "Inconclusive", "Abnormal")

QA_TABLES = ("patient", "appointment", "screening", "follow_up")


def as_check_rows(aggregated: DataFrame, table: str, checks: Sequence[str]) -> DataFrame:
    """``(table, check, n_violations)`` rows from a one-row frame of counts."""
    return _as_rows(aggregated, table, checks)


def _as_rows(aggregated: DataFrame, table: str, checks: Sequence[str], name_col: str = "check") -> DataFrame:
    """Unpivot a one-row frame of counts into ``(table, <name_col>, n_violations)`` rows."""
    return aggregated.select(
        F.lit(table).alias("table"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias(name_col), F.col(c).cast("long").alias("n_violations"))
                    for c in checks
                ]
            )
        ).alias("_r"),
    ).select("table", f"_r.{name_col}", "_r.n_violations")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _is_outside(col: str, domain: Sequence[str]) -> F.Column:
    return ~F.col(col).isin(*domain)


# Ordered check names per audited table.
CHECKS: dict[str, tuple[str, ...]] = {
    "patient": ("null_date_of_birth", "invalid_gender", "under_18", "over_100"),
    "appointment": ("invalid_status", "null_scheduled_date", "negative_lead_time"),
    "screening": ("invalid_result", "null_screening_date", "duplicate_appointment_id"),
    "follow_up": ("duplicate_screening_id", "null_follow_up_date"),
}
# Duplicate checks: table -> (check name, key column); rows minus distinct keys.
DUPLICATE_CHECKS: dict[str, tuple[str, str]] = {
    "screening": ("duplicate_appointment_id", "appointment_id"),
    "follow_up": ("duplicate_screening_id", "screening_id"),
}


def row_checks(table: str, as_of: str = DEFAULT_AS_OF) -> dict[str, F.Column]:
    """Per-row defect conditions of a table (duplicate checks excluded)."""
    if table == "patient":
        age = exact_age(parse_date("date_of_birth"), F.lit(as_of).cast("date"))
        return {
            "null_date_of_birth": F.col("date_of_birth").isNull(),
            "invalid_gender": F.col("gender").isNotNull() & _is_outside("gender", GENDER_DOMAIN),
            "under_18": age < 18,
            "over_100": age > 100,
        }
    if table == "appointment":
        return {
            "invalid_status": F.col("status").isNull() | _is_outside("status", STATUS_DOMAIN),
            "null_scheduled_date": F.col("scheduled_date").isNull(),
            "negative_lead_time": F.col("lead_time_days") < 0,
        }
    if table == "screening":
        return {
            "invalid_result": F.col("result").isNotNull() & _is_outside("result", RESULT_DOMAIN),
            "null_screening_date": F.col("screening_date").isNull(),
        }
    if table == "follow_up":
        return {"null_follow_up_date": F.col("follow_up_date").isNull()}
    raise KeyError(table)


def row_check_counts(table: str, as_of: str = DEFAULT_AS_OF) -> list[F.Column]:
    """The number of rows with each defect of :func:`row_checks`, as aggregates named for it."""
    return [count_where(cond).alias(name) for name, cond in row_checks(table, as_of).items()]


def table_check_counts(df: DataFrame, table: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row of defect counts of one table; one aggregation, one scan."""
    aggs = row_check_counts(table, as_of)
    if table in DUPLICATE_CHECKS:
        name, key = DUPLICATE_CHECKS[table]
        aggs.append((F.count(F.lit(1)) - F.count_distinct(key)).alias(name))
    return df.agg(*aggs)


def validation_counts(tables: Mapping[str, DataFrame], as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Twelve row-level defect counts over the raw tables, zeros included."""
    return _union(
        [_as_rows(table_check_counts(tables[t], t, as_of), t, list(CHECKS[t])) for t in QA_TABLES]
    )


def _sql_age(expr: str) -> str:
    return f"(date_diff('day', {sql_date(expr)}, DATE '{DEFAULT_AS_OF}') / 365.25)"


VALIDATION_COUNTS_SQL = f"""
SELECT 'patient' AS "table", c AS "check", CAST(n AS BIGINT) AS n_violations FROM (
    SELECT count(*) FILTER (WHERE date_of_birth IS NULL) AS null_date_of_birth,
           count(*) FILTER (WHERE gender IS NOT NULL AND gender NOT IN ('F', 'M', 'O')) AS invalid_gender,
           count(*) FILTER (WHERE {_sql_age("date_of_birth")} < 18) AS under_18,
           count(*) FILTER (WHERE {_sql_age("date_of_birth")} > 100) AS over_100
    FROM patient
) UNPIVOT (n FOR c IN (null_date_of_birth, invalid_gender, under_18, over_100))
UNION ALL
SELECT 'appointment', c, CAST(n AS BIGINT) FROM (
    SELECT count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Completed', 'No-Show', 'Cancelled', 'Scheduled'))
               AS invalid_status,
           count(*) FILTER (WHERE scheduled_date IS NULL) AS null_scheduled_date,
           count(*) FILTER (WHERE lead_time_days < 0) AS negative_lead_time
    FROM appointment
) UNPIVOT (n FOR c IN (invalid_status, null_scheduled_date, negative_lead_time))
UNION ALL
SELECT 'screening', c, CAST(n AS BIGINT) FROM (
    SELECT count(*) FILTER (WHERE result IS NOT NULL AND result NOT IN ('Negative', 'Positive', 'Inconclusive',
                                                                        'Abnormal')) AS invalid_result,
           count(*) FILTER (WHERE screening_date IS NULL) AS null_screening_date,
           count(*) - count(DISTINCT appointment_id) AS duplicate_appointment_id
    FROM screening
) UNPIVOT (n FOR c IN (invalid_result, null_screening_date, duplicate_appointment_id))
UNION ALL
SELECT 'follow_up', c, CAST(n AS BIGINT) FROM (
    SELECT count(*) - count(DISTINCT screening_id) AS duplicate_screening_id,
           count(*) FILTER (WHERE follow_up_date IS NULL) AS null_follow_up_date
    FROM follow_up
) UNPIVOT (n FOR c IN (duplicate_screening_id, null_follow_up_date))
"""


def missingness_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null percentage of every column that has a null, highest first; empty when none."""
    parts = []
    for table in RAW_SCHEMAS:
        df = tables[table]
        cols = df.columns
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in cols]
        )
        rows = counts.select(
            "_rows",
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("present")) for c in cols])
            ).alias("_r"),
        )
        parts.append(
            rows.select(
                F.lit(table).alias("table"),
                F.col("_r.column").alias("column"),
                (F.col("_rows") - F.col("_r.present")).alias("nulls"),
                "_rows",
            )
        )
    all_cols = _union(parts)
    return (
        all_cols.where(F.col("nulls") > 0)
        .select("table", "column", rounded_ratio(F.col("nulls"), F.col("_rows")).alias("pct_missing"))
        .orderBy(F.col("pct_missing").desc(), "table", "column")
    )


def missingness_sql(columns: Mapping[str, Sequence[str]]) -> str:
    """Reference SQL for :func:`missingness_report` over the given table columns."""
    parts = []
    for table, cols in columns.items():
        for c in cols:
            parts.append(
                f"SELECT '{table}' AS \"table\", '{c}' AS \"column\", count(*) AS n, "
                f"count(*) - count({c}) AS nulls FROM {table}"
            )
    return (
        "SELECT \"table\", \"column\", "
        + sql_rounded_pct("nulls", "n")
        + " AS pct_missing FROM ("
        + " UNION ALL ".join(parts)
        + ') WHERE nulls > 0 ORDER BY pct_missing DESC, "table", "column"'
    )


MISSINGNESS_REPORT_SQL = missingness_sql({t: [f.name for f in s.fields] for t, s in RAW_SCHEMAS.items()})

# (child table, child column, parent table, parent column) along the care chain.
ORPHAN_CHAIN: tuple[tuple[str, str, str, str], ...] = (
    ("appointment", "patient_id", "patient", "patient_id"),
    ("screening", "appointment_id", "appointment", "appointment_id"),
    ("follow_up", "screening_id", "screening", "screening_id"),
)


def referential_integrity_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct orphan keys per link of the chain; a null key counts as one orphan key."""
    parts = []
    for child, col, parent, pcol in ORPHAN_CHAIN:
        keys = tables[child].select(F.col(col).alias("k")).distinct()
        parents = tables[parent].select(F.col(pcol).alias("k")).distinct()
        # A null key equals nothing, so it survives the anti join as one orphan key.
        orphans = keys.join(parents, "k", "left_anti")
        parts.append(
            orphans.agg(F.count(F.lit(1)).alias("n_orphan_keys")).select(
                F.lit(child).alias("child"), F.lit(col).alias("column"), "n_orphan_keys"
            )
        )
    return _union(parts)


REFERENTIAL_INTEGRITY_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{child}' AS child, '{col}' AS \"column\", count(*) AS n_orphan_keys FROM "
    f"(SELECT DISTINCT {col} AS k FROM {child}) c WHERE c.k IS NULL OR c.k NOT IN "
    f"(SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)"
    for child, col, parent, pcol in ORPHAN_CHAIN
)

# Declared NOT NULL columns (beyond the primary keys) per table.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "insurance_type": ("plan_name", "coverage_type"),
    "hospital": ("hospital_name", "type"),
    "screening_type": ("screening_name",),
    "clinic_location": ("hospital_id",),
    "provider": ("hospital_id",),
    "patient": ("insurance_plan_id",),
    "appointment": ("patient_id", "insurance_plan_id", "location_id", "provider_id", "screening_type_id", "status"),
    "screening": ("appointment_id",),
    "follow_up": ("screening_id",),
}
# Declared UNIQUE columns beyond the primary keys.
UNIQUE: dict[str, tuple[str, ...]] = {
    "insurance_type": ("plan_name",),
    "screening": ("appointment_id",),
    "follow_up": ("screening_id",),
}
# Declared foreign keys: table -> ((column, parent table), ...); parents are keyed by their primary key.
FOREIGN_KEYS: dict[str, tuple[tuple[str, str], ...]] = {
    "patient": (("insurance_plan_id", "insurance_type"),),
    "clinic_location": (("hospital_id", "hospital"),),
    "provider": (("hospital_id", "hospital"),),
    "appointment": (
        ("patient_id", "patient"),
        ("insurance_plan_id", "insurance_type"),
        ("location_id", "clinic_location"),
        ("provider_id", "provider"),
        ("screening_type_id", "screening_type"),
    ),
    "screening": (("appointment_id", "appointment"),),
    "follow_up": (("screening_id", "screening"),),
}


def _missing_parents(source: Mapping[str, DataFrame]) -> DataFrame:
    """Rows whose foreign key has no parent, counted per constraint: ``table``, ``constraint``, ``n_violations``.

    Rows are counted per constraint and key value first, so a key that many rows
    share is one row in the only join, which serves all constraints at once.
    """
    zero = F.lit(0).cast("long")
    used, known, declared = [], [], []
    for table in FOREIGN_KEYS:
        keys = [(f"fk_{col}", F.col(col), zero, parent, F.col(PRIMARY_KEYS[parent]), zero) for col, parent in FOREIGN_KEYS[table]]
        if table == "appointment":
            pair = (F.col("patient_id"), F.col("insurance_plan_id"))
            keys.append(("fk_patient_plan", *pair, "patient", *pair))
        named = [F.struct(F.lit(name).alias("constraint"), key.alias("key"), also.alias("also")) for name, key, also, *_ in keys]
        used.append(source[table].select(F.lit(table).alias("table"), F.explode(F.array(*named)).alias("k")).select("table", "k.*"))
        for name, _, _, parent, key, also in keys:
            known.append(source[parent].select(F.lit(table).alias("table"), F.lit(name).alias("constraint"), key.alias("key"), also.alias("also")))
            declared.append((table, name))
    # A null key breaks only its not-null constraint, but a pair with a null matches no parent.
    rows = _union(used).where("key is not null or constraint = 'fk_patient_plan'")
    counted = rows.groupBy("table", "constraint", "key", "also").agg(F.count("*").alias("n"))
    orphans = counted.join(_union(known), ["table", "constraint", "key", "also"], "left_anti")
    sums = orphans.agg(*[
        F.coalesce(F.sum(F.when((F.col("table") == t) & (F.col("constraint") == c), F.col("n"))), zero).alias(f"{t}.{c}") for t, c in declared
    ])
    each = [F.struct(F.lit(t).alias("table"), F.lit(c).alias("constraint"), F.col(f"`{t}.{c}`").alias("n_violations")) for t, c in declared]
    return sums.select(F.inline(F.array(*each)))


def audit_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violations of every declared primary, unique, not-null and foreign key, zeros included.

    The appointment table is audited as current rows (latest version per id).
    """
    source = {t: (current_appointments(tables[t]) if t == "appointment" else tables[t]) for t in RAW_SCHEMAS}
    parts = []
    for table in RAW_SCHEMAS:
        pk = PRIMARY_KEYS[table]
        checks = {"pk": count_where(F.col(pk).isNull()) + F.count(pk) - F.count_distinct(pk)}
        checks |= {f"uq_{col}": F.count(col) - F.count_distinct(col) for col in UNIQUE.get(table, ())}
        checks |= {f"nn_{col}": count_where(F.col(col).isNull()) for col in NOT_NULL.get(table, ())}
        aggregated = source[table].agg(*[count.alias(name) for name, count in checks.items()])
        parts.append(_as_rows(aggregated, table, list(checks), name_col="constraint"))
    return _union([*parts, _missing_parents(source)])


def audit_constraints_sql() -> str:
    """Reference SQL for :func:`audit_constraints`."""
    parts = []
    for table in RAW_SCHEMAS:
        src = "current_appointment" if table == "appointment" else table
        pk = PRIMARY_KEYS[table]
        checks = [("pk", f"count(*) FILTER (WHERE {pk} IS NULL) + count({pk}) - count(DISTINCT {pk})")]
        for col in UNIQUE.get(table, ()):
            checks.append((f"uq_{col}", f"count({col}) - count(DISTINCT {col})"))
        for col in NOT_NULL.get(table, ()):
            checks.append((f"nn_{col}", f"count(*) FILTER (WHERE {col} IS NULL)"))
        for col, parent in FOREIGN_KEYS.get(table, ()):
            ppk = PRIMARY_KEYS[parent]
            checks.append(
                (f"fk_{col}", f"count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN "
                 f"(SELECT {ppk} FROM {parent} WHERE {ppk} IS NOT NULL))")
            )
        if table == "appointment":
            checks.append(
                ("fk_patient_plan", "count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM patient p WHERE "
                 "p.patient_id = t.patient_id AND p.insurance_plan_id = t.insurance_plan_id))")
            )
        for name, expr in checks:
            parts.append(
                f"SELECT '{table}' AS \"table\", '{name}' AS \"constraint\", CAST({expr} AS BIGINT) AS n_violations "
                f"FROM {src} t"
            )
    return f"WITH {CURRENT_APPOINTMENT_CTE} " + " UNION ALL ".join(parts)


AUDIT_CONSTRAINTS_SQL = audit_constraints_sql()


def row_counts(tables: Mapping[str, DataFrame], names: Sequence[str] = QA_TABLES) -> DataFrame:
    """``(table, n_rows)`` raw row counts."""
    return _union(
        [tables[t].agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(t).alias("table"), "n_rows") for t in names]
    )


def qa_summary(tables: Mapping[str, DataFrame], as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """PASS or WARN per audited table, with the sorted names of its non-zero checks.

    At most four checks per table are collected, so the arrays are bounded.
    """
    issues = (
        validation_counts(tables, as_of)
        .groupBy("table")
        .agg(F.sort_array(F.collect_list(F.when(F.col("n_violations") > 0, F.col("check")))).alias("issues"))
    )
    return (
        row_counts(tables)
        .join(issues, "table", "left")
        .select(
            "table",
            "n_rows",
            F.when(F.size("issues") == 0, "PASS").otherwise("WARN").alias("status"),
            "issues",
        )
    )


QA_SUMMARY_SQL = f"""
WITH v AS ({VALIDATION_COUNTS_SQL}),
i AS (SELECT "table", list_sort(list("check") FILTER (WHERE n_violations > 0)) AS issues FROM v GROUP BY "table"),
n AS (
    SELECT 'patient' AS "table", count(*) AS n_rows FROM patient
    UNION ALL SELECT 'appointment', count(*) FROM appointment
    UNION ALL SELECT 'screening', count(*) FROM screening
    UNION ALL SELECT 'follow_up', count(*) FROM follow_up
)
SELECT n."table", n.n_rows, CASE WHEN len(coalesce(i.issues, [])) = 0 THEN 'PASS' ELSE 'WARN' END AS status,
       coalesce(i.issues, []) AS issues
FROM n LEFT JOIN i ON i."table" = n."table"
"""


def _validate(df: DataFrame, table: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return as_check_rows(table_check_counts(df, table, as_of), table, CHECKS[table])


def validate_patients(patient: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Patient checks: null birth date, gender outside F/M/O, under 18, over 100 at ``as_of``."""
    return _validate(patient, "patient", as_of)


def validate_appointments(appointment: DataFrame) -> DataFrame:
    """Appointment checks: status outside the domain (null included), null date, negative lead time."""
    return _validate(appointment, "appointment")


def validate_screenings(screening: DataFrame) -> DataFrame:
    """Screening checks: result outside the domain, null date, surplus rows per appointment."""
    return _validate(screening, "screening")


def validate_follow_ups(follow_up: DataFrame) -> DataFrame:
    """Follow-up checks: surplus rows per screening, null date."""
    return _validate(follow_up, "follow_up")
