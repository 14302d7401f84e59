"""Conform arbitrary extracts to the declared schemas.

A value that does not fit its column's declared type or length becomes null
instead of failing the job; declared columns the input lacks are filled with
their declared defaults: an appointment's status is 'Scheduled', audit
timestamps are the load time, everything else is null.  Extra input columns are
dropped, rows never.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_date
from .schema import DATE_COLUMNS, RAW_SCHEMAS, typed_schema

# Declared column defaults (beyond null).
DEFAULTS = {("appointment", "status"): "Scheduled"}
AUDIT_COLUMNS = ("created_at", "updated_at")

# Declared lengths of text columns in characters; other text has none.
MAX_LENGTHS = {
    1: ("gender",),
    2: ("state",),
    10: ("zip_code",),
    20: ("status", "result", "phone_number"),
    50: ("coverage_type", "type", "screening_modality", "first_name", "last_name", "ethnicity", "education_level", "outcome"),
    80: ("facility_type", "specialty"),
    100: ("plan_name", "screening_name", "city", "provider_name", "email", "action_taken"),
    150: ("address", "hospital_name"),
    255: ("description",),
}
_LENGTH_OF = {column: length for length, columns in MAX_LENGTHS.items() for column in columns}


def _fitted(table: str, column: str, typed: bool) -> Column:
    """A column's values as declared, null where they don't fit."""
    if typed and column in DATE_COLUMNS.get(table, ()):
        return parse_date(F.col(column).cast("string"))
    value = F.col(column).try_cast(RAW_SCHEMAS[table][column].dataType)
    return F.when(F.length(value) <= _LENGTH_OF[column], value) if column in _LENGTH_OF else value


def conform_schema(df: DataFrame, table: str, load_time: dt.datetime | None = None, typed: bool = False) -> DataFrame:
    """``df`` with exactly the declared columns of ``table``, in order, with declared types.

    With ``typed`` the date text columns are parsed to dates (the ingested
    form); otherwise they stay text (the raw extract form).
    """
    schema = typed_schema(table) if typed else RAW_SCHEMAS[table]
    stamp = F.lit(load_time or dt.datetime.now().replace(microsecond=0)).cast("timestamp_ntz")
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            expr = _fitted(table, field.name, typed)
        elif (table, field.name) in DEFAULTS:
            expr = F.lit(DEFAULTS[(table, field.name)])
        elif field.name in AUDIT_COLUMNS:
            expr = stamp
        else:
            expr = F.lit(None)
        cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def conforming_report(df: DataFrame, table: str) -> DataFrame:
    """Per declared column: the table's rows, whether ``df`` lacks the column, and how many values don't fit.

    Values are judged by the ingested form, in which dates are dates.
    """
    names = RAW_SCHEMAS[table].fieldNames()
    rejected = {c: F.count_if(F.col(c).isNotNull() & _fitted(table, c, True).isNull()) for c in names if c in df.columns}
    counts = df.agg(F.count("*").alias("n_rows"), *[n.alias(f"rejected_{c}") for c, n in rejected.items()])
    each = [
        F.struct(
            F.lit(table).alias("table"), F.lit(c).alias("column"), F.col("n_rows"), F.lit(c not in rejected).alias("was_absent"),
            (F.col(f"rejected_{c}") if c in rejected else F.lit(0).cast("long")).alias("n_rejected"),
        )
        for c in names
    ]
    return counts.select(F.inline(F.array(*each)))
