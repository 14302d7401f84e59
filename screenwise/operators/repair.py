"""Repairs stray spellings of categories, so that no row drops out of the rates that count them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Allowed values per table and column, and other words for them.
DOMAINS = {
    ("patient", "gender"): ("F", "M", "O"),
    ("appointment", "status"): ("Completed", "No-Show", "Cancelled", "Scheduled"),
    ("screening", "result"): ("Negative", "Positive", "Inconclusive", "Abnormal"),
}
SYNONYMS = {("patient", "gender"): {"female": "F", "male": "M", "other": "O", "non-binary": "O"}}
STATE = ("clinic_location", "state")
REPAIRED_COLUMNS = (*DOMAINS, STATE)


def _folded(value: Column) -> Column:
    """A value without spaces, hyphens and underscores, A-Z in lower case."""
    return F.translate(value, ascii_uppercase + " -_", ascii_lowercase)


def repaired_value(place: tuple[str, str], value: Column) -> Column:
    """The allowed value that ``value`` stands for in this table and column, null if there is none."""
    if place == STATE:
        return F.when(_folded(value).rlike(r"^[a-z]{2}\z"), F.translate(_folded(value), ascii_lowercase, ascii_uppercase))
    spellings = {v: v for v in DOMAINS[place]} | SYNONYMS.get(place, {})
    return reduce(lambda known, s: known.when(_folded(value) == _folded(F.lit(s)), spellings[s]), spellings, F.when(F.lit(False), F.lit("")))


def repair_categories(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables that hold categories, with stray spellings repaired; what stands for no allowed value stays."""
    return {
        table: tables[table].withColumn(column, F.coalesce(repaired_value((table, column), F.col(column)), F.col(column)))
        for table, column in REPAIRED_COLUMNS
    }


def stray_categories(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per value that isn't allowed: ``table``, ``column``, ``value``, ``repaired`` (null if unknown) and ``n_rows``."""
    found = []
    for table, column in REPAIRED_COLUMNS:
        counts = tables[table].groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n_rows")).where("value is not null")
        counts = counts.withColumn("repaired", repaired_value((table, column), F.col("value")))
        found.append(counts.select(F.lit(table).alias("table"), F.lit(column).alias("column"), "value", "repaired", "n_rows"))
    return reduce(DataFrame.unionByName, found).where("repaired is null or repaired != value")


STRAY_CATEGORIES_SQL = """
WITH spelling(tab, col, folded, allowed) AS (VALUES
    ('patient', 'gender', 'f', 'F'), ('patient', 'gender', 'female', 'F'), ('patient', 'gender', 'm', 'M'), ('patient', 'gender', 'male', 'M'),
    ('patient', 'gender', 'o', 'O'), ('patient', 'gender', 'other', 'O'), ('patient', 'gender', 'nonbinary', 'O'),
    ('appointment', 'status', 'completed', 'Completed'), ('appointment', 'status', 'noshow', 'No-Show'),
    ('appointment', 'status', 'cancelled', 'Cancelled'), ('appointment', 'status', 'scheduled', 'Scheduled'),
    ('screening', 'result', 'negative', 'Negative'), ('screening', 'result', 'positive', 'Positive'),
    ('screening', 'result', 'inconclusive', 'Inconclusive'), ('screening', 'result', 'abnormal', 'Abnormal')
),
held AS (
    SELECT 'patient' AS tab, 'gender' AS col, gender AS value FROM patient
    UNION ALL SELECT 'appointment', 'status', status FROM appointment
    UNION ALL SELECT 'screening', 'result', result FROM screening
    UNION ALL SELECT 'clinic_location', 'state', state FROM clinic_location
),
counted AS (
    SELECT tab, col, value, regexp_replace(lower(value), '[ _-]', '', 'g') AS folded, count(*) AS n_rows
    FROM held WHERE value IS NOT NULL GROUP BY ALL
)
SELECT c.tab AS "table", c.col AS "column", c.value,
       CASE WHEN c.col <> 'state' THEN s.allowed WHEN regexp_full_match(c.folded, '[a-z]{2}') THEN upper(c.folded) END AS repaired, c.n_rows
FROM counted c LEFT JOIN spelling s USING (tab, col, folded)
WHERE repaired IS NULL OR repaired <> c.value
"""
