"""Data-quality queries over a folder of raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality as Q
from ..sources.tables import load_tables


def validation_counts(spark: SparkSession, path: str, as_of: str = Q.DEFAULT_AS_OF) -> DataFrame:
    """Row-level defect counts of the raw patient, appointment, screening and follow-up tables."""
    return Q.validation_counts(load_tables(spark, path), as_of)


def missingness_report(spark: SparkSession, path: str) -> DataFrame:
    """Null percentage per column of the nine raw tables."""
    return Q.missingness_report(load_tables(spark, path))


def referential_integrity_check(spark: SparkSession, path: str) -> DataFrame:
    """Distinct orphan keys along the patient-appointment-screening-follow-up chain."""
    return Q.referential_integrity_check(load_tables(spark, path))


def audit_constraints(spark: SparkSession, path: str) -> DataFrame:
    """Violations of every declared key and not-null constraint."""
    return Q.audit_constraints(load_tables(spark, path))
