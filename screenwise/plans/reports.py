"""Analytical report and view queries over a folder of raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports as R
from ..operators import views as V
from ..sources.tables import load_tables


def patient_census(spark: SparkSession, path: str) -> DataFrame:
    """Distinct patients on file."""
    return R.patient_census(load_tables(spark, path))


def status_share(spark: SparkSession, path: str) -> DataFrame:
    """Share of current appointments per status."""
    return R.status_share(load_tables(spark, path))


def monthly_trend(spark: SparkSession, path: str) -> DataFrame:
    """Monthly counts of dated current appointments."""
    return R.monthly_trend(load_tables(spark, path))


def result_share(spark: SparkSession, path: str) -> DataFrame:
    """Share of screening rows per result."""
    return R.result_share(load_tables(spark, path))


def follow_up_completion(spark: SparkSession, path: str) -> DataFrame:
    """Share of abnormal screenings that received a follow-up."""
    return R.follow_up_completion(load_tables(spark, path))


def coverage_no_show_report(spark: SparkSession, path: str) -> DataFrame:
    """No-show percentage per coverage of the appointment's plan."""
    return R.coverage_no_show_report(load_tables(spark, path))


def screenings_per_patient(spark: SparkSession, path: str) -> DataFrame:
    """Patients, completed visits and screenings per education level."""
    return R.screenings_per_patient(load_tables(spark, path))


def provider_burden(spark: SparkSession, path: str) -> DataFrame:
    """Load per provider, namesakes kept apart."""
    return R.provider_burden(load_tables(spark, path))


def abnormal_by_specialty(spark: SparkSession, path: str) -> DataFrame:
    """Abnormal share of screenings per specialty."""
    return R.abnormal_by_specialty(load_tables(spark, path))


def geographic_distribution(spark: SparkSession, path: str) -> DataFrame:
    """Patients and appointments per state and facility type."""
    return R.geographic_distribution(load_tables(spark, path))


def guideline_compliance(spark: SparkSession, path: str) -> DataFrame:
    """Share of screenings done inside the guideline age range, per test type."""
    return R.guideline_compliance(load_tables(spark, path))


def follow_up_delay_summary(spark: SparkSession, path: str) -> DataFrame:
    """Mean, minimum and maximum follow-up delay with both dates known."""
    return R.follow_up_delay_summary(load_tables(spark, path))


def patient_insurance_view(spark: SparkSession, path: str, as_of: str = V.DEFAULT_AS_OF) -> DataFrame:
    """Patients with name, age and their own insurance plan."""
    return V.patient_insurance_view(load_tables(spark, path), as_of)


def appointment_location_view(spark: SparkSession, path: str) -> DataFrame:
    """Current appointments with location and hospital."""
    return V.appointment_location_view(load_tables(spark, path))


def screening_detail_view(spark: SparkSession, path: str) -> DataFrame:
    """Screenings with test type, patient and age at screening."""
    return V.screening_detail_view(load_tables(spark, path))


def provider_activity_view(spark: SparkSession, path: str) -> DataFrame:
    """Screening and no-show activity per provider."""
    return V.provider_activity_view(load_tables(spark, path))


def appointment_overview_view(spark: SparkSession, path: str) -> DataFrame:
    """Flat report of current appointments."""
    return V.appointment_overview_view(load_tables(spark, path))
