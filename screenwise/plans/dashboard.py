"""Dashboard queries over a folder of raw extracts.

Each function takes a Spark session and the folder holding the tables and
returns a lazy DataFrame.  Master-table queries request only the master
columns they read, so the plan joins only the dimensions those columns need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import dashboard as D
from ..operators import kpis as K
from ..operators import master as M
from ..sources.tables import load_tables


def _master(spark: SparkSession, path: str, columns) -> DataFrame:
    return M.build_master(load_tables(spark, path), columns)


def summary_kpis(spark: SparkSession, path: str) -> DataFrame:
    """Headline patient, appointment, screening and follow-up figures."""
    return K.summary_kpis(load_tables(spark, path))


def monthly_volume(spark: SparkSession, path: str) -> DataFrame:
    """Master rows, completed visits and no-shows per scheduled month."""
    return K.monthly_volume(_master(spark, path, K.MONTHLY_VOLUME_COLUMNS))


def no_show_by_coverage(spark: SparkSession, path: str) -> DataFrame:
    """No-show rate per coverage type of the appointment's plan."""
    return K.no_show_by_coverage(_master(spark, path, ["coverage_type", "no_show"]))


def no_show_by_ethnicity(spark: SparkSession, path: str) -> DataFrame:
    """No-show rate per patient ethnicity."""
    return K.no_show_by_ethnicity(_master(spark, path, ["ethnicity", "no_show"]))


def no_show_by_specialty(spark: SparkSession, path: str) -> DataFrame:
    """No-show rate per provider specialty."""
    return K.no_show_by_specialty(_master(spark, path, ["specialty", "no_show"]))


def screening_rate_by_education(spark: SparkSession, path: str) -> DataFrame:
    """Completion rate per patient education level."""
    return K.screening_rate_by_education(_master(spark, path, ["education_level", "completed"]))


def age_distribution(spark: SparkSession, path: str) -> DataFrame:
    """Completed visits per age group."""
    return K.age_distribution(_master(spark, path, ["age_group", "completed"]))


_WORKLOAD_COLUMNS = ["provider_name", "specialty", "completed", "no_show", "abnormal"]


def provider_workload(spark: SparkSession, path: str) -> DataFrame:
    """Load, outcomes and rates per provider name and specialty."""
    return K.provider_workload(_master(spark, path, _WORKLOAD_COLUMNS))


def top_providers(spark: SparkSession, path: str, k: int = 15) -> DataFrame:
    """The ``k`` busiest provider name and specialty pairs."""
    return K.top_providers(_master(spark, path, _WORKLOAD_COLUMNS), k)


def appointments_by_state(spark: SparkSession, path: str) -> DataFrame:
    """Rows, exact distinct patients and no-show rate per facility state."""
    return K.appointments_by_state(_master(spark, path, ["state", "patient_id", "no_show"]))


def approx_patients_by_state(spark: SparkSession, path: str) -> DataFrame:
    """Rows, sketched distinct patients and no-show rate per facility state."""
    return K.approx_patients_by_state(_master(spark, path, ["state", "patient_id", "no_show"]))


def facility_type_distribution(spark: SparkSession, path: str) -> DataFrame:
    """Rows and no-show rate per facility type."""
    return K.facility_type_distribution(_master(spark, path, ["facility_type", "no_show"]))


def time_to_follow_up(spark: SparkSession, path: str) -> DataFrame:
    """Follow-ups of abnormal screenings with the delay in days."""
    return K.time_to_follow_up(load_tables(spark, path))


def follow_up_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Follow-ups per recorded outcome."""
    return K.follow_up_outcomes(load_tables(spark, path))


def status_counts(spark: SparkSession, path: str) -> DataFrame:
    """Master rows per non-null status."""
    return D.status_counts(_master(spark, path, ["status"]))


def result_counts(spark: SparkSession, path: str) -> DataFrame:
    """Screening rows per non-null result."""
    return D.result_counts(load_tables(spark, path))


def age_histogram_by_gender(spark: SparkSession, path: str, bins: int = 30) -> DataFrame:
    """Histogram of visit ages for genders F and M on a shared grid."""
    return D.age_histogram_by_gender(_master(spark, path, ["gender", "age"]), bins)


def patients_by_ethnicity(spark: SparkSession, path: str) -> DataFrame:
    """Patients with a current appointment, per ethnicity."""
    return D.patients_by_ethnicity(load_tables(spark, path))


def completed_abnormal_by_specialty(spark: SparkSession, path: str) -> DataFrame:
    """Abnormal share among completed visits per specialty."""
    return D.completed_abnormal_by_specialty(_master(spark, path, ["specialty", "completed", "abnormal"]))


def follow_up_delay_histogram(spark: SparkSession, path: str, bins: int = 25) -> DataFrame:
    """Histogram of follow-up delays."""
    return D.follow_up_delay_histogram(load_tables(spark, path), bins)


def follow_up_delay_stats(spark: SparkSession, path: str) -> DataFrame:
    """Exact median, mean and range of follow-up delays."""
    return D.follow_up_delay_stats(load_tables(spark, path))


def category_domains(spark: SparkSession, path: str) -> DataFrame:
    """Distinct values of the five categorical model inputs."""
    return D.category_domains(load_tables(spark, path))



def no_show_by_age_group(spark: SparkSession, path: str) -> DataFrame:
    """No-show rate per age group at the visit."""
    return K.no_show_by_age_group(_master(spark, path, ["age_group", "no_show"]))


def follow_up_delay_by_result(spark: SparkSession, path: str) -> DataFrame:
    """Follow-up delay statistics per abnormal result value."""
    return K.follow_up_delay_by_result(load_tables(spark, path))


def no_show_by_lead_time(spark: SparkSession, path: str) -> DataFrame:
    """No-show rate per lead-time band."""
    return K.no_show_by_lead_time(_master(spark, path, ["lead_time_days", "no_show"]))
