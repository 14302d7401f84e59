"""Risk and care-pathway queries over a folder of raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import attendance as AT
from ..operators import coverage_trend as CT
from ..operators import diagnosis as DG
from ..operators import funnel as FN
from ..operators import recall as RC
from ..operators import risk as RK
from ..operators import shrinkage as SH
from ..operators import transitions as TR
from ..operators import waiting as WT
from ..sources.tables import load_tables


def rule_based_noshow_risk(spark: SparkSession, path: str) -> DataFrame:
    """Rule-based no-show risk and tier per current appointment."""
    return RK.rule_based_noshow_risk(load_tables(spark, path))


def rule_risk_discrimination(spark: SparkSession, path: str) -> DataFrame:
    """Exact ROC AUC and average precision of the rule-based risk."""
    return RK.rule_risk_discrimination(load_tables(spark, path))


def risk_tier_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Actual no-show rate per rule-based risk tier."""
    return RK.risk_tier_outcomes(load_tables(spark, path))


def care_funnel_by_coverage(spark: SparkSession, path: str) -> DataFrame:
    """Screening funnel per coverage type."""
    return FN.care_funnel_by_coverage(load_tables(spark, path))


def abnormal_without_follow_up(spark: SparkSession, path: str, as_of: str = FN.DEFAULT_AS_OF) -> DataFrame:
    """Abnormal screenings still waiting for a follow-up."""
    return FN.abnormal_without_follow_up(load_tables(spark, path), as_of)


def approx_follow_up_delay_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Approximate quantiles of the follow-up delay."""
    return FN.approx_follow_up_delay_quantiles(load_tables(spark, path))


def screening_recall(spark: SparkSession, path: str, as_of: str = RC.DEFAULT_AS_OF) -> DataFrame:
    """Patients who were never screened or whose next routine screening is due."""
    return RC.screening_recall(load_tables(spark, path), as_of)


def abnormal_to_diagnosis(spark: SparkSession, path: str) -> DataFrame:
    """Abnormal routine screenings with the diagnostic test that followed, if any."""
    return DG.abnormal_to_diagnosis(load_tables(spark, path))


def attendance_history(spark: SparkSession, path: str) -> DataFrame:
    """Each appointment with its patient's attendance record as known at booking."""
    return AT.attendance_history(load_tables(spark, path)["appointment"])


def follow_up_survival(spark: SparkSession, path: str, as_of: str = WT.DEFAULT_AS_OF) -> DataFrame:
    """Share of abnormal screenings still waiting for a follow-up after each number of days."""
    return WT.follow_up_survival(load_tables(spark, path), as_of)


def shrunken_provider_rates(spark: SparkSession, path: str) -> DataFrame:
    """No-show rates of providers and clinics, pulled towards the overall rate where visits are few."""
    return SH.shrunken_provider_rates(load_tables(spark, path)["appointment"])


def care_transitions(spark: SparkSession, path: str) -> DataFrame:
    """How often each test and result leads to each next one, and after how many days."""
    return TR.care_transitions(load_tables(spark, path))


def screening_up_to_date_trend(spark: SparkSession, path: str, first_month: str = CT.FIRST_MONTH, last_month: str = CT.LAST_MONTH) -> DataFrame:
    """Share of patients of guideline age who are up to date with routine screening at each month's end."""
    return CT.screening_up_to_date_trend(load_tables(spark, path), first_month, last_month)
