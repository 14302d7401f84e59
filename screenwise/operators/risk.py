"""Additive rule-based no-show risk and how well it separates no-shows.

The rule adds points for the appointment's coverage, the clinic's facility
type, a young completed age at the visit and a low education level, clamps the
total to 4–45 and reads it as a probability in percent.  The same rule drives
the synthetic extracts, so it doubles as a transparent baseline for the
learned model.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import completed_years, parse_date
from ..functions.ranking import ranking_metrics, ranking_metrics_sql
from ..functions.ratios import count_where, ratio
from .current import current_appointments
from .master import NO_SHOW
from .sql_fragments import CURRENT_APPOINTMENT_CTE, sql_completed_years, sql_date

# Points by coverage type of the appointment's plan; any other or missing coverage scores 15.
COVERAGE_POINTS = {"Private": 10, "Medicaid": 18, "Medicare": 9, "Self-Pay": 26, "ACA": 14, "CHIP": 15}
OTHER_COVERAGE_POINTS = 15
# Point offsets by facility type of the clinic; any other or missing type adds 0.
FACILITY_POINTS = {
    "Hospital Outpatient": -2,
    "FQHC": 6,
    "Private Practice": -3,
    "Reproductive Health Clinic": 2,
    "Community Health Center": 4,
    "Academic Outpatient": -1,
}
# Age offsets: under 30 adds 8, else under 40 adds 4.
YOUNG_AGE_POINTS = ((30, 8), (40, 4))
# Education levels that add 5 points.
LOW_EDUCATION = ("Less than High School", "High School")
LOW_EDUCATION_POINTS = 5
MIN_POINTS, MAX_POINTS = 4, 45

# Tier edges: below 0.10 is low, below 0.20 moderate, otherwise high.
TIERS = ((0.10, "Low Risk"), (0.20, "Moderate Risk"))
HIGH_TIER = "High Risk"
TIER_ORDER = ("Low Risk", "Moderate Risk", "High Risk")


def _lookup(col: Column, table: Mapping[str, int], default: int) -> Column:
    expr = None
    for key, points in table.items():
        expr = F.when(col == key, points) if expr is None else expr.when(col == key, points)
    return expr.otherwise(default)


def risk_points(coverage: Column, facility: Column, age_years: Column, education: Column) -> Column:
    """Unclamped additive points of the rule."""
    (young, young_pts), (mid, mid_pts) = YOUNG_AGE_POINTS
    age_pts = F.when(age_years < young, young_pts).when(age_years < mid, mid_pts).otherwise(0)
    edu_pts = F.when(education.isin(*LOW_EDUCATION), LOW_EDUCATION_POINTS).otherwise(0)
    return _lookup(coverage, COVERAGE_POINTS, OTHER_COVERAGE_POINTS) + _lookup(facility, FACILITY_POINTS, 0) + (
        age_pts + edu_pts
    )


def noshow_probability(coverage: Column, facility: Column, age_years: Column, education: Column) -> Column:
    """Points clamped to 4–45, divided by 100."""
    pts = risk_points(coverage, facility, age_years, education)
    return F.least(F.greatest(pts, F.lit(MIN_POINTS)), F.lit(MAX_POINTS)) / F.lit(100.0)


def risk_tier(probability: Column) -> Column:
    """'Low Risk' below 0.10, 'Moderate Risk' below 0.20, else 'High Risk'; null stays null."""
    (lo, lo_name), (mid, mid_name) = TIERS
    return F.when(probability.isNull(), F.lit(None).cast("string")).when(probability < lo, lo_name).when(
        probability < mid, mid_name
    ).otherwise(HIGH_TIER)


def _scored_appointments(tables: Mapping[str, DataFrame]) -> DataFrame:
    appts = current_appointments(
        tables["appointment"], ["insurance_plan_id", "location_id", "patient_id", "scheduled_date", "status"]
    )
    plans = F.broadcast(tables["insurance_type"].select("insurance_plan_id", "coverage_type"))
    locations = tables["clinic_location"].select("location_id", "facility_type")
    patients = tables["patient"].select("patient_id", "date_of_birth", "education_level")
    joined = (
        appts.join(plans, "insurance_plan_id", "left")
        .join(locations, "location_id", "left")
        .join(patients, "patient_id", "left")
    )
    age = completed_years(parse_date("date_of_birth"), parse_date("scheduled_date"))
    risk = noshow_probability(F.col("coverage_type"), F.col("facility_type"), age, F.col("education_level"))
    return joined.select("appointment_id", "status", risk.alias("risk")).withColumn(
        "risk_tier", risk_tier(F.col("risk"))
    )


def rule_based_noshow_risk(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rule-based risk and tier per current appointment."""
    return _scored_appointments(tables).select("appointment_id", "risk", "risk_tier")


def _sql_points() -> str:
    cov = " ".join(f"WHEN i.coverage_type = '{k}' THEN {v}" for k, v in COVERAGE_POINTS.items())
    fac = " ".join(f"WHEN l.facility_type = '{k}' THEN {v}" for k, v in FACILITY_POINTS.items())
    age = sql_completed_years(sql_date("p.date_of_birth"), sql_date("a.scheduled_date"))
    return (
        f"(CASE {cov} ELSE {OTHER_COVERAGE_POINTS} END) + (CASE {fac} ELSE 0 END)"
        f" + (CASE WHEN {age} < 30 THEN 8 WHEN {age} < 40 THEN 4 ELSE 0 END)"
        f" + (CASE WHEN p.education_level IN ('Less than High School', 'High School') THEN 5 ELSE 0 END)"
    )


RISK_SCORED_SQL = f"""
SELECT a.appointment_id, a.status, least(greatest({_sql_points()}, 4), 45) / 100.0 AS risk
FROM current_appointment a
LEFT JOIN insurance_type i ON i.insurance_plan_id = a.insurance_plan_id
LEFT JOIN clinic_location l ON l.location_id = a.location_id
LEFT JOIN patient p ON p.patient_id = a.patient_id
"""

RULE_BASED_NOSHOW_RISK_SQL = f"""
WITH {CURRENT_APPOINTMENT_CTE},
r AS ({RISK_SCORED_SQL})
SELECT appointment_id, CAST(risk AS DOUBLE) AS risk,
       CASE WHEN risk < 0.10 THEN 'Low Risk' WHEN risk < 0.20 THEN 'Moderate Risk' ELSE 'High Risk' END AS risk_tier
FROM r
"""


def rule_risk_discrimination(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Exact ROC AUC and average precision of the rule's risk as a no-show score."""
    scored = _scored_appointments(tables).select(
        "risk", F.when(F.col("status") == NO_SHOW, 1).otherwise(0).alias("label")
    )
    return ranking_metrics(scored, "risk", "label")


RULE_RISK_DISCRIMINATION_SQL = f"""
WITH {CURRENT_APPOINTMENT_CTE},
r AS ({RISK_SCORED_SQL})
""" + ranking_metrics_sql(
    "SELECT risk, CASE WHEN status = 'No-Show' THEN 1 ELSE 0 END AS label FROM r", "risk", "label"
).replace("WITH c AS", ", c AS", 1)


def risk_tier_outcomes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Actual no-show rate and mean risk per tier, ordered Low, Moderate, High."""
    order = F.array_position(F.array(*[F.lit(t) for t in TIER_ORDER]), F.col("risk_tier"))
    return (
        _scored_appointments(tables)
        .groupBy("risk_tier")
        .agg(
            F.count(F.lit(1)).alias("appointments"),
            count_where(F.col("status") == NO_SHOW).alias("no_shows"),
            F.avg("risk").alias("mean_risk"),
        )
        .select(
            "risk_tier",
            "appointments",
            "no_shows",
            ratio("no_shows", "appointments").alias("no_show_rate"),
            "mean_risk",
        )
        .orderBy(order)
    )


RISK_TIER_OUTCOMES_SQL = f"""
WITH {CURRENT_APPOINTMENT_CTE},
r AS ({RISK_SCORED_SQL}),
t AS (
    SELECT CASE WHEN risk < 0.10 THEN 'Low Risk' WHEN risk < 0.20 THEN 'Moderate Risk' ELSE 'High Risk' END
               AS risk_tier, status, CAST(risk AS DOUBLE) AS risk
    FROM r
)
SELECT risk_tier, count(*) AS appointments, count(*) FILTER (WHERE status = 'No-Show') AS no_shows,
       count(*) FILTER (WHERE status = 'No-Show') / count(*) AS no_show_rate, avg(risk) AS mean_risk
FROM t GROUP BY risk_tier
ORDER BY CASE risk_tier WHEN 'Low Risk' THEN 1 WHEN 'Moderate Risk' THEN 2 ELSE 3 END
"""
