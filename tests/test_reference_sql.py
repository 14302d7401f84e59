"""Every query with a reference SQL statement returns the same rows as that SQL run by DuckDB.

Both run over the same extracts: the regular tables and the ``odd`` copy with
nulls, repeated rows and repeated keys.  Rows are compared as multisets with
floats rounded to 9 decimals; column names and order must match exactly.
"""

from __future__ import annotations

import duckdb
import pytest

from screenwise.operators import attendance as OA
from screenwise.operators import constraints as OCN
from screenwise.operators import coverage_trend as OCT
from screenwise.operators import current as OC
from screenwise.operators import dashboard as OD
from screenwise.operators import diagnosis as ODG
from screenwise.operators import funnel as OF
from screenwise.operators import kpis as OK
from screenwise.operators import master as OM
from screenwise.operators import model as OML
from screenwise.operators import quality as OQ
from screenwise.operators import reach as ORE
from screenwise.operators import recall as ORC
from screenwise.operators import repair as ORP
from screenwise.operators import reports as OR
from screenwise.operators import risk as ORK
from screenwise.operators import shrinkage as OSH
from screenwise.operators import transitions as OTR
from screenwise.operators import views as OV
from screenwise.operators import waiting as OW
from screenwise.plans import care, dashboard, jobs, model, quality, reports
from screenwise.sources.schema import TABLE_NAMES

from .conftest import normalize, rows_of

CASES = {
    "status_counts": (dashboard.status_counts, OD.STATUS_COUNTS_SQL),
    "result_counts": (dashboard.result_counts, OD.RESULT_COUNTS_SQL),
    "age_histogram_by_gender": (dashboard.age_histogram_by_gender, OD.AGE_HISTOGRAM_BY_GENDER_SQL),
    "patients_by_ethnicity": (dashboard.patients_by_ethnicity, OD.PATIENTS_BY_ETHNICITY_SQL),
    "top_providers": (dashboard.top_providers, OK.TOP_PROVIDERS_SQL),
    "completed_abnormal_by_specialty": (dashboard.completed_abnormal_by_specialty,
                                        OD.COMPLETED_ABNORMAL_BY_SPECIALTY_SQL),
    "follow_up_delay_histogram": (dashboard.follow_up_delay_histogram, OD.FOLLOW_UP_DELAY_HISTOGRAM_SQL),
    "follow_up_delay_stats": (dashboard.follow_up_delay_stats, OD.FOLLOW_UP_DELAY_STATS_SQL),
    "category_domains": (dashboard.category_domains, OD.CATEGORY_DOMAINS_SQL),
    "rule_based_noshow_risk": (care.rule_based_noshow_risk, ORK.RULE_BASED_NOSHOW_RISK_SQL),
    "rule_risk_discrimination": (care.rule_risk_discrimination, ORK.RULE_RISK_DISCRIMINATION_SQL),
    "risk_tier_outcomes": (care.risk_tier_outcomes, ORK.RISK_TIER_OUTCOMES_SQL),
    "care_funnel_by_coverage": (care.care_funnel_by_coverage, OF.CARE_FUNNEL_BY_COVERAGE_SQL),
    "abnormal_without_follow_up": (care.abnormal_without_follow_up, OF.ABNORMAL_WITHOUT_FOLLOW_UP_SQL),
    "abnormal_to_diagnosis": (care.abnormal_to_diagnosis, ODG.ABNORMAL_TO_DIAGNOSIS_SQL),
    "attendance_history": (care.attendance_history, OA.ATTENDANCE_HISTORY_SQL),
    "follow_up_survival": (care.follow_up_survival, OW.FOLLOW_UP_SURVIVAL_SQL),
    "shrunken_provider_rates": (care.shrunken_provider_rates, OSH.SHRUNKEN_PROVIDER_RATES_SQL),
    "screening_recall": (care.screening_recall, ORC.SCREENING_RECALL_SQL),
    "care_transitions": (care.care_transitions, OTR.CARE_TRANSITIONS_SQL),
    "screening_up_to_date_trend": (care.screening_up_to_date_trend, OCT.SCREENING_UP_TO_DATE_TREND_SQL),
    "repair_categories": (jobs.repair_categories, ORP.STRAY_CATEGORIES_SQL),
    "rolling_distinct_patients": (jobs.rolling_distinct_patients, ORE.ROLLING_DISTINCT_PATIENTS_SQL),
    "enforce_constraints": (jobs.enforce_constraints, OCN.QUARANTINED_ROWS_SQL),
    "current_appointments": (jobs.current_appointment_table, OC.CURRENT_APPOINTMENTS_SQL),
    "build_master": (jobs.master_table, OM.BUILD_MASTER_SQL),
    "ingest_raw_tables": (jobs.ingest_raw_tables, jobs.INGEST_RAW_TABLES_SQL),
    "run_qa": (jobs.run_qa, OQ.QA_SUMMARY_SQL),
    "summary_kpis": (dashboard.summary_kpis, OK.SUMMARY_KPIS_SQL),
    "monthly_volume": (dashboard.monthly_volume, OK.MONTHLY_VOLUME_SQL),
    "no_show_by_coverage": (dashboard.no_show_by_coverage, OK.NO_SHOW_BY_COVERAGE_SQL),
    "no_show_by_ethnicity": (dashboard.no_show_by_ethnicity, OK.NO_SHOW_BY_ETHNICITY_SQL),
    "screening_rate_by_education": (dashboard.screening_rate_by_education, OK.SCREENING_RATE_BY_EDUCATION_SQL),
    "age_distribution": (dashboard.age_distribution, OK.AGE_DISTRIBUTION_SQL),
    "provider_workload": (dashboard.provider_workload, OK.PROVIDER_WORKLOAD_SQL),
    "no_show_by_specialty": (dashboard.no_show_by_specialty, OK.NO_SHOW_BY_SPECIALTY_SQL),
    "appointments_by_state": (dashboard.appointments_by_state, OK.APPOINTMENTS_BY_STATE_SQL),
    "facility_type_distribution": (dashboard.facility_type_distribution, OK.FACILITY_TYPE_DISTRIBUTION_SQL),
    "time_to_follow_up": (dashboard.time_to_follow_up, OK.TIME_TO_FOLLOW_UP_SQL),
    "follow_up_outcomes": (dashboard.follow_up_outcomes, OK.FOLLOW_UP_OUTCOMES_SQL),
    "no_show_by_age_group": (dashboard.no_show_by_age_group, OK.NO_SHOW_BY_AGE_GROUP_SQL),
    "follow_up_delay_by_result": (dashboard.follow_up_delay_by_result, OK.FOLLOW_UP_DELAY_BY_RESULT_SQL),
    "no_show_by_lead_time": (dashboard.no_show_by_lead_time, OK.NO_SHOW_BY_LEAD_TIME_SQL),
    "prepare_features": (model.prepare_features, OML.PREPARE_FEATURES_SQL),
    "feature_matrix": (model.feature_matrix, OML.FEATURE_MATRIX_SQL),
    "balanced_weights": (model.balanced_weights, OML.BALANCED_WEIGHTS_SQL),
    "validation_counts": (quality.validation_counts, OQ.VALIDATION_COUNTS_SQL),
    "missingness_report": (quality.missingness_report, OQ.MISSINGNESS_REPORT_SQL),
    "referential_integrity_check": (quality.referential_integrity_check, OQ.REFERENTIAL_INTEGRITY_CHECK_SQL),
    "audit_constraints": (quality.audit_constraints, OQ.AUDIT_CONSTRAINTS_SQL),
    "patient_census": (reports.patient_census, OR.PATIENT_CENSUS_SQL),
    "status_share": (reports.status_share, OR.STATUS_SHARE_SQL),
    "monthly_trend": (reports.monthly_trend, OR.MONTHLY_TREND_SQL),
    "result_share": (reports.result_share, OR.RESULT_SHARE_SQL),
    "follow_up_completion": (reports.follow_up_completion, OR.FOLLOW_UP_COMPLETION_SQL),
    "coverage_no_show_report": (reports.coverage_no_show_report, OR.COVERAGE_NO_SHOW_REPORT_SQL),
    "screenings_per_patient": (reports.screenings_per_patient, OR.SCREENINGS_PER_PATIENT_SQL),
    "provider_burden": (reports.provider_burden, OR.PROVIDER_BURDEN_SQL),
    "abnormal_by_specialty": (reports.abnormal_by_specialty, OR.ABNORMAL_BY_SPECIALTY_SQL),
    "geographic_distribution": (reports.geographic_distribution, OR.GEOGRAPHIC_DISTRIBUTION_SQL),
    "guideline_compliance": (reports.guideline_compliance, OR.GUIDELINE_COMPLIANCE_SQL),
    "follow_up_delay_summary": (reports.follow_up_delay_summary, OR.FOLLOW_UP_DELAY_SUMMARY_SQL),
    "patient_insurance_view": (reports.patient_insurance_view, OV.PATIENT_INSURANCE_VIEW_SQL),
    "appointment_location_view": (reports.appointment_location_view, OV.APPOINTMENT_LOCATION_VIEW_SQL),
    "screening_detail_view": (reports.screening_detail_view, OV.SCREENING_DETAIL_VIEW_SQL),
    "provider_activity_view": (reports.provider_activity_view, OV.PROVIDER_ACTIVITY_VIEW_SQL),
    "appointment_overview_view": (reports.appointment_overview_view, OV.APPOINTMENT_OVERVIEW_VIEW_SQL),
}


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, name):
    fn, sql = CASES[name]
    df = fn(spark, folder)
    got = rows_of(df)
    rel = _duck(folder).sql(sql)
    want = [tuple(normalize(v) for v in r) for r in rel.fetchall()]
    assert list(df.columns) == list(rel.columns)
    assert sorted(map(repr, got)) == sorted(map(repr, want))
