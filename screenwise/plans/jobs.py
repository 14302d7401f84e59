"""Batch jobs that write tables: typed ingest, the current appointment table,
the master table, the QA run and the dashboard refresh.

Library entry points take explicit output folders.  The ``(spark, path)``
query forms write under the session's shared work folder
(``spark.checkpoint.dir``), so that on a cluster every executor sees the
output and a rerun after an executor or driver loss reads committed data only.
Every table is written as a new immutable version (see
:mod:`screenwise.sources.store`); readers always take the newest committed one.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..functions.dates import parse_date
from ..functions.ratios import count_where
from ..operators import dashboard as D
from ..operators import kpis as K
from ..operators import master as M
from ..operators import quality as Q
from ..operators import reach as RE
from ..operators import repair as RP
from ..operators.constraints import dependency_levels, judge_rows
from ..operators.current import KEY, current_appointments, merge_into
from ..sources import buckets, store
from ..sources.conform import conform_schema, conforming_report
from ..sources.schema import DATE_COLUMNS, PRIMARY_KEYS, RAW_SCHEMAS
from ..sources.tables import Tables, load_tables, table_path

# Independent table writes of one job run as concurrent Spark jobs, so small
# tables do not queue behind each other; each write still uses the whole cluster.
WRITE_PARALLELISM = 8


def run_concurrently(tasks, parallelism: int = WRITE_PARALLELISM) -> list:
    """Run independent Spark actions from a thread pool; results keep the task order."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(lambda task: task(), tasks))


INGEST_SCHEMA = StructType(
    [
        StructField("table", StringType(), False),
        StructField("rows_read", LongType(), False),
        StructField("rows_written", LongType(), False),
        StructField("bad_dates", LongType(), False),
    ]
)
COUNTS_SCHEMA = StructType([StructField("name", StringType(), False), StructField("n_rows", LongType(), False)])


def typed_table(raw: DataFrame, name: str) -> DataFrame:
    """A raw table with its date text columns parsed; nothing else changes."""
    dates = DATE_COLUMNS.get(name, ())
    return raw.select(*[parse_date(c).alias(c) if c in dates else F.col(c) for c in raw.columns])


def ingest_tables(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Read the nine extracts with declared schemas, write typed tables, report per table.

    ``rows_read`` and ``bad_dates`` come from an aggregation over the raw
    table and ``rows_written`` from the committed output (a Parquet footer
    read), so the report stays exact even when tasks or stages are retried
    after an executor loss.  The nine tables are processed concurrently.
    """
    tables = load_tables(spark, source)

    def one(name: str) -> tuple[str, int, int, int]:
        raw = tables[name]
        bad = [count_where(F.col(c).isNotNull() & parse_date(c).isNull()) for c in DATE_COLUMNS.get(name, ())]
        bad_total = sum(bad[1:], bad[0]) if bad else F.lit(0).cast("long")
        path = store.write_version(typed_table(raw, name), f"{out_dir}/{name}")
        stats = raw.agg(F.count(F.lit(1)).alias("rows"), bad_total.alias("bad")).first()
        written = spark.read.parquet(path).count()
        return name, int(stats["rows"]), int(written), int(stats["bad"])

    return spark.createDataFrame(run_concurrently([lambda n=n: one(n) for n in RAW_SCHEMAS]), INGEST_SCHEMA)


def _ingest_sql() -> str:
    from ..operators.sql_fragments import sql_date

    parts = []
    for name in RAW_SCHEMAS:
        dates = DATE_COLUMNS.get(name, ())
        bad = " + ".join(f"count(*) FILTER (WHERE {c} IS NOT NULL AND {sql_date(c)} IS NULL)" for c in dates) or "0"
        parts.append(
            f"SELECT '{name}' AS \"table\", count(*) AS rows_read, count(*) AS rows_written, "
            f"CAST({bad} AS BIGINT) AS bad_dates FROM {name}"
        )
    return " UNION ALL ".join(parts)


INGEST_RAW_TABLES_SQL = _ingest_sql()


def write_tables(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table (helper columns starting with ``_`` dropped) as a new version; report row counts."""
    def one(name: str, df: DataFrame) -> tuple[str, int]:
        kept = df.select(*[c for c in df.columns if not c.startswith("_")])
        path = store.write_version(kept, f"{out_dir}/{name}")
        return name, int(spark.read.parquet(path).count())

    rows = run_concurrently([lambda n=n, d=d: one(n, d) for n, d in tables.items()])
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


def conform_tables(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Write the nine extracts with their declared columns, types and lengths; report per column what did not fit.

    The files are read with the columns that they have, so that absent ones get their defaults.
    """
    load_time = dt.datetime.now().replace(microsecond=0)

    def one(name: str) -> DataFrame:
        raw = spark.read.parquet(table_path(source, name))
        store.write_version(conform_schema(raw, name, load_time, typed=True), f"{out_dir}/{name}")
        return conforming_report(raw, name)

    reports = run_concurrently([lambda n=n: one(n) for n in RAW_SCHEMAS])
    return functools.reduce(DataFrame.unionByName, reports)


def split_by_constraints(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the rows of the nine tables that the declared keys allow, and apart from them all others.

    Accepted rows go to ``<out_dir>/accepted/<table>`` unchanged, ready for a database that
    enforces the keys; the others to ``<out_dir>/quarantine/<table>`` with their ``reasons``.
    Of appointments the current rows are taken.  Returns ``table``, ``id`` and ``reasons`` of
    the quarantined rows.  Tables that don't refer to each other are judged at the same time.
    """
    accepted: dict[str, DataFrame] = {}
    quarantined: dict[str, DataFrame] = {}

    def split(name: str) -> None:
        rows = current_appointments(tables[name]) if name == "appointment" else tables[name]
        judged = store.materialize(judge_rows(rows, name, accepted))
        clean = store.write_version(judged.where(F.size("reasons") == 0).drop("reasons"), f"{out_dir}/accepted/{name}")
        rest = store.write_version(judged.where(F.size("reasons") > 0), f"{out_dir}/quarantine/{name}")
        accepted[name], quarantined[name] = spark.read.parquet(clean), spark.read.parquet(rest)

    for level in dependency_levels():
        run_concurrently([lambda n=n: split(n) for n in level])
    return functools.reduce(DataFrame.union, [
        quarantined[n].select(F.lit(n).alias("table"), F.col(PRIMARY_KEYS[n]).alias("id"), "reasons") for n in RAW_SCHEMAS
    ])


def write_repaired(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the tables that hold categories with stray spellings repaired; returns the stray values found."""
    write_tables(spark, RP.repair_categories(tables), out_dir)
    return RP.stray_categories(tables)


def update_patient_summaries(visits: DataFrame, out_dir: str) -> DataFrame:
    """Bring the stored patient summaries per state and month up to date; returns them.

    Only months whose visits changed are summarised again.  A list of months, written
    last, tells which version holds each one, so a run that fails changes nothing.
    """
    spark = visits.sparkSession
    digests = store.materialize(RE.month_digests(visits))
    listed = store.read_latest(spark, f"{out_dir}/months")
    kept = digests.join(listed, ["month", "digest"]) if listed is not None else digests.withColumn("v", F.lit("")).limit(0)
    changed = digests.join(kept, ["month"], "left_anti")
    if listed is None or not changed.isEmpty() or listed.count() != digests.count():
        version = store.next_version(spark, f"{out_dir}/summaries")
        store.write_version(RE.summarize_patients(visits.join(F.broadcast(changed.select("month")), "month")), f"{out_dir}/summaries", version)
        store.write_version(kept.unionByName(changed.withColumn("v", F.lit(version))), f"{out_dir}/months")
    listed = store.read_latest(spark, f"{out_dir}/months")
    return spark.read.parquet(f"{out_dir}/summaries").join(F.broadcast(listed), ["month", "v"]).drop("v", "digest")


def load_typed(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """The nine raw tables with their date text parsed (lazy; nothing is written)."""
    tables = load_tables(spark, source)
    return {name: typed_table(tables[name], name) for name in RAW_SCHEMAS}


def read_typed(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    """The newest ingested version of a typed table."""
    return store.read_latest(spark, f"{out_dir}/{name}")


def write_current_appointments(spark: SparkSession, appointment: DataFrame, table_dir: str, n_buckets: int = 1) -> DataFrame:
    """Merge the change log into the stored current appointment table (upsert by key)."""
    return buckets.merge_rows(spark, table_dir, appointment, KEY, merge_into, n_buckets).read(spark, appointment.schema)


def write_master(spark: SparkSession, tables: Mapping[str, DataFrame], table_dir: str) -> DataFrame:
    """Write the full master table for reuse by later jobs and return the stored copy."""
    path = store.write_version(M.build_master(tables), table_dir)
    return spark.read.parquet(path)


def run_quality_audit(
    spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str, as_of: str = Q.DEFAULT_AS_OF
) -> DataFrame:
    """Write the QA summary, the missingness report and the orphan-key report; return the summary.

    Source tables are only read.
    """
    _, _, path = run_concurrently(
        [
            lambda: store.write_version(Q.missingness_report(tables), f"{out_dir}/missingness"),
            lambda: store.write_version(Q.referential_integrity_check(tables), f"{out_dir}/orphan_keys"),
            lambda: store.write_version(Q.qa_summary(tables, as_of), f"{out_dir}/summary"),
        ]
    )
    return spark.read.parquet(path)


# Dashboard tables computed from the stored master table.
_FROM_MASTER = {
    "monthly_volume": K.monthly_volume,
    "no_show_by_coverage": K.no_show_by_coverage,
    "no_show_by_ethnicity": K.no_show_by_ethnicity,
    "screening_rate_by_education": K.screening_rate_by_education,
    "age_distribution": K.age_distribution,
    "provider_workload": K.provider_workload,
    "no_show_by_specialty": K.no_show_by_specialty,
    "appointments_by_state": K.appointments_by_state,
    "facility_type_distribution": K.facility_type_distribution,
    "status_counts": D.status_counts,
    "completed_abnormal_by_specialty": D.completed_abnormal_by_specialty,
}
# Dashboard tables computed from the raw tables.
_FROM_TABLES = {
    "summary_kpis": K.summary_kpis,
    "time_to_follow_up": K.time_to_follow_up,
    "follow_up_outcomes": K.follow_up_outcomes,
    "result_counts": D.result_counts,
    "patients_by_ethnicity": D.patients_by_ethnicity,
    "follow_up_delay_stats": D.follow_up_delay_stats,
    "category_domains": D.category_domains,
}
DASHBOARD_TABLES = (
    "summary_kpis", "monthly_volume", "no_show_by_coverage", "no_show_by_ethnicity", "screening_rate_by_education",
    "age_distribution", "provider_workload", "no_show_by_specialty", "appointments_by_state",
    "facility_type_distribution", "time_to_follow_up", "follow_up_outcomes", "status_counts", "result_counts",
    "patients_by_ethnicity", "completed_abnormal_by_specialty", "follow_up_delay_stats", "category_domains",
)


def refresh_dashboard(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Recompute and write every dashboard table, building the master table once.

    The master table is written first and every master-based table reads the
    stored copy, which cuts the lineage: the joins run once, and a lost
    executor recomputes from committed files rather than from the raw tables.
    """
    master = write_master(spark, tables, f"{out_dir}/master")

    def one(name: str) -> tuple[str, int]:
        df = _FROM_MASTER[name](master) if name in _FROM_MASTER else _FROM_TABLES[name](tables)
        path = store.write_version(df, f"{out_dir}/{name}")
        return name, int(spark.read.parquet(path).count())

    return spark.createDataFrame(run_concurrently([lambda n=n: one(n) for n in DASHBOARD_TABLES]), COUNTS_SCHEMA)


# --- query forms over a folder of extracts -------------------------------------------------


def _job_dir(spark: SparkSession, job: str, path: str, tables: tuple[str, ...] = tuple(RAW_SCHEMAS)) -> str:
    """Output folder of a job over one input snapshot (a fingerprint of the files it reads)."""
    key = store.input_fingerprint(spark, [table_path(path, t) for t in tables])
    return f"{store.work_root(spark)}/screenwise/{job}/{key}"


def ingest_raw_tables(spark: SparkSession, path: str) -> DataFrame:
    """Typed ingest of the nine extracts with per-table row and bad-date counts."""
    return ingest_tables(spark, path, _job_dir(spark, "typed", path))


def conform_raw_tables(spark: SparkSession, path: str) -> DataFrame:
    """Write the nine extracts in their declared form; one row per declared column with its rejected values."""
    return conform_tables(spark, path, _job_dir(spark, "conformed", path))


def enforce_constraints(spark: SparkSession, path: str) -> DataFrame:
    """Split the extracts into rows that the declared keys allow and rows to quarantine; returns the latter."""
    return split_by_constraints(spark, load_tables(spark, path), _job_dir(spark, "constraints", path))


def current_appointment_table(spark: SparkSession, path: str) -> DataFrame:
    """Merge the appointment change log into the current appointment table and return the stored copy."""
    log = table_path(path, "appointment")
    table_dir = store.growing_dir(spark, "current_appointment", [log])
    return write_current_appointments(spark, Tables(spark, path)["appointment"], table_dir, buckets.buckets_for(spark, log))


def master_table(spark: SparkSession, path: str) -> DataFrame:
    """Write the master table and return the stored copy."""
    return write_master(spark, load_tables(spark, path), _job_dir(spark, "master", path))


def run_qa(spark: SparkSession, path: str, as_of: str = Q.DEFAULT_AS_OF) -> DataFrame:
    """Audit the raw tables, write the three QA reports and return the summary."""
    return run_quality_audit(spark, load_tables(spark, path), _job_dir(spark, "qa", path), as_of)


def refresh_dashboard_tables(spark: SparkSession, path: str) -> DataFrame:
    """Rewrite every dashboard table from the raw tables; one row per written table."""
    return refresh_dashboard(spark, load_tables(spark, path), _job_dir(spark, "dashboard", path))


def repair_categories(spark: SparkSession, path: str) -> DataFrame:
    """Write the extracts that hold categories with stray spellings repaired; one row per stray value."""
    return write_repaired(spark, load_tables(spark, path), _job_dir(spark, "repaired", path))


def rolling_distinct_patients(spark: SparkSession, path: str) -> DataFrame:
    """Patients seen per state over the last twelve months, for every month, from stored monthly summaries."""
    key = hashlib.sha256(path.encode()).hexdigest()[:16]
    out_dir = f"{store.work_root(spark)}/screenwise/patient_summaries/{key}"
    return RE.rolling_distinct_patients(update_patient_summaries(RE.visits_by_state(load_tables(spark, path)), out_dir))
