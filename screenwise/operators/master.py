"""The master analysis table: one row per current appointment and matching screening.

Current appointments are left-joined to the patient, the appointment's own
insurance plan, the clinic location, the provider, the screening type and the
screening.  Two screenings of one appointment give two rows; unmatched keys give
nulls.  Derived columns: fractional age at the visit, age group, month, year and
0/1 outcome flags.

Every dimension is unique on its key, so a left join to it never changes the
row count.  :func:`build_master` therefore joins only the dimensions that the
requested columns need; the screening join, which can fan rows out, is always
made.  Join order is chosen for partition reuse: the current-version merge
leaves rows hash-partitioned by ``appointment_id``, which the screening join
reuses without a second exchange of the fact side.  That join is written as an
inner join plus the appointments without a screening, so a hot appointment
(very many screening rows) can be split by AQE.  Fixed-size lookups
(insurance plans, screening types) are broadcast explicitly; locations,
providers and patients grow with the data, so Spark chooses between broadcast
and sort-merge from their measured size, and AQE splits skewed keys (a large
clinic takes about a tenth of all visits).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import age_group, fractional_age, parse_date, year_month
from ..functions.ratios import flag
from .current import current_appointments

APPOINTMENT_COLUMNS = (
    "appointment_id",
    "patient_id",
    "insurance_plan_id",
    "location_id",
    "provider_id",
    "screening_type_id",
    "scheduled_date",
    "status",
    "lead_time_days",
    "created_at",
    "updated_at",
)

# Dimension -> (table, join key, columns it contributes).
DIMENSIONS: dict[str, tuple[str, str, tuple[str, ...]]] = {
    "patient": ("patient", "patient_id", ("date_of_birth", "gender", "ethnicity", "education_level", "zip_code")),
    "plan": ("insurance_type", "insurance_plan_id", ("plan_name", "coverage_type")),
    "location": ("clinic_location", "location_id", ("city", "state", "facility_type")),
    "provider": ("provider", "provider_id", ("provider_name", "specialty")),
    "test": ("screening_type", "screening_type_id", ("screening_name", "screening_modality")),
}
FIXED_SIZE_DIMENSIONS = {"plan", "test"}

SCREENING_COLUMNS = ("result", "screening_date")
DERIVED_COLUMNS = ("age", "age_group", "year_month", "year", "no_show", "completed", "abnormal")

MASTER_COLUMNS: tuple[str, ...] = (
    APPOINTMENT_COLUMNS
    + DIMENSIONS["patient"][2]
    + DIMENSIONS["plan"][2]
    + DIMENSIONS["location"][2]
    + DIMENSIONS["provider"][2]
    + DIMENSIONS["test"][2]
    + SCREENING_COLUMNS
    + DERIVED_COLUMNS
)

# Inputs of each derived column.
_DERIVED_INPUTS = {
    "age": ("date_of_birth", "scheduled_date"),
    "age_group": ("date_of_birth", "scheduled_date"),
    "year_month": ("scheduled_date",),
    "year": ("scheduled_date",),
    "no_show": ("status",),
    "completed": ("status",),
    "abnormal": ("result",),
}

NO_SHOW, COMPLETED, SCHEDULED = "No-Show", "Completed", "Scheduled"
ABNORMAL_RESULTS = ("Positive", "Abnormal")


def is_abnormal(result: F.Column | str) -> F.Column:
    """Result exactly 'Positive' or 'Abnormal' (case-sensitive); null is not abnormal."""
    c = F.col(result) if isinstance(result, str) else result
    return F.coalesce(c.isin(*ABNORMAL_RESULTS), F.lit(False))


def _needed_inputs(columns: Iterable[str]) -> set[str]:
    needed: set[str] = set()
    for c in columns:
        if c not in MASTER_COLUMNS:
            raise ValueError(f"unknown master column {c!r}")
        needed.add(c)
        needed.update(_DERIVED_INPUTS.get(c, ()))
    return needed


def _left_join_fanning_out(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on ``key`` where ``left`` is unique on ``key`` and ``right`` may not be.

    Written as an inner join plus the unmatched left rows.  In a plain left
    outer join Spark can split only the left side of a skewed key, yet here the
    side that can hold a hot key (many screenings of one appointment) is the
    right one; in an inner join AQE splits either side, and the unmatched rows
    come from an anti join against the right side's distinct keys, which are
    combined map-side before the shuffle.
    """
    # The key is never null; stating it up front makes both branches read the
    # same left plan, so Spark reuses its exchange instead of shuffling it twice.
    left = left.where(F.col(key).isNotNull())
    matched = left.join(right, key, "inner")
    right_keys = right.select(key).distinct()
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields if f.name != key]
    unmatched = left.join(right_keys, key, "left_anti").select("*", *missing)
    return matched.unionByName(unmatched)


def build_master(
    tables: Mapping[str, DataFrame],
    columns: Iterable[str] | None = None,
    current: DataFrame | None = None,
) -> DataFrame:
    """The master table, restricted to ``columns`` (all 34 by default).

    ``current`` may pass an already merged current-appointment frame (for
    instance a stored table or a streaming micro-batch state).
    """
    wanted = tuple(MASTER_COLUMNS if columns is None else columns)
    needed = _needed_inputs(wanted)

    keep = [c for c in APPOINTMENT_COLUMNS if c in needed or c == "appointment_id"]
    for _, key, cols in DIMENSIONS.values():
        if needed.intersection(cols):
            keep.append(key)
    keep = list(dict.fromkeys(keep))
    if current is None:
        df = current_appointments(tables["appointment"], keep)
    else:
        df = current.select(*keep)
    if "scheduled_date" in needed:
        df = df.withColumn("scheduled_date", parse_date("scheduled_date"))

    screening_cols = [c for c in SCREENING_COLUMNS if c in needed]
    scr = tables["screening"].select("appointment_id", *screening_cols)
    if "screening_date" in screening_cols:
        scr = scr.withColumn("screening_date", parse_date("screening_date"))
    df = _left_join_fanning_out(df, scr, "appointment_id")

    for dim, (table, key, cols) in DIMENSIONS.items():
        use = [c for c in cols if c in needed]
        if not use:
            continue
        side = tables[table].select(key, *use)
        if "date_of_birth" in use:
            side = side.withColumn("date_of_birth", parse_date("date_of_birth"))
        if dim in FIXED_SIZE_DIMENSIONS:
            side = F.broadcast(side)
        df = df.join(side, key, "left")

    derived = {
        "age": lambda: fractional_age("date_of_birth", "scheduled_date"),
        "age_group": lambda: age_group(fractional_age("date_of_birth", "scheduled_date")),
        "year_month": lambda: year_month("scheduled_date", missing="NaT"),
        "year": lambda: F.year("scheduled_date"),
        "no_show": lambda: flag(F.col("status") == NO_SHOW),
        "completed": lambda: flag(F.col("status") == COMPLETED),
        "abnormal": lambda: flag(F.col("result").isin(*ABNORMAL_RESULTS)),
    }
    return df.select(*[derived[c]().alias(c) if c in derived else F.col(c) for c in wanted])


def _master_sql() -> str:
    from .sql_fragments import MASTER_CTE

    return f"WITH {MASTER_CTE}\nSELECT {', '.join(MASTER_COLUMNS)} FROM master"


BUILD_MASTER_SQL = _master_sql()
