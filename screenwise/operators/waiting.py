"""How long abnormal screenings wait for a follow-up, counting those still waiting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_date
from .sql_fragments import sql_date

DEFAULT_AS_OF = "2025-06-01"


def follow_up_survival(tables: Mapping[str, DataFrame], as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Share of abnormal screenings still without follow-up after each number of days (product-limit estimate).

    A screening that waits at ``as_of`` counts among those ``at_risk`` for as long as it has
    waited.  Screenings whose follow-ups have no valid date on or after the screening are
    left out, since their delay is unknown.
    """
    today = F.lit(as_of).cast("date")
    abnormal = tables["screening"].where(F.col("result").isin("Positive", "Abnormal"))
    abnormal = abnormal.select("screening_id", parse_date("screening_date").alias("screened_on")).where(F.col("screened_on") <= today)
    followed = tables["follow_up"].select("screening_id", parse_date("follow_up_date").alias("followed_on"))
    first = F.min(F.when(F.col("followed_on") >= F.col("screened_on"), F.col("followed_on")))
    first = abnormal.distinct().join(followed, "screening_id").groupBy("screening_id", "screened_on").agg(first.alias("first_on"), F.lit(True).alias("has_rows"))
    waits = abnormal.join(first, ["screening_id", "screened_on"], "left").where("has_rows is null or first_on is not null")
    in_time = F.coalesce(F.col("first_on") <= today, F.lit(False))
    waits = waits.select(F.datediff(F.when(in_time, F.col("first_on")).otherwise(today), "screened_on").alias("days"), in_time.alias("in_time"))
    days = waits.groupBy("days").agg(F.count("*").alias("n"), F.count_if("in_time").alias("followed_up"))
    # One row per number of days from here on.
    days = days.withColumn("at_risk", F.sum("n").over(Window.orderBy(F.desc("days")))).where("followed_up > 0")
    left = F.product(1 - F.col("followed_up") / F.col("at_risk")).over(Window.orderBy("days"))
    return days.select("days", "at_risk", "followed_up", left.alias("waiting_share")).orderBy("days")


FOLLOW_UP_SURVIVAL_SQL = f"""
WITH abnormal AS (
    SELECT screening_id, {sql_date("screening_date")} AS day FROM screening
    WHERE result IN ('Positive', 'Abnormal') AND {sql_date("screening_date")} <= DATE '{DEFAULT_AS_OF}'
),
waits AS (
    SELECT day, (SELECT count(*) FROM follow_up f WHERE f.screening_id = a.screening_id) AS n,
           (SELECT min({sql_date("f.follow_up_date")}) FROM follow_up f
            WHERE f.screening_id = a.screening_id AND {sql_date("f.follow_up_date")} >= a.day) AS first
    FROM abnormal a
),
timed AS (
    SELECT CASE WHEN first <= DATE '{DEFAULT_AS_OF}' THEN first - day ELSE DATE '{DEFAULT_AS_OF}' - day END AS days,
           coalesce(first <= DATE '{DEFAULT_AS_OF}', false) AS done
    FROM waits WHERE n = 0 OR first IS NOT NULL
),
steps AS (
    SELECT d.days, (SELECT count(*) FROM timed t WHERE t.days >= d.days) AS at_risk, count(*) AS followed_up FROM timed d WHERE done GROUP BY d.days
)
SELECT CAST(days AS INTEGER) AS days, at_risk, followed_up, product(1 - followed_up / at_risk) OVER (ORDER BY days) AS waiting_share FROM steps
"""
