"""No-show rates that compare fairly between providers, or clinics, of different size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .current import current_appointments
from .master import NO_SHOW
from .sql_fragments import CURRENT_APPOINTMENT_CTE


def shrunken_provider_rates(appointment: DataFrame) -> DataFrame:
    """No-show rate of each provider and clinic, and the same pulled towards the overall rate.

    A rate over few appointments is mostly chance.  How much rates really differ between
    providers follows from how much more they vary than chance explains; each rate keeps
    the part of its distance from the overall one that this makes likely.
    """
    current = current_appointments(appointment, ["provider_id", "location_id", "status"])
    units = [F.struct(F.lit(unit).alias("unit"), F.col(key).alias("id")) for unit, key in (("provider", "provider_id"), ("clinic", "location_id"))]
    each = current.select(F.explode(F.array(*units)).alias("of"), F.when(F.col("status") == NO_SHOW, 1).otherwise(0).alias("missed"))
    each = each.groupBy("of.unit", "of.id").agg(F.count("*").alias("appointments"), F.sum("missed").alias("no_shows"))
    n, missed = F.col("appointments").cast("double"), F.col("no_shows")
    whole = each.groupBy(F.col("unit").alias("of_unit")).agg(
        F.count("*").alias("ids"), F.sum(n).alias("total"), (F.sum(missed) / F.sum(n)).alias("overall"), F.sum(n * n).alias("squares"), F.sum(missed * missed / n).alias("spread")
    )
    overall, total = F.col("overall"), F.col("total")
    by_chance = overall * (1 - overall)
    more = F.col("spread") - total * overall * overall - (F.col("ids") - 1) * by_chance
    whole = whole.withColumn("between", F.when(F.col("ids") > 1, F.greatest(more / (total - F.col("squares") / total), F.lit(0.0))).otherwise(0.0))
    rate = missed / n
    pulled = F.when(F.col("between") > 0, overall + (rate - overall) * F.col("between") / (F.col("between") + by_chance / n)).otherwise(overall)
    return each.join(F.broadcast(whole), F.col("unit") == F.col("of_unit")).select(  # a row per kind of unit
        "unit", "id", "appointments", "no_shows", rate.alias("no_show_rate"), pulled.alias("shrunken_rate")
    )


SHRUNKEN_PROVIDER_RATES_SQL = f"""
WITH {CURRENT_APPOINTMENT_CTE},
each AS (
    SELECT 'provider' AS unit, provider_id AS id, count(*) AS n, count(*) FILTER (WHERE status = 'No-Show') AS s FROM current_appointment GROUP BY provider_id
    UNION ALL
    SELECT 'clinic', location_id, count(*), count(*) FILTER (WHERE status = 'No-Show') FROM current_appointment GROUP BY location_id
),
overall AS (SELECT unit, sum(s) / sum(n) AS m, count(*) AS k, sum(n) AS total, sum(CAST(n AS DOUBLE) * n) AS squares FROM each GROUP BY unit),
variance AS (
    SELECT o.unit, m, CASE WHEN any_value(k) > 1 THEN
               greatest(0, (sum(n * (s / n - m) ** 2) - (any_value(k) - 1) * m * (1 - m)) / (any_value(total) - any_value(squares) / any_value(total))) ELSE 0 END AS v
    FROM each e JOIN overall o USING (unit) GROUP BY o.unit, m
)
SELECT unit, id, n AS appointments, s AS no_shows, s / n AS no_show_rate,
       CASE WHEN v > 0 THEN m + (s / n - m) * v / (v + m * (1 - m) / n) ELSE m END AS shrunken_rate
FROM each JOIN variance USING (unit)
"""
