"""Equal-width histograms shared across series.

The edges come from the overall minimum and maximum of the values, so every
series (a gender, a status) is binned on the same grid.  Only the two edge
scalars travel to the Spark driver; counting happens in one partial-then-final
aggregation keyed by ``(series, bin)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType


def histogram_bin(value: Column, lo0: float, width: float, bins: int) -> Column:
    """1-based bin of ``value``; the maximum lands in the last bin, a constant input in bin 1."""
    if width == 0:
        return F.lit(1)
    raw = F.floor((value.cast("double") - F.lit(lo0)) / F.lit(width)).cast("int") + 1
    return F.least(raw, F.lit(bins))


def equal_width_histogram(
    df: DataFrame, value: str, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Rows ``(*by, bin, lo, hi, count)`` for bins holding at least one non-null value."""
    if bins < 1:
        raise ValueError("bins must be at least 1")
    values = df.where(F.col(value).isNotNull())
    edges = values.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    spark = df.sparkSession
    if edges is None or edges["lo"] is None:
        fields = [f for f in df.schema.fields if f.name in by]
        schema = StructType(
            fields
            + [
                StructField("bin", IntegerType()),
                StructField("lo", DoubleType()),
                StructField("hi", DoubleType()),
                StructField("count", LongType()),
            ]
        )
        return spark.createDataFrame([], schema)
    lo0, hi0 = float(edges["lo"]), float(edges["hi"])
    width = (hi0 - lo0) / bins
    counted = values.groupBy(*by, histogram_bin(F.col(value), lo0, width, bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return counted.select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        (F.lit(lo0) + (F.col("bin") - 1).cast("double") * F.lit(width)).alias("lo"),
        (F.lit(lo0) + F.col("bin").cast("double") * F.lit(width)).alias("hi"),
        "count",
    )
