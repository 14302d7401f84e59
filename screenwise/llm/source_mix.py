"""Mixing sources to target weights under a cap on repetition.

Each source gets a share of the mix in proportion to its weight.  A source that
would have to be repeated more than ``max_epochs`` times is clamped there, and what
it can't supply goes to the others in proportion to their weights, again and again
until no source is above its cap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenwise.llm.exact_dedup import columns_of
from screenwise.sources.store import materialize

#: Draws fall into this many slices per source; only one slice of a source is ever ordered row by row.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, total: float, max_epochs: float = 3.0) -> DataFrame:
    """Adds ``target`` to ``sources`` (``weight``, ``source_size``): the words to take from each.

    The targets sum to ``total`` unless all sources are clamped.  The loop ends after
    at most one round for each source that gets clamped, and only sums reach the driver.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        above = F.col("weight") * F.lit(level) >= cap
        now, filled, free = sources.agg(
            F.count(F.when(above, 1)), F.sum(F.when(above, cap)), F.sum(F.when(~above, F.col("weight")))
        ).first()
        if now == clamped or not free:
            break
        clamped, level = now, max(level, (total - (filled or 0.0)) / free)
    return sources.withColumn("target", F.when(above, cap).otherwise(F.col("weight") * F.lit(level)))


def mix_sources(docs: DataFrame, weights: DataFrame, max_epochs: float = 3.0, share: float = 1.0, seed: int = 17) -> DataFrame:
    """How many words the mix takes from every document.

    ``weights`` has ``source`` (null is a source too) and a positive ``weight``; documents
    of a source without weight are not taken.  The mix is ``share`` times as large as all
    documents together.  Returns one row per row of ``docs``: ``doc_id``, ``source``,
    ``size`` (its words), ``source_size``, ``target`` (of its source) and ``taken``.

    A source's target is so many whole epochs plus a part of one.  Every document is
    taken in each whole epoch; the part takes documents in an order drawn from ``seed``
    and ``doc_id`` until the target is reached.  The document at which that happens is
    repeated for a fraction of its words, so each source meets its target to the word.
    Reruns take the same, also over differently partitioned rows.
    """
    drawn = F.xxhash64(F.lit(seed), "doc_id", "source", "size")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = materialize(sized.withColumns({"draw": drawn, "slice": F.pmod(drawn, F.lit(SLICES))}))
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    slices = materialize(slices.withColumns({
        "before": F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice")) - F.col("slice_size"),
        "source_size": F.sum("slice_size").over(Window.partitionBy("source")),
    }))
    sources = slices.groupBy(F.col("source").alias("named")).agg(F.first("source_size").alias("source_size"))
    given = weights.select(F.col("source").alias("weighted"), F.col("weight").cast("double").alias("weight"))
    sources = sources.join(given, F.col("named").eqNullSafe(F.col("weighted")), "left").drop("weighted").fillna(0.0, ["weight"])
    sources = materialize(sources)
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    targets = water_fill(sources, total, max_epochs).withColumns({
        "epochs": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0),
    }).withColumn("part", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
    plan = slices.drop("source_size").join(targets, F.col("source").eqNullSafe(F.col("named"))).drop("named", "weight")
    plan = plan.withColumnsRenamed({"source": "of", "slice": "at"})
    rows = sized.join(plan, sized["source"].eqNullSafe(plan["of"]) & (sized["slice"] == plan["at"]))

    # Slices wholly below or above the part need no order; in the one that it ends in, rows are counted up.
    ends_here = (F.col("before") < F.col("part")) & (F.col("before") + F.col("slice_size") > F.col("part"))
    whole = F.when(F.col("before") < F.col("part"), F.col("size")).otherwise(0)
    order = Window.partitionBy("of", "at").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ended = rows.where(ends_here).withColumn("reached", F.col("before") + F.coalesce(F.sum("size").over(order), F.lit(0)))
    ended = ended.withColumn("extra", F.greatest(F.lit(0), F.least(F.col("size"), F.col("part") - F.col("reached"))))
    taken = rows.where(~ends_here).withColumn("extra", whole).unionByName(ended.drop("reached"))
    return taken.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("epochs") * F.col("size") + F.col("extra")).cast("long").alias("taken")
    )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``mix`` takes it, rounded to whole documents.

    Texts are never cut.  A document without words is kept once.  ``mix`` comes from
    :func:`mix_sources`; rows that share a ``doc_id`` are repeated alike.
    """
    copies = F.when(F.max("size") > 0, F.round(F.max("taken") / F.max("size"))).otherwise(1).cast("int")
    repeats = mix.groupBy(F.col("doc_id").alias("taken_id")).agg(copies.alias("copies")).where("copies > 0")
    joined = docs.join(repeats, docs["doc_id"].eqNullSafe(repeats["taken_id"]))
    row = F.struct(*columns_of(docs))
    return joined.select(F.explode(F.array_repeat(row, repeats["copies"])).alias("row")).select("row.*")
