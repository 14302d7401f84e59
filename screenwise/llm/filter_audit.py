"""How text filters interact: what each one removes, in any order.

Each filter is stored as a table of the ids that it fails.  Which documents are
left depends only on the set of filters applied so far, not on their order, so
every set is looked at once:

- documents that no filter of the set fails survive it (left anti join);
- of the documents that one more filter fails, those that the set has left are
  removed by it (left anti join), the others were gone already (left semi join).

The figures for all orders are then read off these sets.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise.llm.exact_dedup import sha256
from screenwise.sources.store import materialize

MAX_FILTERS = 6  # their orders grow with the factorial


def text_filters() -> dict[str, Column]:
    """Conditions on the column ``text`` that mark a document as bad.

    A: short; B: repeats its words; C: shouts; D: holds marks of code and tables.
    Words are runs without ASCII white space.
    """
    spaced = F.split(F.translate("text", "\t\n\x0b\f\r", " " * 5), " ")
    words = F.size(F.array_remove(spaced, ""))
    different = F.size(F.array_remove(F.array_distinct(spaced), ""))
    return {
        "A": words < 100,
        "B": 100 * different < 80 * words,
        "C": 100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 10 * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def failing_ids(docs: DataFrame, filters: Mapping[str, Column]) -> dict[str, DataFrame]:
    """For each filter a stored table of the ``doc_id`` whose text meets its condition; texts are read once."""
    whole = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    judged = materialize(whole.select("doc_id", *[failed.alias(name) for name, failed in filters.items()]))
    return {name: materialize(judged.where(F.col(name)).select("doc_id").distinct()) for name in filters}


def later_copies(docs: DataFrame) -> DataFrame:
    """A stored table of the ``doc_id`` whose text a document with a smaller one has as well."""
    digests = docs.select("doc_id", sha256(F.coalesce("text", F.lit(""))).alias("digest"))
    shared = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    shared = materialize(shared.where("first_id < last_id")).withColumnRenamed("digest", "same")
    copies = digests.join(shared, (digests["digest"] == shared["same"]) & (digests["doc_id"] > shared["first_id"]), "left_semi")
    return materialize(copies.select("doc_id").distinct())


def audit_filters(docs: DataFrame, failing: Mapping[str, DataFrame], labels: DataFrame, part: str = "lang") -> DataFrame:
    """What every filter does at every place in every order of the filters.

    ``failing`` has for each filter's one-letter name the ids that fail it, ``labels`` the
    columns ``doc_id``, ``quality`` and ``toxic``.  Returns one row per ``part`` (value of that
    column of ``docs``, null as empty string), ``filter_order`` and ``step``, with the number of
    documents ``kept`` after the step, ``removed`` in it, ``redundant`` (failing, but removed
    before), ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost``
    (removed and labelled so), and ``shapley``, what the filter removes summed over all orders.

    Documents that share a ``doc_id`` fail together and count each; one is labelled good or
    toxic if any row of its labels says so.  A missing id is an id like any other.
    """
    if not 1 <= len(failing) <= MAX_FILTERS or any(len(name) != 1 for name in failing):
        raise ValueError(f"1 to {MAX_FILTERS} filters with names of one letter are needed")
    names = list(failing)
    bits = {name: 1 << place for place, name in enumerate(names)}
    every = sum(bits.values())
    sets = F.sequence(F.lit(0), F.lit(every))  # each the sum of its filters' bits
    fails = reduce(DataFrame.union, [
        ids.select(F.col("doc_id").alias("failing_id"), F.lit(bits[name]).alias("failed")) for name, ids in failing.items()
    ])
    labelled = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")
    )
    rows = docs.select("doc_id", F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"))
    rows = materialize(rows.join(labelled, rows["doc_id"].eqNullSafe(labelled["labelled_id"]), "left").drop("labelled_id"))

    tried = rows.join(fails, rows["doc_id"].eqNullSafe(fails["failing_id"])).drop("failing_id").withColumnRenamed("failed", "filter")
    tried = materialize(tried).withColumn("before", F.explode(F.filter(sets, lambda s: s.bitwiseAND(F.col("filter")) == 0)))
    present = rows.withColumn("before", F.explode(sets))

    def gone(of: DataFrame) -> Column:
        """The document fails a filter of the set ``before``."""
        return of["doc_id"].eqNullSafe(fails["failing_id"]) & (of["before"].bitwiseAND(fails["failed"]) != 0)

    survivors = present.join(fails, gone(present), "left_anti").groupBy("part", "before").agg(F.count("*").alias("kept"))
    removed = tried.join(fails, gone(tried), "left_anti").groupBy("part", "filter", "before").agg(
        F.count("*").alias("removed"), F.sum("good").alias("good_lost"), F.sum("toxic").alias("toxic_lost")
    )
    redundant = tried.join(fails, gone(tried), "left_semi").groupBy("part", "filter", "before").agg(F.count("*").alias("redundant"))
    survivors, removed = materialize(survivors), materialize(removed)

    steps = []
    for order in permutations(names):
        before = 0
        for step, name in enumerate(order, 1):
            steps.append((len(steps), "".join(order), step, bits[name], before, before | bits[name]))
            before |= bits[name]
    orders = docs.sparkSession.createDataFrame(steps, "place int, filter_order string, step int, filter int, before int, after int")
    shares = orders.join(removed, ["filter", "before"]).groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    unique = removed.where(F.col("before") + F.col("filter") == every).select("part", "filter", F.col("removed").alias("unique_fails"))

    places = survivors.where("before = 0").select("part", F.explode(F.sequence(F.lit(0), F.lit(len(steps) - 1))).alias("place"))
    report = places.join(F.broadcast(orders), "place").join(removed, ["part", "filter", "before"], "left").join(redundant, ["part", "filter", "before"], "left")
    report = report.join(survivors.withColumnRenamed("before", "after"), ["part", "after"], "left")
    report = report.join(unique, ["part", "filter"], "left").join(shares, ["part", "filter"], "left")
    counts = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return report.select("part", "filter_order", "step", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
