"""Records of the same person, found despite misspelt names.

Two names differ by at most one character only if they have a text in common once
each may lose one character.  So people born on one day meet where they share such a
text of their last names, and those who do are parted once more by their first names.
What then meets is compared exactly.  Neither a frequent name nor a frequent date of birth
brings together records that don't look alike, and equal records are taken as one throughout.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_date
from .components import connected_components

#: Entered where the date of birth is unknown.
PLACEHOLDER_BIRTH = "1900-01-01"


def _plain(name: str) -> Column:
    """A name without outer spaces and with A-Z in lower case; null when blank."""
    return F.nullif(F.translate(F.trim(name), ascii_uppercase, ascii_lowercase), F.lit(""))


def _shortened(name: str, block: str) -> Column:
    """Hashes of a name, and of the name without each one of its characters, within a block."""
    return F.expr(f"array_distinct(transform(sequence(0, length({name})), i -> xxhash64({block}, concat(left({name}, i - 1), substring({name}, i + 1)))))")


def _alike(a: str, b: str) -> Column:
    return F.levenshtein(F.col(a), F.col(b), 1) >= 0


def match_people(records: DataFrame) -> DataFrame:
    """The person behind every record: ``record_id``, ``person_id`` (the person's first record) and ``n_records``.

    ``records`` has the text columns ``record_id``, ``first_name``, ``last_name`` and ``date_of_birth``.
    Records link when they have one date of birth and their first names, and likewise their last
    names, differ by at most one character.  Linked records are one person, also over others.  A
    record without a name or a valid date of birth is a person of its own.
    """
    birth = F.nullif(parse_date("date_of_birth"), F.lit(PLACEHOLDER_BIRTH).cast("date"))
    records = records.select("record_id", birth.alias("birth"), _plain("first_name").alias("first"), _plain("last_name").alias("last"))
    complete = F.col("birth").isNotNull() & F.col("first").isNotNull() & F.col("last").isNotNull()
    people = records.where(complete).groupBy("birth", "first", "last").agg(F.min("record_id").alias("node"), F.count("*").alias("n"))

    # Blocks and cells have many rows for each person, so these carry no more than they need, and are
    # merged, as Spark would take them for no larger than the table of people and might broadcast them.
    blocks = people.select("node", "first", F.explode(_shortened("last", "birth")).alias("block"))
    shared = blocks.groupBy("block").agg(F.count("*").alias("n")).where("n > 1").select("block")
    cells = blocks.join(shared.hint("merge"), "block").select("node", F.explode(_shortened("first", "block")).alias("cell"))
    others = cells.select(F.col("node").alias("other_node"), F.col("cell").alias("other_cell"))
    met = cells.join(others.hint("merge"), (F.col("cell") == F.col("other_cell")) & (F.col("node") < F.col("other_node")))
    names = people.select("node", "birth", "first", "last")
    other_names = names.select(*[F.col(c).alias(f"other_{c}") for c in names.columns])
    pairs = met.select("node", "other_node").distinct().join(names, "node").join(other_names, "other_node")
    alike = (F.col("birth") == F.col("other_birth")) & _alike("first", "other_first") & _alike("last", "other_last")
    links = pairs.where(alike).select("node", "other_node")

    found = people.join(connected_components(links), "node", "left").withColumn("person_id", F.coalesce("component", "node"))
    sizes = found.groupBy("person_id").agg(F.sum("n").alias("n_records"))
    found = found.join(sizes, "person_id").select("birth", "first", "last", "person_id", "n_records")
    matched = records.join(found, ["birth", "first", "last"], "left")
    return matched.select("record_id", F.coalesce("person_id", "record_id").alias("person_id"), F.coalesce("n_records", F.lit(1)).cast("long").alias("n_records"))
