"""Personal data in documents, and the words beside it that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their
form; each different value is an entity to protect.  A term in the same document can
reveal it even when the value itself is gone.  How strongly follows from the corpus:
with document counts ``n``, the term tells ``log2(N * n(both) / (n(entity) * n(term)))``
bits about an entity that holds ``log2(N / n(entity))`` bits.  What matters is how many
bits the term leaves unknown, which hardly depends on the size of the corpus: terms
that leave few are replaced by a general word, those that leave hardly any are removed.
Most values and the words that reveal them are rare, so every pair counts; as a few
documents say less than many, the estimate leans a little towards "tells nothing".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise.llm.exact_dedup import columns_of
from screenwise.sources.store import materialize

#: In each pattern a match can only begin where the leftmost one would, so that long runs
#: of one kind of character take linear time.  ``\G`` is the end of the match before.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without a match of this has no valid value of the kind.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){12}+", "phone": r"\+[0-9]"}
REMOVED, GENERALISED = "remove", "generalise"
KINDS = (*PATTERNS, GENERALISED, REMOVED)
#: So many documents in which a term would say nothing about an entity are added to those that have the term.
PRIOR_DOCUMENTS = 0.5
#: A term that tells a smaller share of an entity's bits stays: the entity is then in so many documents that any word leaves little unknown.
LEAST_SHARE = 0.5
#: A word, with inner hyphens, apostrophes and joiners.
TERM = r"[\p{L}\p{M}\p{N}]++(?:['\u2019\u2010\u2011\u200c\u200d-][\p{L}\p{M}\p{N}]++)*+"
#: Matches are put together in blocks of so many, as adding to a long array copies it.
BLOCK = 256
_IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _passes_luhn(digits: Column) -> Column:
    def value(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * (i % 2 + 1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    values = F.transform(F.split(F.reverse(digits), ""), value)
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _located(text: Column, pattern: str) -> Column:
    """All matches as (``start``, ``end``, ``value``)."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("left"), matches.alias("value"))  # the last has no value
    nothing = "CAST(array() AS array<struct<start:int,end:int,value:string>>)"

    def append(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["left"])
        end = start + F.length(piece["value"])
        one = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(one)).alias("found"))

    def in_blocks(pieces: Column) -> Column:
        def append_block(state: Column, number: Column) -> Column:
            begin = F.struct(state["at"].alias("at"), F.expr(nothing).alias("found"))
            return F.aggregate(F.slice(pieces, number * BLOCK + 1, F.lit(BLOCK)), begin, append, lambda block: F.struct(
                block["at"].alias("at"), F.concat(state["blocks"], F.array(block["found"])).alias("blocks")
            ))

        numbers = F.sequence(F.lit(0), F.floor(F.size(pieces) / BLOCK).cast("int"))
        begin = F.struct(F.lit(0).alias("at"), F.expr(f"slice(array({nothing}), 1, 0)").alias("blocks"))
        return F.flatten(F.aggregate(numbers, begin, append_block, lambda state: state["blocks"]))

    return F.filter(F.transform(F.array(pieces), in_blocks)[0], lambda m: m["value"].isNotNull())


def _values_of(kind: str, text: Column) -> Column:
    def named(m: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), *[m[f].alias(f) for f in ("start", "end", "value")])

    return F.transform(F.filter(_located(text, PATTERNS[kind]), lambda m: _is_valid(kind, m["value"])), named)


def personal_data(text: Column) -> Column:
    """The valid values in a text, by kind and place: an array of (``kind``, ``start``, ``end``, ``value``).

    Places count code points, the end exclusive.  Values of one kind don't overlap:
    each search goes on behind the match before, whether or not that was valid.
    """
    nothing = F.expr("CAST(array() AS array<struct<kind:string,start:int,end:int,value:string>>)")
    return F.concat(*[F.when(text.rlike(HINTS[kind]), _values_of(kind, text)).otherwise(nothing) for kind in PATTERNS])


def _without_values(text: Column, found: Column) -> Column:
    """The text with spaces in place of the values ``found`` in it, so that all else keeps its place."""
    ordered = F.array_sort(F.transform(found, lambda f: F.struct(f["start"].alias("start"), f["end"].alias("end"))))

    def blank(state: Column, span: Column) -> Column:
        gap = F.substr(text, state["at"] + 1, F.greatest(F.lit(0), span["start"] - state["at"]))
        spaces = F.repeat(F.lit(" "), F.greatest(F.lit(0), span["end"] - F.greatest(state["at"], span["start"])))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["parts"], F.array(gap, spaces)).alias("parts"))

    begin = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<string>)").alias("parts"))
    blanked = F.aggregate(ordered, begin, blank, lambda state: F.array_join(F.concat(state["parts"], F.array(F.substr(text, state["at"] + 1))), ""))
    return F.when(F.size(found) > 0, blanked).otherwise(text)


def _with_entities(found: DataFrame) -> DataFrame:
    """The documents with personal data: ``in_doc``, ``in_text``, ``terms`` and ``entities``, an array of (``n_entity``, ``documents``).

    ``documents`` stands for the set of documents that have an entity, ``n_entity`` for
    their number.  A term tells the same about all entities with one set, so these
    count as one; else a list of many addresses would meet each of its words many times.
    """
    values = found.select(F.col("doc_id").alias("in_doc"), F.col("text_key").alias("in_text"), F.explode("entities").alias("value"))
    documents = F.sum(F.xxhash64("in_doc", "in_text").cast("decimal(20,0)"))
    sets = values.groupBy(F.col("value").alias("known")).agg(F.count("*").alias("n_entity"), documents.alias("documents"))
    own = values.join(sets, values["value"] == sets["known"]).groupBy("in_doc", "in_text").agg(
        F.collect_set(F.struct("n_entity", "documents")).alias("sets")
    )
    same = found["doc_id"].eqNullSafe(own["in_doc"]) & (found["text_key"] == own["in_text"])
    return found.join(own, same).select("in_doc", "in_text", "terms", F.col("sets").alias("entities"))


def disclosing_terms(holders: DataFrame, words: DataFrame, total: int, generalise_bits: float, remove_bits: float) -> DataFrame:
    """Pairs of entity and term of which the term reveals too much, with the ``action`` to take.

    ``holders`` comes from :func:`_with_entities`, ``words`` has the array ``words`` of
    the different terms of each of the ``total`` documents.
    """
    own = F.array_distinct(F.transform("terms", lambda t: t["value"]))
    pairs = holders.select(F.explode("entities").alias("entity"), own.alias("own")).select("entity", F.explode("own").alias("term"))
    pairs = pairs.groupBy("entity", "term").agg(F.count("*").alias("both"))
    terms = words.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n_term"))
    counted = pairs.join(terms, pairs["term"] == terms["word"])
    by_chance = F.col("entity.n_entity") / F.lit(float(total))
    told = F.log2((F.col("both") + PRIOR_DOCUMENTS * by_chance) / (F.col("n_term") + PRIOR_DOCUMENTS) / by_chance)
    held = -F.log2(by_chance)
    unknown, tells = held - told, told >= LEAST_SHARE * held
    action = F.when(tells & (unknown <= remove_bits), REMOVED).when(tells & (unknown <= generalise_bits), GENERALISED)
    return counted.select("entity", "term", action.alias("action")).where("action is not null")


def find_disclosures(docs: DataFrame, generalise_bits: float = 2.0, remove_bits: float = 1.0) -> DataFrame:
    """Personal data and disclosing terms of every document.

    A term is removed if it leaves at most ``remove_bits`` of an entity unknown, so that one in
    two documents with the term has the entity, and generalised up to ``generalise_bits``, one
    in four.

    Returns one row per row of ``docs``: ``doc_id``, ``text_key`` (a hash of the text, to
    tell rows with one ``doc_id`` apart) and ``spans``, an array of (``kind``, ``start``,
    ``end``) in the order of :data:`KINDS`, then place.  Kinds are those of the values,
    then ``generalise`` and ``remove`` for terms.  Every mention of a term counts in the
    documents that have a value it discloses, so documents without personal data have no
    spans.  A null text counts as empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    searched = texts.select("doc_id", "text", personal_data(F.col("text")).alias("found"))
    rest = _without_values(F.col("text"), F.col("found"))
    terms = F.transform(_located(F.col("rest"), TERM), lambda m: F.struct(F.lower(m["value"]).alias("value"), m["start"].alias("start"), m["end"].alias("end")))
    found = materialize(searched.select("doc_id", "text", "found", F.when(F.size("found") > 0, rest).alias("rest")).select(
        "doc_id", F.xxhash64("text").alias("text_key"),
        F.transform("found", lambda f: F.struct(f["kind"], f["start"], f["end"])).alias("spans"),
        F.array_distinct(F.transform("found", lambda f: f["value"])).alias("entities"),
        F.when(F.col("rest").isNotNull(), terms).alias("terms"),
    ))
    words = F.array_distinct(F.transform(F.regexp_extract_all(rest, F.lit(TERM), F.lit(0)), F.lower))
    holders = _with_entities(found)
    actions = disclosing_terms(holders, searched.select(words.alias("words")), found.count(), generalise_bits, remove_bits)
    actions = actions.withColumnsRenamed({"entity": "of", "term": "by"})
    seen = holders.select("in_doc", "in_text", F.explode("entities").alias("entity"), "terms").select("in_doc", "in_text", "entity", F.explode("terms").alias("t"))
    acted = seen.join(actions, (seen["entity"] == actions["of"]) & (seen["t.value"] == actions["by"]))
    acted = acted.groupBy("in_doc", "in_text", "t.start", "t.end").agg(F.max("action").alias("kind"))  # remove wins
    more = acted.groupBy("in_doc", "in_text").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("more"))
    both = found.join(more, found["doc_id"].eqNullSafe(more["in_doc"]) & (found["text_key"] == more["in_text"]), "left")
    return both.select("doc_id", "text_key", F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.concat("spans", "more")).alias("spans"))


def sanitise(docs: DataFrame, disclosures: DataFrame) -> DataFrame:
    """``docs`` with ``text`` sanitised: values give way to ``[KIND]``, terms to ``[TERM]`` or nothing.

    ``disclosures`` comes from :func:`find_disclosures`.  Of overlapping spans the first
    is replaced, and what others cover beyond it is removed.
    """
    needed = disclosures.where(F.size("spans") > 0).groupBy(F.col("doc_id").alias("in_doc"), F.col("text_key").alias("in_text"))
    needed = needed.agg(F.first("spans").alias("found spans"))
    spans = needed["found spans"]
    same = docs["doc_id"].eqNullSafe(needed["in_doc"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == needed["in_text"])
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def replace(state: Column, span: Column) -> Column:
        gap = F.substr(docs["text"], state["at"] + 1, F.greatest(F.lit(0), span["start"] - state["at"]))
        label = F.when(span["start"] < state["at"], "").when(span["kind"] == REMOVED, "").when(span["kind"] == GENERALISED, "[TERM]")
        label = label.otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["text"], gap, label).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.aggregate(ordered, start, replace, lambda state: F.concat(state["text"], F.substr(docs["text"], state["at"] + 1)))
    text = F.when(spans.isNull(), docs["text"]).otherwise(clean).alias("text")
    columns = [text if name == "text" else column for name, column in zip(docs.columns, columns_of(docs), strict=True)]
    return docs.join(needed, same, "left").select(*columns)
