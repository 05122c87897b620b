"""Benchmark passages in training texts, found with a positional inverted index.

Every text is cut into words once and kept so.  The index has a row (term,
document, position) for every place where one of the asked terms stands, and is
written once, each file ordered by term.  A search reads it from the rarest
terms on: taking each term's place in the item from its places in a document
lines the lists up, and only line-ups on which a window's rarest terms agree go
on to the exact comparison, word by word.

However many items there are, the texts are read a fixed number of times.  Spark
sends the items' terms to every task where they are few, and shuffles by term
where they are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

#: everything in ASCII that is neither a digit nor a lower-case letter ends a word
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: str) -> Column:
    """Lower-cased words of a text; a null text has none."""
    pieces = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BREAK)
    # only the first and last piece can be empty
    return F.filter(pieces, lambda w: w != "")


def _postings(texts: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    places = texts.select("doc", F.posexplode("words").alias("pos", "term"))
    if terms is not None:
        places = places.join(terms.select("term").distinct(), "term", "left_semi")
    return places.select("term", "doc", "pos").sortWithinPartitions("term")


def build_index(docs: DataFrame, id_col: str, text_col: str, terms: DataFrame | None = None) -> DataFrame:
    """Postings (term, doc, pos), in order of term within each part; with ``terms``, only those of its terms."""
    return _postings(docs.select(F.col(id_col).alias("doc"), words_of(text_col).alias("words")), terms)


def term_counts(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of the terms stands in the texts, given as ``words``; absent terms count 0."""
    asked = terms.select("term").distinct()
    found = texts.select(F.explode("words").alias("term")).join(asked, "term", "left_semi")
    return asked.join(found.groupBy("term").count(), "term", "left").select("term", F.coalesce("count", F.lit(0)).alias("n"))


def rarest_terms(items: DataFrame, counts: DataFrame, window: int, probes: int = 2) -> DataFrame:
    """Places (item, at, term) so that every window of every item has its ``probes`` rarest terms among them.

    Adds ``need``: how many probes the windows around each place have.
    """
    placed = items.select("item", F.size("words").alias("size"), F.posexplode("words").alias("at", "term"))
    placed = placed.join(counts, "term")
    starts = F.sequence(F.greatest(F.lit(0), F.col("at") - window + 1), F.least(F.col("at"), F.greatest(F.lit(0), F.col("size") - window)))
    by_window = placed.withColumn("start", F.explode(starts))
    rank = F.row_number().over(Window.partitionBy("item", "start").orderBy("n", "term", "at"))
    chosen = by_window.withColumn("rank", rank).where(F.col("rank") <= probes)
    return chosen.select("item", "start", "at", "term", F.least("size", F.lit(probes)).alias("need"))


def line_ups(index: DataFrame, probes: DataFrame) -> DataFrame:
    """(doc, item, shift) where a window's rarest terms stand in a document as in the item, ``shift`` places on.

    Windows that share a term at a place share its postings: each posting is
    lined up once for each place, not for each window.
    """
    places = probes.select("item", "at", "term").distinct()
    met = index.join(places, "term").select("doc", "item", (F.col("pos") - F.col("at")).alias("shift"), "at")
    met = met.groupBy("doc", "item", "shift").agg(F.collect_set("at").alias("met"))
    need = probes.groupBy("item", "start").agg(F.collect_set("at").alias("ats")).groupBy("item").agg(F.collect_set("ats").alias("sets"))
    agreed = F.exists("sets", lambda ats: F.size(F.array_except(ats, F.col("met"))) == 0)
    return met.join(need, "item").where(agreed).select("doc", "item", "shift")


def _matches(found: DataFrame, window: int) -> DataFrame:
    """Exact runs (doc, item, first, end) of document words, from rows with both word lists and a shift.

    A run is a stretch of at least a window (or a whole shorter item) of equal words.
    """
    size = F.size("item_words")
    low, high = F.greatest(F.lit(0), -F.col("shift")), F.least(size, F.size("doc_words") - F.col("shift"))
    differ = F.filter(F.sequence(low, high), lambda k: (k == high) | (F.get("item_words", k) != F.get("doc_words", k + F.col("shift"))))
    ends = found.where(high > low).withColumn("_low", low).withColumn("_ends", differ)
    starts = F.concat(F.array(F.col("_low")), F.transform("_ends", lambda k: k + 1))
    runs = F.arrays_zip(starts.alias("a"), F.col("_ends").alias("b"))
    run = ends.select("doc", "item", "shift", size.alias("size"), F.explode(runs).alias("run"))
    run = run.select("doc", "item", "shift", "size", F.col("run.a").alias("a"), F.col("run.b").alias("b"))
    long = run.where(F.col("b") - F.col("a") >= F.least(F.lit(window), F.col("size")))
    return long.select("doc", "item", (F.col("a") + F.col("shift")).alias("first"), (F.col("b") + F.col("shift")).alias("end"))


def _search(texts: DataFrame, items: DataFrame, item_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """The matches of ``phrase_matches`` in texts stored as (doc, words)."""
    named = items.select(F.col(item_col).cast("string").alias("item_id"), words_of(item_text_col).alias("words"))
    named = materialize(named.where(F.size("words") > 0).distinct().withColumn("item", F.xxhash64("words")), "items")
    asked = named.select("item", "words").distinct()
    counts = materialize(term_counts(texts, asked.select(F.explode("words").alias("term"))), "terms")
    probes = materialize(rarest_terms(asked, counts, window), "probes")
    ups = materialize(line_ups(materialize(_postings(texts, probes), "postings"), probes), "line_ups")
    both = ups.join(asked.select("item", F.col("words").alias("item_words")), "item")
    # only texts with a line-up take part in the exact comparison
    lined_up = texts.join(ups.select("doc").distinct(), "doc", "left_semi")
    both = both.join(lined_up.select("doc", F.col("words").alias("doc_words")), "doc")
    found = _matches(both, window).distinct().join(named.select("item", "item_id"), "item")
    return materialize(found.select("doc", "item_id", "first", "end"), "matches")


def phrase_matches(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """(doc, item_id, first, end): stretches of a document's words that stand in an item, ``window`` (10) words at least.

    An item with fewer words is looked for as a whole; one without words, or a
    null text, matches nothing.  Items of equal words are looked for once, and
    an id may have several texts.  ``item_id`` is a string, null for an item
    without an id.  Document ids should be unique and not null: matches of rows
    that share one are merged, and rows without one give none.  Without
    documents or items the result is empty.
    """
    return _search(materialize(docs.select(F.col(id_col).alias("doc"), words_of(text_col).alias("words")), "words"), items, **options)


def near_matches(index: DataFrame, items: DataFrame, span: int) -> DataFrame:
    """(doc, item, first): places from which all of an item's terms stand within ``span`` words, in any order.

    ``items`` has ``item`` and its distinct ``terms``; the index must hold them.
    """
    asked = items.select("item", F.size(F.array_distinct("terms")).alias("size"), F.explode(F.array_distinct("terms")).alias("term"))
    ahead = Window.partitionBy("item", "doc").orderBy("pos").rangeBetween(0, span - 1)
    seen = index.join(asked, "term").withColumn("seen", F.size(F.collect_set("term").over(ahead)))
    return seen.where(F.col("seen") == F.col("size")).select("doc", "item", F.col("pos").alias("first"))


def _row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart where ids are null or repeated; rows that share id and text get the same answer."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Per row of ``docs``: id, ``n_words``, ``n_hit`` (words inside matches), ``items`` (ids found, sorted as strings).

    Words in several matches count once.  A null text has no words.  Ids may be
    null or repeated; every row gets its own answer.
    """
    texts = docs.select(F.col(id_col).alias("_id"), _row_key(id_col, text_col).alias("doc"), words_of(text_col).alias("words"))
    texts = materialize(texts.withColumn("n_words", F.size("words").cast("bigint")), "words")
    found = _search(texts.select("doc", "words"), items, **options)
    before = Window.partitionBy("doc").orderBy("first", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("first", F.coalesce(F.max("end").over(before), F.lit(0))))
    hit = found.withColumn("_fresh", fresh).groupBy("doc").agg(F.sum("_fresh").alias("_hit"), F.sort_array(F.collect_set("item_id")).alias("_items"))
    return texts.select("_id", "doc", "n_words").join(hit, "doc", "left").select(
        F.col("_id").alias(id_col),
        "n_words",
        F.coalesce("_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("_items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which no benchmark passage stands."""
    keyed = docs.select(F.col(text_col).alias("_text"), _row_key(id_col, text_col).alias("_row"))
    found = phrase_matches(keyed, items, "_row", "_text", **options).select(F.col("doc").alias("_found")).distinct()
    return docs.join(found, _row_key(id_col, text_col) == F.col("_found"), "left_anti")
