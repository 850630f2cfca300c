"""Finding benchmark passages in a training corpus with a positional inverted index.

The index stores, for the terms that searches start from, every position at
which a document has them.  A search passage is looked up through its rarest
terms: their posting lists are shifted by each term's offset in the passage,
so that occurrences of the passage meet at the same start, and intersected.
Starts that survive are compared with the document's own words.

Everything is a DataFrame operation.  Posting lists are rows, not arrays, so a
term or passage that a large part of the corpus contains is spread over all
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrank.operators.sizing import broadcast_if_small
from adrank.storage import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What separates words: ASCII characters other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Rows up to which terms and passages of the search set are broadcast.
BROADCAST_ROWS = 200_000


def words(text: Column) -> Column:
    """The words of a text in order, as written; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def passages(items: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """All runs of ``length`` consecutive words of the items, each distinct run once per item.

    An item with fewer words, but not none, is one passage.  ``terms`` are the
    words in the index's own lower case, ``phrase`` the words with only A to Z
    lower-cased, which is what has to occur.
    """
    split = items.select(
        F.col(id_col).alias("item_id"), words(F.translate(F.col(text_col), UPPER, LOWER)).alias("item_words")
    ).where(F.size("item_words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("item_words") - length + 1))
    runs = split.select("item_id", "item_words", F.explode(starts).alias("first")).select(
        "item_id", F.slice("item_words", F.col("first"), length).alias("run")
    )
    phrase = F.array_join("run", " ")
    return runs.select(
        "item_id",
        F.xxhash64(phrase).alias("passage"),
        phrase.alias("phrase"),
        F.size("run").alias("length"),
        F.transform("run", F.lower).alias("terms"),
    ).distinct()


def postings(docs: DataFrame, terms: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every position (from 0) at which a document has one of ``terms``; ``text_hash`` tells rows with one id apart."""
    found = docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.posexplode(words(F.col(text_col))).alias("position", "term")
    )
    # Word by word, because some letters are lower-cased by what stands next to them.
    found = found.withColumn("term", F.lower("term"))
    return found.join(broadcast_if_small(terms, BROADCAST_ROWS), "term")


def rarest_terms(terms: DataFrame, frequencies: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` rarest distinct terms of each passage; passages with an unseen term cannot occur."""
    known = terms.join(frequencies, "term", "left")
    rank = F.dense_rank().over(Window.partitionBy("passage").orderBy("frequency", "term"))
    unseen = F.max(F.col("frequency").isNull()).over(Window.partitionBy("passage"))
    ranked = known.withColumn("unseen", unseen).where(~F.col("unseen")).withColumn("rank", rank)
    return ranked.where(F.col("rank") <= keep).select("passage", "term", "offset", "rank")


def candidate_starts(index: DataFrame, anchors: DataFrame, slack: int) -> DataFrame:
    """Intersect the shifted posting lists of each passage's rarest terms.

    Returns ``doc_id``, ``text_hash``, ``passage`` and ``start``.  With ``slack`` above 0,
    starts are cells of ``slack + 1`` words, and each posting enters its own
    cell and the next, so that shifts differing by up to ``slack`` meet.
    """
    needed = anchors.groupBy("passage").agg(F.countDistinct("rank").alias("needed"))
    shifted = index.join(
        broadcast_if_small(anchors.join(needed, "passage"), BROADCAST_ROWS), "term"
    ).withColumn("start", F.col("position") - F.col("offset"))
    if slack:
        cell = F.floor(F.col("start") / (slack + 1))
        shifted = shifted.withColumn("start", F.explode(F.array(cell, cell + 1)))
    else:
        shifted = shifted.where("start >= 0")
    return (
        shifted.groupBy("doc_id", "text_hash", "passage", "start")
        .agg(F.max("needed").alias("needed"), F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("rank"))).alias("seen"))
        .where(F.bit_count("seen") == F.col("needed"))
        .select("doc_id", "text_hash", "passage", "start")
    )


def checked_documents(
    docs: DataFrame,
    items: DataFrame,
    length: int,
    slack: int,
    anchors: int,
    id_col: str,
    text_col: str,
    item_id_col: str,
    item_text_col: str,
    how: str,
) -> DataFrame:
    """Each document's ``doc_id``, ``n_words``, ``n_hit`` and ``item_ids``, by its own text.

    ``how`` is "left" for all documents, or "inner" for those with a candidate.
    """
    wanted = stage(passages(items, item_id_col, item_text_col, length), "passages")
    terms = wanted.select("passage", F.posexplode("terms").alias("offset", "term")).distinct()
    frequencies = (
        postings(docs, terms.select("term").distinct(), id_col, text_col)
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    starts_from = stage(rarest_terms(terms, frequencies, anchors), "passage-anchors")
    index = stage(postings(docs, starts_from.select("term").distinct(), id_col, text_col), "postings")
    phrases = wanted.groupBy("passage", "phrase", "length", "terms").agg(F.collect_set("item_id").alias("item_ids"))
    candidates = stage(
        candidate_starts(index, starts_from, slack)
        .join(broadcast_if_small(phrases, BROADCAST_ROWS), "passage")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list(F.struct("start", "length", "phrase", "terms", "item_ids")).alias("candidates")),
        "passage-candidates",
    )

    if slack:
        first = lambda c: F.greatest(F.lit(0), (c["start"] - 1) * (slack + 1)).cast("int")
        span = lambda c: (c["length"] + 2 * slack).cast("int")
        matches = lambda c, w: F.size(F.array_except(c["terms"], F.transform(F.slice(w, first(c) + 1, span(c)), F.lower))) == 0
    else:
        first, span = (lambda c: c["start"]), (lambda c: c["length"])
        matches = lambda c, w: F.translate(
            F.array_join(F.slice(w, c["start"] + 1, c["length"]), " "), UPPER, LOWER
        ) == c["phrase"]
    own = docs.select(F.col(id_col).alias("own_id"), F.col(text_col).alias("own_text"), F.xxhash64(text_col).alias("own_hash"))
    same_document = F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_hash") == F.col("text_hash"))
    if how == "inner":
        # The other texts would only be shuffled to be dropped.
        own = own.join(broadcast_if_small(candidates.select("doc_id", "text_hash"), BROADCAST_ROWS), same_document, "left_semi")
    found = (
        own.join(candidates, same_document, how)
        .select("own_id", "candidates", words(F.col("own_text")).alias("own_words"))
        .select(
            F.col("own_id").alias("doc_id"),
            F.size("own_words").cast("bigint").alias("n_words"),
            F.coalesce(F.filter("candidates", lambda c: matches(c, F.col("own_words"))), F.array()).alias("matches"),
        )
    )
    covered = F.transform(
        "matches", lambda m: F.sequence(first(m), F.least(first(m) + span(m), F.col("n_words").cast("int")) - 1)
    )
    return found.select(
        "doc_id",
        "n_words",
        F.size(F.array_distinct(F.flatten(covered))).cast("bigint").alias("n_hit"),
        F.array_distinct(F.flatten(F.transform("matches", lambda m: m["item_ids"]))).alias("item_ids"),
    )


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    length: int = 10,
    slack: int = 0,
    anchors: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Documents that contain a passage of an item.

    Returns one row per such document: ``doc_id``, ``n_hit`` (words inside any
    match) and ``item_ids`` (items with a match, distinct).  With ``slack`` 0 a
    match is the exact phrase.  Otherwise it is a stretch of ``length + 2 *
    slack`` words or fewer around a place where the rarest terms keep their
    order up to ``slack`` words, and that has every term of the passage.

    Null texts have no words, so they match nothing and are never found; items
    without words are left out.  Matches of an item without an id count in
    ``n_hit`` only.  Rows that repeat an id are found or not each by its own
    text.  Other columns are not read.  An empty table on either side gives an
    empty result.
    """
    found = checked_documents(docs, items, length, slack, anchors, id_col, text_col, item_id_col, item_text_col, "inner")
    return found.where("n_hit > 0").select("doc_id", "n_hit", "item_ids")


def contamination_report(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """One row per document: how much of it is benchmark text, and of which items.

    ``items_sha256`` is the SHA-256 of the found items' ids, sorted as strings
    and joined by commas.  A document without words has no hits.  Rows that
    repeat an id or have none are reported each by its own text.  An empty
    table of documents gives an empty report.
    """
    found = checked_documents(docs, items, length, 0, 2, "doc_id", "text", "item_id", "text", "left")
    ids = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
