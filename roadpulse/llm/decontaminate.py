"""Benchmark decontamination by winnowed fingerprints.

Documents and benchmark items are compared by windows of ``span`` words.  Of each
text only a few k-gram hashes are kept: the smallest of every ``span - k + 1``
neighbouring ones.  Two texts that share ``span`` words in a row share a whole
such neighbourhood, hence its smallest hash, so joining the kept hashes finds
every document with a shared span.  Hits are then extended to whole windows and
to the exact words that they cover.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.text import broadcast_if_small, gram_hashes, row_key, words, written

#: Rows of fingerprints or keys (8 to 24 bytes each) that may be broadcast.
BROADCAST_ROWS = 1_000_000


def winnow(hashes: Column, window: int) -> Column:
    """The distinct smallest hashes of all runs of ``window`` hashes (of the whole, if shorter).

    ``hashes`` must be a plain column.  Runs cut short by the end only add marks.
    """
    smallest = F.transform(hashes, lambda h, i: F.least(h, *[F.get(hashes, i + j) for j in range(1, window)]))
    return F.array_distinct(smallest)


def _word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w)).alias("hashes")


def _fingerprints(texts: DataFrame, span: int, k: int) -> DataFrame:
    """``texts`` with ``hashes`` (one a word) replaced by ``prints``, the kept k-gram hashes."""
    grams = texts.withColumn("hashes", gram_hashes(F.col("hashes"), k))
    return grams.withColumn("prints", winnow(F.col("hashes"), span - k + 1)).drop("hashes")


def _occurrences(docs: DataFrame, windows: DataFrame, length: int) -> DataFrame:
    """Places where a window of ``length`` words occurs: key, start, end, item."""
    grams = docs.select("key", F.posexplode(gram_hashes(F.col("hashes"), length)).alias("start", "hash"))
    return grams.join(broadcast_if_small(windows, BROADCAST_ROWS), "hash").select(
        "key", "start", (F.col("start") + length).alias("end"), "item"
    )


def _covered(spans: Column) -> Column:
    """Number of words in the union of spans that are sorted by start."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))

    def add(acc: Column, s: Column) -> Column:
        new = F.greatest(s["end"] - F.greatest(s["start"], acc["upto"]), F.lit(0))
        return F.struct((acc["n"] + new).alias("n"), F.greatest(acc["upto"], s["end"]).alias("upto"))

    return F.aggregate(spans, zero, add, lambda acc: acc["n"].cast("long"))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    span: int = 13,
    k: int = 5,
    min_percent: int = 5,
) -> DataFrame:
    """Benchmark words in each document.

    A window is ``span`` consecutive words of an item; an item with fewer words is
    one window.  Returns one row per row of ``docs``: the id, ``n_words``,
    ``n_hit`` (words inside any occurring window), ``items`` (sorted ids, as text,
    of the items whose windows occur), ``spans`` (occurrences, by word) and
    ``contaminated`` (any hit, and at least ``min_percent`` percent of the words).

    Null and empty texts have no words and are clean; items without words match
    nothing; an item with a null id hits words but is not listed.  Repeated rows
    get equal results.  Other columns of the inputs are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.withColumn("key", row_key(F.col("text")))

    items = benchmark.select(F.col(item_col).cast("string").alias("item"), _word_hashes(F.col(item_text_col)))
    items = written(items.where(F.size("hashes") > 0), "decontaminate")
    lengths = [r[0] for r in items.select(F.least(F.size("hashes"), F.lit(span))).distinct().collect()]
    marked = _fingerprints(texts.select("key", "id", _word_hashes(F.col("text"))).withColumn("n_words", F.size("hashes")), span, k)
    marked = written(marked, "decontaminate")

    found = []
    for length in lengths:  # at most `span` different ones
        of_length = items.where(F.least(F.size("hashes"), F.lit(span)) == length)
        windows = of_length.select("item", F.explode(gram_hashes(F.col("hashes"), length)).alias("hash")).distinct()
        candidates = texts
        if length == span:
            marks = _fingerprints(of_length, span, k).select(F.explode("prints").alias("hash")).distinct()
            marks = broadcast_if_small(written(marks, "decontaminate"), BROADCAST_ROWS)
            shared = marked.select("key", F.explode("prints").alias("hash")).join(marks, "hash", "left_semi")
            keys = written(shared.select("key").distinct(), "decontaminate")
            candidates = texts.join(broadcast_if_small(keys, BROADCAST_ROWS), "key", "left_semi")
        split = candidates.select("key", _word_hashes(F.col("text")))
        found.append(_occurrences(split, written(windows, "decontaminate"), length))

    none = texts.select("key", F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("item")).limit(0)
    by_doc = reduce(DataFrame.unionByName, found, none).groupBy("key").agg(
        F.sort_array(F.collect_set("item")).alias("items"),
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
    )
    by_doc = written(by_doc, "decontaminate")
    hits = marked.select("key", "id", F.col("n_words").cast("long")).join(by_doc, "key", "left")
    n_hit = F.coalesce(_covered(F.col("spans")), F.lit(0).cast("long"))
    return hits.withColumn("n_hit", n_hit).select(
        F.col("id").alias(id_col),
        "n_words",
        "n_hit",
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words"))).alias("contaminated"),
    )
