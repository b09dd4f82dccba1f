"""Exact near-duplicate groups by the Jaccard similarity of word n-grams.

Two documents are linked if their sets of n-grams are similar enough; a group is what
links connect.  The join skips work by relations between sets:

- Equal sets are joined once, as one set.
- Sets are indexed by their rarest n-grams only: similar sets share one of these.
  Each index list is sorted by the place that the n-gram has in its sets.  A place
  bounds how much two sets can share, so entries after a bound are skipped unread.
- A set that is very similar to another has nearly the same answers.  So the sets of a
  list are first compared with its leaders, the sets with the fewest n-grams of their
  own.  Whatever links to a leader has the leader's group as its answer; only pairs
  that are in different groups even then are compared with each other.

Large groups of copies thus cost a comparison or two a set, not one a pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.components import connected_components
from roadpulse.llm.text import broadcast_if_small, use_small_batches, written

#: Counters of n-gram frequency.  More of them tell frequent n-grams apart in larger corpora.
COUNTERS = 1 << 18
#: Sets at the head of each index list that the rest of it is compared with first.
LEADERS = 6
BROADCAST_ROWS = 2_000_000
#: Texts whose n-grams a task holds at once.
SLICE = 500
_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


def ngrams(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``n`` words; of all words, if fewer.

    Words are separated by ASCII white space, and A-Z are lower-cased.
    """
    raw = np.frombuffer(b" " + (text or "").encode("utf-8", "replace").lower() + b" ", np.uint8)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    # Sums of bytes times powers, up to each place; their differences, scaled alike, hash the words.
    with np.errstate(over="ignore"):
        place = np.arange(len(raw)) - np.repeat(np.concatenate([[0], starts]), np.diff([0, *starts, len(raw)]))
        powers = _mixed(np.arange(1, place.max() + 2, dtype=np.uint64) * _MIX[0]) | np.uint64(1)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(raw.astype(np.uint64) * powers[place], dtype=np.uint64)])
        words = _mixed(sums[ends] - sums[starts] + (ends - starts).astype(np.uint64) * _MIX[0])
        n = min(n, len(words))
        grams = np.zeros(len(words) - n + 1, np.uint64)
        for i in range(n):
            grams = _mixed(grams * _MIX[0] + words[i : i + len(grams)])
        return np.unique(grams + np.uint64(n))


def _sets(docs: DataFrame, n: int) -> DataFrame:
    """For each document its size and a 128-bit digest of its set; and counts of all n-grams, by task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                rows, seen = [], []
                for text in part.column(1):
                    grams = ngrams(text.as_py(), n)
                    seen.append(grams)
                    with np.errstate(over="ignore"):
                        rows.append((len(grams), int(_mixed(grams).sum().view(np.int64)), int(_mixed(grams ^ _MIX[0]).sum().view(np.int64))))
                counts += np.bincount((np.concatenate(seen) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
                size, a, b = (pa.array(c, pa.int64()) for c in zip(*rows))
                yield pa.RecordBatch.from_pydict({"id": part.column(0), "size": size, "a": a, "b": b, "counts": pa.nulls(len(rows), pa.binary())})
        none = pa.nulls(1, pa.int64())
        packed = pa.array([counts.astype("<u4").tobytes()], pa.binary())
        yield pa.RecordBatch.from_pydict({"id": none, "size": none, "a": none, "b": none, "counts": packed})

    return docs.mapInArrow(run, "id long, size long, a long, b long, counts binary")


def _frequencies(counts: DataFrame) -> np.ndarray:
    """The tasks' counters added up, over all documents."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.uint64)
        for batch in batches:
            for part in batch["counts"]:
                total += np.frombuffer(part, "<u4") if len(part) == 4 * COUNTERS else np.frombuffer(part, "<u8")
        yield pd.DataFrame({"counts": [total.tobytes()]})

    # Each level is stored: chained levels would hold a Python worker each in the same task.
    parts = counts.rdd.getNumPartitions() // 16
    while parts > 8:
        counts = written(counts.coalesce(parts).mapInPandas(add, "counts binary"), "near-duplicates")
        parts //= 16
    added = counts.coalesce(8).mapInPandas(add, "counts binary").collect()
    return sum((np.frombuffer(r.counts, "<u8") for r in added), np.zeros(COUNTERS, np.uint64))


def _index(docs: DataFrame, frequencies: np.ndarray, n: int, percent: int) -> DataFrame:
    """The rarest n-grams of each set, with their places: gram, place, size, id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                grams, places, sizes, ids = [], [], [], []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    own = ngrams(text, n)
                    size = len(own)
                    first = size - -(-percent * size // 100) + 1
                    order = np.argsort(frequencies[(own % np.uint64(COUNTERS)).astype(np.int64)], kind="stable")[:first]
                    grams.append(own[order].view(np.int64))
                    places.append(np.arange(len(order), dtype=np.int32))
                    sizes.append(np.full(len(order), size, np.int32))
                    ids.append(np.full(len(order), doc_id, np.int64))
                columns = map(np.concatenate, (grams, places, sizes, ids))
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["gram", "place", "size", "id"])

    return docs.mapInArrow(run, "gram long, place int, size int, id long")


def _can_link(size_a: Column, place_a: Column, size_b: Column, place_b: Column, percent: int) -> Column:
    """Whether sets could be similar enough if the first n-gram that they share has these places.

    All that they share lies from there on.  Linked sets always pass at that n-gram.
    """
    similar_size = F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent
    left = F.least(size_a - place_a, size_b - place_b)
    return similar_size & (left >= F.ceil(percent * (size_a + size_b) / (100 + percent)))


def _sketch(grams: np.ndarray) -> bytes:
    """How many of a set's n-grams fall into each bin; there are two to four for each bin."""
    bins = max(1, 1 << max(0, len(grams).bit_length() - 2))
    counts = np.bincount((grams & np.uint64(bins - 1)).astype(np.int64), minlength=bins)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _most_shared(a: bytes, b: bytes) -> float:
    """An upper bound, from two sketches, of how many n-grams their sets share."""
    x, y = np.frombuffer(a, np.uint8).astype(np.int64), np.frombuffer(b, np.uint8).astype(np.int64)
    if max(x.max(), y.max()) == 255:  # a full bin may stand for more
        return math.inf
    n = min(len(x), len(y))
    return float(np.minimum(x.reshape(-1, n).sum(axis=0), y.reshape(-1, n).sum(axis=0)).sum())


def _linked(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar enough.

    Sketches, a twentieth of the size of the sets, rule out most of the others first.
    """
    pairs = written(pairs.distinct(), "near-duplicates")

    @F.pandas_udf("size int, sketch binary, grams binary")
    def packed(texts: pd.Series) -> pd.DataFrame:
        sets = [ngrams(t, n) for t in texts]
        return pd.DataFrame({"size": [len(s) for s in sets], "sketch": [_sketch(s) for s in sets], "grams": [s.tobytes() for s in sets]})

    @F.pandas_udf("boolean")
    def possible(x: pd.DataFrame, y: pd.DataFrame) -> pd.Series:
        needed = percent * (x["size"] + y["size"])
        return pd.Series([(100 + percent) * _most_shared(a, b) >= need for a, b, need in zip(x["sketch"], y["sketch"], needed)], dtype=bool)

    @F.pandas_udf("boolean")
    def similar(x: pd.Series, y: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(x, y):
            a, b = np.frombuffer(a, "<u8"), np.frombuffer(b, "<u8")
            both = np.concatenate([a, b])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return pd.Series(out, dtype=bool)

    def both(pairs: DataFrame, sets: DataFrame, value: Column) -> DataFrame:
        first = sets.select(F.col("id").alias("a"), value.alias("x"))
        second = sets.select(F.col("id").alias("b"), value.alias("y"))
        return pairs.join(first, "a").join(second, "b")

    def members(pairs: DataFrame) -> DataFrame:
        ids = written(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "near-duplicates")
        return broadcast_if_small(ids, BROADCAST_ROWS)

    sets = texts.join(members(pairs), "id", "left_semi").select("id", packed("text").alias("set"))
    sets = written(sets.select("id", "set.*"), "near-duplicates")
    close = both(pairs, sets, F.struct("size", "sketch")).where(possible("x", "y")).select("a", "b")
    close = written(close, "near-duplicates")
    whole = sets.join(members(close), "id", "left_semi")
    return both(close, whole, F.col("grams")).where(similar("x", "y")).select("a", "b")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 75
) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` percent.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (size of its set of
    ``n``-word shingles) and ``component_id``, the smallest id that links lead to.  A
    text of fewer words is one shingle.  Null texts and texts without words are empty
    and linked with nothing.  Repeated rows are linked through their equal sets; rows
    with a null id get a null group.  Other columns are not read.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    measured = written(_sets(texts, n), "near-duplicates")
    rows = measured.where(F.col("counts").isNull()).drop("counts")
    classes = rows.where((F.col("size") > 0) & F.col("id").isNotNull()).groupBy("size", "a", "b")
    classes = written(classes.agg(F.min("id").alias("set")), "near-duplicates")
    frequencies = _frequencies(measured.where(F.col("counts").isNotNull()).select("counts"))

    chosen = broadcast_if_small(classes.select(F.col("set").alias("id")), BROADCAST_ROWS)
    distinct = texts.join(chosen, "id", "left_semi")
    index = _index(distinct, frequencies, n, percent)
    by_place = Window.partitionBy("gram").orderBy("place", "size", "id")
    alone = F.lag("id").over(by_place).isNull() & F.lead("id").over(by_place).isNull()
    lists = written(index.withColumn("alone", alone).where(~F.col("alone")).drop("alone"), "near-duplicates")

    entry = F.struct("id", "size", "place")
    leaders = F.array(*[F.nth_value(entry, i + 1).over(by_place) for i in range(LEADERS)])
    stars = lists.select("id", "size", "place", leaders.alias("leaders"))
    stars = stars.select("id", "size", "place", F.explode("leaders").alias("leader")).where(F.col("leader.id") != F.col("id"))
    pairs = stars.where(_can_link(F.col("size"), F.col("place"), F.col("leader.size"), F.col("leader.place"), percent))
    pairs = pairs.select(F.least("id", "leader.id").alias("a"), F.greatest("id", "leader.id").alias("b"))
    links = written(_linked(pairs, distinct, n, percent), "near-duplicates")
    groups = connected_components(links)
    # Pairs that are not in one group yet and could still be linked.
    labelled = lists.select("gram", "place", "size", "id").join(groups, F.col("id") == F.col("node"), "left")
    labelled = labelled.select("gram", "place", "size", "id", F.coalesce("component", "id").alias("group"))
    labelled = written(labelled, "near-duplicates")
    mixed = labelled.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    open_lists = written(labelled.join(mixed.select("gram"), "gram", "left_semi"), "near-duplicates")
    x, y = open_lists.alias("x"), open_lists.alias("y")
    possible = _can_link(F.col("x.size"), F.col("x.place"), F.col("y.size"), F.col("y.place"), percent)
    rest = x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.group") < F.col("y.group")) & possible)
    more = _linked(rest.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")), distinct, n, percent)
    links = written(links.unionByName(more), "near-duplicates")
    groups = connected_components(links).select(F.col("node").alias("set"), "component")

    known = classes.join(groups, "set", "left").select("size", "a", "b", F.coalesce("component", "set").alias("component"))
    found = rows.join(written(known, "near-duplicates"), ["size", "a", "b"], "left")
    return found.select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
    )
