"""A hidden Markov language model of whole texts: training on a corpus, exact scoring.

Words are counted exactly, however many there are.  The most frequent ones are symbols of
their own; the others share a fixed number of symbols by their hash, and a word's share in
its symbol comes from its count.  So the hidden states emit a bounded number of symbols,
and the tables that every task gets don't grow with the vocabulary.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.text import use_small_batches, written

OWN_SYMBOLS = 2048
SHARED_SYMBOLS = 2048
STATES = 8
ITERATIONS = 6
#: Tokens of the documents that share one list of their words.
CHUNK = 1_000_000
#: In training only, longer texts count as several sequences of this length.
SPAN = 1024
#: Tokens whose state probabilities are held at once in training.
AT_ONCE = 300_000
ENCODED = "chunk long, doc_id {id}, training boolean, tokens array<int>, words array<long>, seen array<int>"
SEQUENCE = "doc_id {id}, training boolean, n_tokens long, n_known long, base_score double, share_score double, symbols array<short>"


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Probabilities of the first state, of the next state (from, to) and of a symbol (symbol, state)."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def _word_hashes(text: Column) -> Column:
    """Hashes of a text's words, with A-Z in lower case, and of its end (that of an empty word)."""
    gaps = "\t\n\x0b\x0c\r"
    plain = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase + gaps, string.ascii_lowercase + " " * len(gaps))
    words = F.filter(F.split(plain, " "), lambda w: w != "")
    return F.transform(F.concat(words, F.array(F.lit(""))), lambda w: F.xxhash64(w))


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def encode_words(docs: DataFrame, training: Column) -> DataFrame:
    """Documents as places in word lists that about a million tokens share.

    Rows with ``tokens`` are documents; one row per ``chunk`` has its ``words`` (hashes,
    most frequent first) and how often each was ``seen`` in training documents.
    """
    use_small_batches(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce(training, F.lit(False)).alias("training"), _word_hashes(F.col("text")).alias("words"))

    def encoded(chunk: int, parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, learn = (pa.concat_arrays([p.column(i) for p in parts]) for i in (0, 1))
        sizes = np.concatenate([p.column(2).value_lengths().to_numpy() for p in parts])
        hashes = np.concatenate([p.column(2).flatten().to_numpy() for p in parts])
        words, place, count = np.unique(hashes, return_inverse=True, return_counts=True)
        order = np.argsort(-count, kind="stable")
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order), dtype=np.int32)
        tokens = rank[place]
        seen = np.bincount(tokens[np.repeat(learn.to_numpy(zero_copy_only=False), sizes)], minlength=len(words)).astype(np.int32)
        n = len(ids)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, chunk)), ids, learn, _lists(tokens, sizes), pa.nulls(n, pa.list_(pa.int64())), pa.nulls(n, pa.list_(pa.int32()))],
            names,
        )
        one = np.array([len(words)])
        yield pa.RecordBatch.from_arrays(
            [pa.array([chunk]), pa.nulls(1, ids.type), pa.nulls(1, pa.bool_()), pa.nulls(1, pa.list_(pa.int32())), _lists(words[order], one), _lists(seen, one)],
            names,
        )

    names = ["chunk", "doc_id", "training", "tokens", "words", "seen"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, parts, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            parts.append(batch)
            size += len(batch.column(2).flatten())
            if size >= CHUNK:
                yield from encoded(chunk, parts)
                chunk, parts, size = chunk + 1, [], 0
        if size:
            yield from encoded(chunk, parts)

    return rows.mapInArrow(run, ENCODED.format(id=docs.schema["doc_id"].dataType.simpleString()))


def _symbol_sequences(encoded: DataFrame, counts: DataFrame, frequent: DataFrame, offset: int, totals: pd.DataFrame) -> DataFrame:
    """Each document as symbols, with what depends on the counts of its words alone.

    A chunk asks for the counts of its own words, so the vocabulary is never whole in one place.
    """
    asked = encoded.where("words is not null").select(F.col("chunk").alias("of"), F.posexplode("words").alias("place", "word"))
    frequent = F.broadcast(frequent)
    rare = asked.join(frequent, "word", "left_anti").join(counts, "word", "left")
    known = asked.join(frequent, "word").select("of", "place", "n", "symbol").unionByName(
        rare.select("of", "place", F.coalesce("n", F.lit(0)).alias("n"), (offset + F.pmod("word", F.lit(SHARED_SYMBOLS))).cast("int").alias("symbol"))
    )
    size = np.zeros(offset + SHARED_SYMBOLS)
    size[totals["symbol"]] = totals["n"] + totals["words"]
    all_tokens, all_words = int(totals["n"].sum()), int(totals["words"].sum())
    names = ["doc_id", "training", "n_tokens", "n_known", "base_score", "share_score", "symbols"]

    def run(texts: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        n, symbol = np.zeros(len(words), np.int64), np.zeros(len(words), np.int16)
        n[words["place"]], symbol[words["place"]] = words["n"], words["symbol"]
        base = np.log10((n + 1) / (all_tokens + all_words + 1))
        share = np.where(symbol < offset, 0, np.log10((n + 1) / (size[symbol] + 1)))
        rows = [
            (len(t), np.count_nonzero(n[t]), base[t].sum(), share[t].sum(), symbol[t]) for t in texts["tokens"]
        ]
        return pd.concat([texts[["doc_id", "training"]].reset_index(drop=True), pd.DataFrame(rows, columns=names[2:])], axis=1)

    documents = encoded.where("tokens is not null").select("chunk", "doc_id", "training", "tokens")
    schema = SEQUENCE.format(id=encoded.schema["doc_id"].dataType.simpleString())
    return documents.groupBy("chunk").cogroup(known.groupBy("of")).applyInPandas(run, schema)


def _by_time(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How to go through sequences side by side: their order (longest first), where each
    step begins, and the place of each token (in that order) among the steps."""
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    running = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0] if len(sizes) else 0), side="right")
    begins = np.concatenate([[0], np.cumsum(running)])
    step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return order, begins, begins[step] + np.repeat(np.arange(len(sizes)), sizes)


def _side_by_side(symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``symbols`` of all sequences step by step, where each step begins, and the order of the sequences."""
    order, begins, place = _by_time(sizes)
    starts = np.cumsum(sizes) - sizes
    source = np.repeat(starts[order], sizes[order]) + np.arange(len(symbols)) - np.repeat(np.cumsum(sizes[order]) - sizes[order], sizes[order])
    mixed = np.empty(len(symbols), np.int64)
    mixed[place] = symbols[source]
    return mixed, begins, order


def log_likelihood(model: HiddenMarkovModel, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """log10 of the probability of each sequence; ``symbols`` holds them one after another.

    The forward recursion goes through all sequences side by side and scales the state
    probabilities at each step, so no length makes them vanish.
    """
    mixed, begins, order = _side_by_side(symbols, sizes)
    total = np.zeros(len(sizes))
    state = np.tile(model.start, (len(sizes), 1))
    for at, (begin, end) in enumerate(zip(begins[:-1], begins[1:])):
        state = state[: end - begin]
        state = (state @ model.move if at else state) * model.emit[mixed[begin:end]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[: end - begin] += np.log10(scale)
    out = np.empty(len(sizes))
    out[order] = total
    return out


def expected_counts(model: HiddenMarkovModel, symbols: np.ndarray, sizes: np.ndarray) -> HiddenMarkovModel:
    """How often the sequences are expected to start in a state, change states and emit symbols."""
    mixed, begins, _ = _side_by_side(symbols, sizes)
    emitted = model.emit[mixed]
    ahead, scales, state = np.empty_like(emitted), np.empty(len(mixed)), np.tile(model.start, (len(sizes), 1))
    spans = list(zip(begins[:-1], begins[1:]))
    for at, (begin, end) in enumerate(spans):
        state = state[: end - begin]
        state = (state @ model.move if at else state) * emitted[begin:end]
        scales[begin:end] = state.sum(axis=1)
        state /= scales[begin:end, None]
        ahead[begin:end] = state
    moves, behind = np.zeros_like(model.move), np.ones((0, len(model.start)))
    for at in range(len(spans) - 1, -1, -1):
        begin, end = spans[at]
        here = np.ones((end - begin, len(model.start)))
        if len(behind):
            here[: len(behind)] = behind @ model.move.T
            moves += ahead[begin : begin + len(behind)].T @ behind
        behind = here * emitted[begin:end] / scales[begin:end, None]
        ahead[begin:end] *= here
    emits = np.stack([np.bincount(mixed, ahead[:, k], len(model.emit)) for k in range(len(model.start))], axis=1)
    return HiddenMarkovModel(ahead[: begins[1]].sum(axis=0) if len(begins) > 1 else np.zeros_like(model.start), moves * model.move, emits)


def _sequences(batch: pa.RecordBatch, column: int, at_once: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Symbols and sizes of the rows of a batch, about ``at_once`` tokens (one row at least) at a time."""
    sizes = batch.column(column).value_lengths().to_numpy()
    symbols, ends = batch.column(column).flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)])
    row = 0
    while row < len(sizes):
        until = max(row + 1, int(np.searchsorted(ends, ends[row] + at_once, side="right")) - 1)
        yield slice(row, until), symbols[ends[row] : ends[until]], sizes[row:until]
        row = until


def train(sequences: DataFrame, prior: np.ndarray, states: int = STATES, iterations: int = ITERATIONS, seed: int = 1) -> HiddenMarkovModel:
    """Fit the model to ``symbols`` of all rows of ``sequences`` by the Baum-Welch method.

    In each iteration every task adds up the expected counts of its texts, and Spark adds
    up those of all tasks; only such sums, whose size is fixed, come to the driver.
    ``prior`` are the symbols' overall probabilities: states start near them, and as
    much as one text of 100 tokens of them keeps any symbol possible in each state.
    """
    draw = np.random.default_rng(seed)
    emit = prior[:, None] * draw.uniform(0.5, 1.5, (len(prior), states))
    move = np.full((states, states), 0.05 / max(states - 1, 1))
    np.fill_diagonal(move, 0.95 if states > 1 else 1)
    model = HiddenMarkovModel(np.full(states, 1 / states), move, emit / emit.sum(axis=0))
    columns = [f"s{k}" for k in range(states)]
    schema = "slot int, " + ", ".join(f"{c} double" for c in columns)
    for _ in range(iterations):

        def run(batches: Iterator[pa.RecordBatch], model: HiddenMarkovModel = model) -> Iterator[pd.DataFrame]:
            table = np.zeros((1 + states + len(prior), states))
            for batch in batches:
                for _, symbols, sizes in _sequences(batch, 0, 50 * AT_ONCE):
                    # Cut long texts, then take as many pieces at a time as memory allows.
                    whole, rest = sizes // SPAN, sizes % SPAN
                    pieces = np.full(int((whole + (rest > 0)).sum()), SPAN)
                    last = np.cumsum(whole + (rest > 0)) - 1
                    pieces[last[rest > 0]] = rest[rest > 0]
                    cuts = pa.RecordBatch.from_arrays([_lists(symbols, pieces)], ["symbols"])
                    for _, part, lengths in _sequences(cuts, 0, AT_ONCE):
                        found = expected_counts(model, part, lengths)
                        table += np.vstack([found.start[None], found.move, found.emit])
            used = np.flatnonzero(table.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *[pa.array(table[used, k]) for k in range(states)]], ["slot", *columns])

        sums = sequences.select("symbols").mapInArrow(run, schema).groupBy("slot").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
        if sums.empty:
            break
        table = np.zeros((1 + states + len(prior), states))
        table[sums["slot"]] = sums[columns]
        start, move, emit = table[0] + 1, table[1 : 1 + states] + 1, table[1 + states :] + 100 * prior[:, None]
        model = HiddenMarkovModel(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probabilities of all texts under a model learned from those where ``training`` holds.

    Returns one row per row of ``docs``: doc_id, training, n_tokens, n_known (tokens that
    training texts have), train_tokens (their number), base_score (each token by its own
    frequency) and score (the model).  A token is a word or the end of a text; null and
    empty texts consist of their end.  Without training texts every token is unknown.
    Repeated rows count each time.  Words are told apart by a 64-bit hash.
    """
    encoded = written(encode_words(docs, training), "language-model")
    seen = encoded.where("words is not null").select(F.inline(F.arrays_zip("words", "seen"))).where("seen > 0")
    counts = written(seen.groupBy(F.col("words").alias("word")).agg(F.sum("seen").alias("n")), "language-model")
    spark = docs.sparkSession
    top = counts.orderBy(F.desc("n"), "word").limit(OWN_SYMBOLS).collect()
    frequent = spark.createDataFrame([(r.word, r.n, i) for i, r in enumerate(top)], "word long, n long, symbol int")
    shared = (len(top) + F.pmod("word", F.lit(SHARED_SYMBOLS))).cast("int")
    symbols = counts.join(F.broadcast(frequent.select("word", "symbol")), "word", "left").select("n", F.coalesce("symbol", shared).alias("symbol"))
    totals = symbols.groupBy("symbol").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()

    sequences = written(_symbol_sequences(encoded, counts, frequent, len(top), totals), "language-model")
    prior = np.zeros(len(top) + SHARED_SYMBOLS)
    prior[totals["symbol"]] = totals["n"]
    model = train(sequences.where("training"), (prior + 1) / (prior + 1).sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [log_likelihood(model, part, sizes) for _, part, sizes in _sequences(batch, 6, 10 * AT_ONCE)]
            score = np.concatenate([*found, []]) + batch.column(5).to_numpy()
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(score)], names)

    names = ["doc_id", "training", "n_tokens", "n_known", "base_score", "score"]
    schema = sequences.select(*names[:5], F.lit(0.0).alias("score")).schema
    return sequences.mapInArrow(run, schema).withColumn("train_tokens", F.lit(int(totals["n"].sum())).cast("long"))
