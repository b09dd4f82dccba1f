"""Near-duplicate groups against comparing all pairs."""

import random

import numpy as np
from pyspark.sql import functions as F

from roadpulse.llm import ngram_join, queries
from roadpulse.llm.ngram_join import near_duplicates, ngrams


def groups_by_hand(rows, n=5, percent=75):
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[j : j + n]) for j in range(max(1, len(w) - n + 1))} if w else set()
    group = {i: i for i in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for at, a in enumerate(ids):
        for b in ids[at + 1 :]:
            shared = len(sets[a] & sets[b])
            if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((find(a), find(b)))
                group[high] = low
    return sorted((i, len(sets[i]), find(i)) for i in sets)


def test_query_equals_all_pairs(spark, data_root, documents):
    got = sorted(map(tuple, queries.near_duplicate_groups(spark, f"{data_root}/sf0.001").collect()))
    assert got == groups_by_hand([(r.doc_id, r.text) for r in documents.collect()])


def test_chains_of_edits_and_odd_rows(make_docs):
    rng = random.Random(5)
    fresh = lambda: f"w{rng.randrange(10**6)}"
    base = [fresh() for _ in range(60)]
    passage = [fresh() for _ in range(30)]
    texts = [None, "", " \n\t", "one", "ONE", "one two", "É a b c d e", "é a b c d e", "a b c d e f", "a\tb c\x0bd e f", "x\x1fy"]
    for edits in (1, 2, 3, 3, 4, 5):  # around the threshold, so groups hold unlinked pairs
        for _ in range(12):
            copy = base[:]
            for _ in range(edits):
                copy[rng.randrange(60)] = fresh()
            texts.append(" ".join(copy))
    step = base[:]
    for _ in range(15):  # each near the last, the ends far apart
        step = step[:]
        step[rng.randrange(60)] = fresh()
        texts.append(" ".join(step))
    texts += [" ".join(passage + [fresh() for _ in range(rng.randrange(5, 40))]) for _ in range(40)]
    rng.shuffle(texts)
    rows = near_duplicates(make_docs(texts).selectExpr("*", "1 as size", "'g' as grams")).collect()
    assert sorted(map(tuple, rows)) == groups_by_hand(list(enumerate(texts)))


def test_empty_table_and_null_ids(make_docs):
    assert near_duplicates(make_docs([])).count() == 0
    docs = make_docs(["a b c", "a b c", "z"]).selectExpr("nullif(doc_id, 0) doc_id", "text")
    assert {tuple(r) for r in near_duplicates(docs).collect()} == {(None, 1, None), (1, 1, 1), (2, 1, 2)}


def test_ngrams_are_distinct_runs_of_words():
    assert len(ngrams("a b c d e a b c d e", 5)) == 5
    assert len(ngrams("a b", 5)) == 1 and len(ngrams("", 5)) == 0
    assert ngrams("ab c", 5)[0] != ngrams("a bc", 5)[0]


def test_counts_are_added_by_one_python_worker_a_task(spark, monkeypatch):
    rows = spark.range(0, 40, 1, 40).select(F.lit(np.ones(ngram_join.COUNTERS, "<u4").tobytes()).alias("counts"))
    plans, collect = [], type(rows).collect

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return collect(df)

    monkeypatch.setattr(type(rows), "collect", noted)
    assert (ngram_join._frequencies(rows) == 40).all()
    assert [plan.count("MapInPandas") for plan in plans] == [1]
