"""Spelling variants against a comparison of all pairs of words."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadpulse.llm.spelling import letter_runs, near_words, spelling_variants, word_counts


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def plain_variants(counts, ratio=5):
    forms, near = {}, {w: [v for v in counts if one_edit(w, v)] for w in counts}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    out = set()
    for w, n in counts.items():
        root = w
        while forms[root] is not None:
            root = forms[root]
        out.add((w, n, len(near[w]), forms[w], counts.get(forms[w]), root))
    return out


def variants(spark, counts):
    table = spark.createDataFrame(list(counts.items()), "word string, n long").withColumns({"gram": F.lit("x"), "place": F.lit(1)})
    return {tuple(r) for r in spelling_variants(table).select("word", "n", "n_near", "form", "form_n", "root").collect()}


def test_equals_all_pairs(spark):
    draw = random.Random(7)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 9))) for _ in range(900)} | {"\U0001f600bcdef", "bcdef", "aaaaaaaaaaaaaaaaaaaab"}
    counts = {w: draw.choice((5, 5, 25, 26, 130, 1000, 20000)) for w in words}
    assert variants(spark, counts) == plain_variants(counts)


def test_long_chain_leads_to_one_root(spark):
    counts = {"abcdefgh"[: 8 - i] + "x" * i: 5**i for i in range(8)}
    assert {r[-1] for r in variants(spark, counts)} == {"axxxxxxx"}


@settings(max_examples=5, deadline=None)
@given(st.sets(st.text("ab", min_size=1, max_size=7), max_size=40))
def test_pairs_come_once(spark, words):
    table = spark.createDataFrame([(w,) for w in words], "word string")
    got = [frozenset(r) for r in near_words(table).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {frozenset((a, b)) for a in words for b in words if one_edit(a, b)}


def test_runs_and_counts(spark):
    docs = spark.createDataFrame(
        [(1, "Häuser-HÄUSER x1Garten÷garten"), (1, "garten"), (2, None), (None, ""), (3, "ǆgarten\ngarten " + "garten " * 50000)], "doc_id long, text string"
    )
    # U+00F7 counts as a letter, and only A-Z change case.
    counts = {r.word: r.n for r in word_counts(letter_runs(docs), 6, 1).collect()}
    assert counts == {"häuser": 1, "hÄuser": 1, "garten÷garten": 1, "garten": 50003}


def test_no_words(spark):
    assert variants(spark, {}) == set()
