"""Filter interactions against a plain count over all orders."""

import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from roadpulse.llm.filter_audit import audit_filters, failed_filters
from tests.llm.conftest import DOCS


def plain_audit(docs, labels):
    """The counts by going through every document, order and step."""
    first = {}
    for doc_id, text, _, _, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    good = {i for i, g, _ in labels if g and i is not None}
    toxic = {i for i, _, t in labels if t and i is not None}
    out = Counter()
    orders = list(permutations("ABCDE"))
    for doc_id, text, _, source, _ in docs:
        text, part = text or "", source or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = set()
        fails |= {"A"} if len(words) < 200 else set()
        fails |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        fails |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text) else set()
        fails |= {"D"} if re.search(r"[#$%&*|]", text) else set()
        fails |= {"E"} if doc_id is not None and first[text] < doc_id else set()
        for order in orders:
            there = True
            for step, letter in enumerate(order, 1):
                key = (part, "".join(order), step)
                out[key, "kept"] += there and letter not in fails
                out[key, "redundant"] += letter in fails and not there
                out[key, "unique_fails"] += fails == {letter}
                if there and letter in fails:
                    there = False
                    out[key, "removed"] += 1
                    out[key, "good_lost"] += doc_id in good
                    out[key, "toxic_lost"] += doc_id in toxic
                    for o in orders:
                        out[(part, "".join(o), o.index(letter) + 1), "shapley"] += 1
    return out


def test_equals_plain_count(spark):
    many = " ".join(f"word{i}" for i in range(210))
    texts = [
        many, many, many + " #", "Short TEXT", "", None, None, "a a a a b", many.upper(), "x " * 300, "x " * 300, "é\x0bß\x1cü &",
        many + " more", "tab\tand\nline\r\x0c" * 60, many,
    ]
    docs = [(i, t, "en", ("s1", "s2", None, "")[i % 4], 1) for i, t in enumerate(texts)]
    docs += [docs[0], docs[1], (None, many, None, "s1", None), (None, None, None, None, None)]
    labels = [(0, True, False), (1, True, True), (1, False, False), (2, False, True), (3, None, None), (None, True, True), (8, True, None)]
    table = spark.createDataFrame(docs, DOCS).withColumns({"part": F.lit("x"), "failed": F.lit(1), "content": F.lit(2)})
    got = audit_filters(failed_filters(table), spark.createDataFrame(labels, "doc_id long, good boolean, toxic boolean")).collect()
    assert len(got) == 3 * 600
    want = plain_audit(docs, labels)
    for row in got:
        for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"):
            assert row[name] == want[(row.part, row.filter_order, row.step), name], (row, name)


def test_no_documents_give_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, good boolean, toxic boolean")
    assert audit_filters(failed_filters(spark.createDataFrame([], DOCS)), labels).collect() == []
