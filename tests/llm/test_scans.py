"""The scans that use only built-in functions, against plain Python over the same rows."""

import hashlib
import math
import re

import pytest
from pyspark.sql import functions as F

from roadpulse.llm.decontaminate import find_contamination
from roadpulse.llm.licenses import NOTICES, scan_licenses
from roadpulse.llm.line_dedup import boilerplate_lines, remove_boilerplate
from roadpulse.llm.pii import find_pii
from roadpulse.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def odd_texts():
    long = "one two three four five six seven eight nine ten eleven twelve thirteen"
    return [
        None, "", " ", "\n\n", "É é A a", "word", long, long.upper(), f"x {long} y {long}", long * 50,
        "7" * 9000, "a" * 30000 + "@b.c", "+1 (2", "+" * 500, "mit license mit license", "MIT\n-License",
        "GNU general PUBLIC license", "é" * 5 + " a@b.co x@y", "1.2.3.4 1.2.3.400 01.002.3.4",
        "4111 1111 1111 1111 4111-1111-1111-1112", "+49 (30) 1234-567 +12", "😀 a@b.co", "same", "same",
    ]


# -- benchmark passages ------------------------------------------------------------------


def contamination_by_hand(docs, items):
    out = []
    parts = [(i, words(t)) for i, t in items]
    windows = {}
    for i, w in parts:
        n = min(13, len(w))
        for at in range(len(w) - n + 1) if w else ():
            windows.setdefault(tuple(w[at : at + n]), set()).add(str(i))
    lengths = {len(w) for w in windows}
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for at in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[at : at + n])):
                    hit |= set(range(at, at + n))
                    found |= ids
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out)


def test_contamination_equals_brute_force(spark, data_root):
    got = sorted(map(tuple, queries.benchmark_contamination(spark, f"{data_root}/sf0.001").collect()))
    read = lambda t, c: [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet").select(c, "text").collect()]
    assert got == contamination_by_hand(read("documents", "doc_id"), read("benchmark", "item_id"))
    assert any(r[5] for r in got)


def test_contamination_of_odd_rows(spark, make_docs):
    docs = make_docs(odd_texts()).withColumn("words", F.lit(1)).withColumn("key", F.lit("x"))
    long = odd_texts()[6]
    items = [(1, "Nine TEN"), (2, long + " and more " + long), (3, None), (4, ""), (5, "same"), (5, "same"), (6, "a a b c")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = find_contamination(docs, bench).collect()
    got = sorted(
        (r.doc_id, r.n_words, r.n_hit, len(r["items"]), hashlib.sha256(",".join(r["items"]).encode()).hexdigest(), r.contaminated)
        for r in rows
    )
    assert got == contamination_by_hand(list(enumerate(odd_texts())), items)
    assert find_contamination(docs.limit(0), bench).count() == 0
    assert find_contamination(docs, bench.limit(0)).where("n_hit > 0 or contaminated").count() == 0


# -- licenses ----------------------------------------------------------------------------

LABELS = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}


def licenses_by_hand(text):
    w = words(text)
    places = sorted((i, label) for i in range(len(w)) for p, label in LABELS.items() if tuple(w[i : i + len(p)]) == p)
    starts = [i for i, _ in places]
    return len(w), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_license_phrases_equal_brute_force(spark, data_root, documents):
    got = {r.doc_id: tuple(r)[1:6] for r in queries.license_scan(spark, f"{data_root}/sf0.001").collect()}
    assert got == {r.doc_id: licenses_by_hand(r.text) for r in documents.collect()}


def test_notices_found_by_similarity(make_docs):
    texts = odd_texts() + [
        "intro\nLicensed under CC BY-NC 4.0, see file\nend",
        "permission is hereby granted free of charge to any person obtaining a copy of this program",
        "permission granted to a person",
    ]
    rows = {r.doc_id: r for r in scan_licenses(make_docs(texts).withColumn("block", F.lit(0))).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert (rows[i].n_words, len(rows[i].places)) == licenses_by_hand(text)[:2]
        assert set(rows[i].phrase_labels) <= set(rows[i].labels) and 0 <= rows[i].score <= 1
    n = len(odd_texts())
    assert rows[n].labels == ["cc-by-nc"] and rows[n].score == 1
    assert rows[n + 1].labels == ["mit"] and 0.8 <= rows[n + 1].score < 1
    assert rows[n + 2].labels == [] and rows[n + 2].score == 0
    assert scan_licenses(make_docs([])).count() == 0


def test_notices_wrapped_over_lines(make_docs):
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    filler = "\n".join(["some other words of the file"] * 9)
    texts = [bsd, f"{filler}\n{bsd}\n{filler}", f"x\n * {bsd.replace(' and binary', chr(10) + ' * and binary')}", filler]
    rows = {r.doc_id: r for r in scan_licenses(make_docs(texts)).collect()}
    assert [rows[i].labels for i in range(4)] == [["bsd"]] * 3 + [[]]


def notices_by_hand(text):
    lines = [words(line) for line in (text or "").split("\n")]
    every = [w for line in lines for w in line]
    n = math.ceil(1.25 * max(len(words(notice)) for _, notice, *_ in NOTICES))
    blocks = [set(line) for line in lines if len(line) <= 2 * n]
    blocks += [set(every[i : i + 2 * n]) for i in range(0, max(len(every) - n, 1), n)]
    return {
        label for label, notice, must, never in NOTICES for block in blocks
        if len(block & set(words(notice))) >= 0.8 * len(set(words(notice))) and block >= set(must) and not block & set(never)
    }


def test_notices_equal_comparing_every_block(make_docs, documents):
    texts = [r.text for r in documents.collect()] + odd_texts()
    for _, notice, *_ in NOTICES:
        w = notice.split()
        texts += [" ".join(w[:i] + w[i + k :]) for k in (1, 2, 3) for i in range(len(w))]
        texts += ["\n".join(w), " ".join(w[::-1]), " x y z ".join(w)]
    rows = scan_licenses(make_docs(texts)).collect()
    assert {r.doc_id: set(r.labels) for r in rows} == {i: notices_by_hand(t) | set(licenses_by_hand(t)[4].split(",")) - {""} for i, t in enumerate(texts)}


def test_other_licenses_get_no_wrong_label(make_docs):
    album = "The album was released " + "to much praise in many countries " * 20 + "while he drove under the influence without a driving license"
    texts = [
        "Released under the BSD License", "Licensed under the Eclipse Public License, version 2.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License", album,
    ]
    assert all(r.labels == [] and r.score == 0 for r in scan_licenses(make_docs(texts)).collect())


# -- personal data -----------------------------------------------------------------------


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def pii_by_hand(text):
    text, out = text or "", []
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    )
    for kind, pattern, check in kinds:
        out += [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if check(m)]
    return out


def test_fixed_formats_equal_brute_force(spark, data_root, documents):
    got = {r.doc_id: r for r in queries.personal_data(spark, f"{data_root}/sf0.001").collect()}
    assert len(got) == documents.count()
    for r in documents.collect():
        expected = pii_by_hand(r.text)
        assert got[r.doc_id].base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest(), r.doc_id
        assert got[r.doc_id].spans.startswith(",".join(expected))


def test_fixed_formats_of_odd_rows(make_docs):
    texts = odd_texts() + ["a@b.c_x@d.e", "a@b.c@d.e", "1.2.3.4.5.6.7.8", "1-2" * 3000, "x.y@z.w-" * 40]
    rows = {r.doc_id: r for r in find_pii(make_docs(texts).withColumn("learned", F.lit(0))).collect()}
    for i, text in enumerate(texts):
        if text is not None and len(text) >= 30000:
            assert [(s.start, s.end) for s in rows[i].email] == [(0, len(text))]
            continue  # the plain pattern takes quadratic time here
        got = [f"{k}:{s.start}:{s.end}" for k in ("email", "ip", "card", "phone") for s in rows[i][k]]
        assert got == pii_by_hand(text), text
    assert find_pii(make_docs([])).count() == 0


def test_many_addresses_in_one_text(make_docs):
    # Addresses are made up for the test.
    text = "é " + " ".join(f"u{i}@example.org" for i in range(100_000))
    spans = find_pii(make_docs([text])).head().email
    assert len(spans) == 100_000 and all(text[s.start : s.end] == s.value for s in spans)


def test_learned_patterns_find_unseen_identifiers(make_docs):
    # Keys and names here are made up for the test.
    known = [f'conf api_key = "{hashlib.md5(bytes([i])).hexdigest()}" end' for i in range(20)]
    texts = known + ['é api_key = "Zebra-Quartz-99" end', "size: 1234567890", "colour: 12345678-x"]
    rows = {r.doc_id: r for r in find_pii(make_docs(texts)).collect()}
    assert [s.value for s in rows[20].learned] == ["Zebra-Quartz-99"]
    at = texts[20].index("Zebra")
    assert (rows[20].learned[0].start, rows[20].learned[0].end) == (at, at + 15)
    assert rows[21].learned == [] and rows[22].learned == []


def test_cards_phones_and_addresses_are_seeds(make_docs):
    # Numbers and addresses here are made up for the test.
    card = lambda i: next(f"4000 0000 {i:04} 000{d}" for d in range(10) if luhn(f"40000000{i:04}000{d}"))
    texts = [t for i in range(10) for t in (f"phone: +49 (30) 1234-5{i}", f"card={card(i)}", f"email: {chr(97 + i)}nna@example.org")]
    unseen = ["555-123-4567", "(555) 123-4567"], ["4000 0000 0000"], ["user77.example.org"]
    texts += [f"é {label}{v} now" for label, values in zip(("phone: ", "card=", "email: "), unseen) for v in values]
    rows = {r.doc_id: r for r in find_pii(make_docs(texts)).collect()}
    assert [[s.value for s in rows[i].learned] for i in range(30, 34)] == [[v] for values in unseen for v in values]
    assert all(texts[i][s.start : s.end] == s.value for i in rows for s in rows[i].learned)


# -- boilerplate lines -------------------------------------------------------------------


def dedup_by_hand(rows, min_sites=5, min_chars=20):
    norm = lambda s: s.strip(" ").lower()
    sites, ids = {}, {}
    for i, text, site in rows:
        for s in (text or "").split("\n"):
            if len(norm(s)) >= min_chars:
                sites.setdefault(norm(s), set()).add(site)
                ids.setdefault(norm(s), set()).add(i)
    passage = lambda s: len(s.split()) >= 50 or len(s.encode()) >= 300
    keeper = {s: min(ids[s]) for s, v in sites.items() if len(v) >= min_sites or passage(s) and len(ids[s]) > 1}
    return {i: None if t is None else "\n".join(s for s in t.split("\n") if keeper.get(norm(s), i) == i) for i, t, _ in rows}


def test_line_removal_equals_brute_force(spark, data_root, documents):
    got = {r.doc_id: r.text for r in queries.line_dedup(spark, f"{data_root}/sf0.001").collect()}
    rows = [(r.doc_id, r.text, r.source) for r in documents.collect()]
    assert got == dedup_by_hand(rows)


def test_line_removal_of_odd_rows(make_docs):
    shared = "All rights reserved by everyone here"
    texts = odd_texts() + [f"own line number {i} of this document\n{shared}" for i in range(6)] + [shared] * 2
    sources = [None if i % 5 == 0 else f"s{i}" for i in range(len(texts))]
    docs = make_docs(texts, sources).withColumn("n_lines", F.lit(0)).withColumn("row", F.lit("r"))
    out = remove_boilerplate(docs, min_sites=4)
    assert set(out.columns) == set(docs.columns) | {"n_removed"}
    rows = out.collect()
    assert {r.doc_id: r.text for r in rows} == dedup_by_hand(list(zip(range(len(texts)), texts, sources)), 4)
    assert {r.row for r in rows} == {"r"} and sum(r.n_removed for r in rows) == 7
    assert remove_boilerplate(make_docs([])).count() == 0


def test_long_passages_of_one_site_stay_once(make_docs):
    # The passages are made up for the test.
    passage = " ".join(f"w{i}" for i in range(51))
    short = " ".join(f"w{i}" for i in range(30))
    rows = remove_boilerplate(make_docs([f"{i}\n{passage}\n{short}" for i in range(3)], ["hot"] * 3)).collect()
    assert {r.doc_id: r.text for r in rows} == {0: f"0\n{passage}\n{short}", 1: f"1\n{short}", 2: f"2\n{short}"}


@pytest.mark.parametrize("threshold", [90, 100, 101])
def test_sites_near_the_threshold_are_counted_exactly(spark, threshold):
    lines = spark.range(20).crossJoin(spark.range(100).withColumnRenamed("id", "s")).select(
        F.col("id").alias("line"), F.col("s").cast("string").alias("site")
    )
    assert boilerplate_lines(lines, threshold).count() == (20 if threshold <= 100 else 0)
