"""Token files, BPE and top-k search against the tokenizers library and plain Python."""

import hashlib
import math
import os
import zlib

import numpy as np
import pytest

from roadpulse.llm import queries
from roadpulse.llm.bpe import encode_and_decode
from roadpulse.llm.token_files import read_token_files, write_token_files
from roadpulse.llm.tokenizer import byte_level_encoder, forced_boundary_encoder, load
from roadpulse.llm.topk import top_k

ODD = [
    None, "", " ", "  ", "   ", "\n", " \n ", "a  b", "a   b", "a\n b", "a \nb", "a\n \nb", "tail  ", "tail \n", "it's I'LL 's",
    "É é é ́ ﬁ İ Σς", "日本語 テスト", "x<|endoftext|> y <|endoftext|>", "<|startoftext|>a", "\0a \0 b", "😀🏽 a b  c",
    "0123 456x7f ##!! --", "word " * 3000, "z" * 5000, "same", "same", "\x1c \x1c a", "a\t\tb \t c",
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("make, name", [(byte_level_encoder, "byte_bpe_50k.json"), (forced_boundary_encoder, "word_bpe_49k.json")])
def test_encoders_equal_the_tokenizers_library(documents, make, name):
    encoder, plain = make(path(name)), load(path(name))
    texts = [t or "" for t in ODD] + [r.text for r in documents.select("text").limit(80).collect()]
    for text in texts:
        expected = plain.encode(text, add_special_tokens=False).ids
        if make is byte_level_encoder:
            assert encoder.fast
            got = encoder.encode(text).tolist()
        else:
            (got,) = encoder.encode([text])
            assert encoder.decode(got) == plain.decode(got.tolist(), skip_special_tokens=False)
            got = got.tolist()
        assert got == expected, text[:50]


def test_a_million_spaces():
    encoder = byte_level_encoder(path("byte_bpe_50k.json"))
    text = "a" + " " * 1_000_000 + "b"
    assert encoder.encode(text).tolist() == load(path("byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids


def test_some_boundaries_are_forced():
    encoder = forced_boundary_encoder(path("word_bpe_49k.json"))
    assert encoder.fragments("qzx") != ["qzx"] and encoder.fragments("the") == ["the"]


def test_bpe_query(spark, data_root, documents):
    plain = load(path("word_bpe_49k.json"))
    got = {r.doc_id: tuple(r)[1:] for r in queries.bpe_round_trip(spark, f"{data_root}/sf0.001").collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in documents.collect():
        ids = plain.encode(r.text or "", add_special_tokens=False).ids
        assert got.pop(r.doc_id) == (len(ids), digest(" ".join(map(str, ids))), digest(plain.decode(ids, skip_special_tokens=False)))
    assert not got


def test_bpe_of_odd_rows(make_docs):
    rows = encode_and_decode(make_docs(ODD), path("word_bpe_49k.json")).collect()
    assert len(rows) == len(ODD) and rows[0].ids == [] and rows[0].decoded == ""
    assert encode_and_decode(make_docs([]), path("word_bpe_49k.json")).count() == 0


def files_by_hand(rows):
    plain, start = load(path("byte_bpe_50k.json")), 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        yield doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_files_query(spark, data_root, documents):
    got = [tuple(r) for r in queries.token_files(spark, f"{data_root}/sf0.001").collect()]
    assert sorted(got) == sorted(files_by_hand([(r.doc_id, r.text) for r in documents.collect()]))


def test_token_files_of_odd_rows(spark, make_docs, tmp_path):
    docs = make_docs(ODD).unionByName(make_docs(["no id"]).selectExpr("null doc_id", "text", "lang", "source", "n_chars"))
    for name, some in (("all", docs), ("none", docs.limit(0))):
        folder = f"file://{tmp_path}/{name}"
        write_token_files(some, folder, path("byte_bpe_50k.json"), end_id=2)
        got = {(r.doc_id, r.start, len(r.tokens) // 4, zlib.crc32(r.tokens)) for r in read_token_files(spark, folder).collect()}
        assert got == set(files_by_hand([(r.doc_id, r.text) for r in some.collect()]))


def top_by_hand(rows, k, every):
    rows = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    for q, qv in {(i, tuple(v)) for i, v in rows if i % every == 0}:
        best = sorted((-sum(a * b for a, b in zip(qv, v)), i) for i, v in rows if i != q and len(v) == len(qv))[:k]
        yield from ((q, rank, i, -s) for rank, (s, i) in enumerate(best, 1))


def test_top_k_query(spark, data_root):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").collect()]
    got = sorted(map(tuple, queries.nearest_vectors(spark, f"{data_root}/sf0.001").collect()))
    assert got == sorted(top_by_hand(rows, 5, 50))


def test_top_k_of_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [-0.001, 0.5]), (4, None), (5, [nan, 1.0]), (6, [inf, 1.0]),
            (7, [None, 1.0]), (8, []), (9, [1.0]), (10, [3.0]), (None, [1.0, 1.0]), (11, [0.0, 0.0]), (1, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as shard", "2 as score")
    got = sorted(map(tuple, top_k(df, df.where("vec_id % 5 = 0"), k=3).collect()))
    assert got == sorted(top_by_hand(rows, 3, 5))
    assert top_k(df.limit(0), df, k=3).count() == 0 and top_k(df, df.limit(0), k=3).count() == 0
