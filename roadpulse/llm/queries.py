"""Ready-made corpus jobs of (spark, data_dir) over the text tables.

Each job runs one operator over a whole table and condenses its output to counts,
ids and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.bpe import encode_and_decode
from roadpulse.llm.decontaminate import find_contamination
from roadpulse.llm.filter_audit import audit_filters, failed_filters
from roadpulse.llm.hidden_markov import score_texts
from roadpulse.llm.language import declared_language, fit_text_model, identify_languages, visible_text
from roadpulse.llm.licenses import scan_licenses
from roadpulse.llm.line_dedup import remove_boilerplate
from roadpulse.llm.ngram_join import near_duplicates
from roadpulse.llm.pii import find_pii
from roadpulse.llm.token_files import read_token_files, write_token_files
from roadpulse.llm.topk import top_k
from roadpulse.llm.toxicity import fit_chain, score_toxicity
from roadpulse.session import run_dir
from roadpulse.sources.tables import read_table


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    found = scan_licenses(read_table(spark, data_dir, "documents"))
    starts = F.col("places")["start"]
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that many sites share."""
    return remove_boilerplate(read_table(spark, data_dir, "documents"))


def _listed(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and secrets in each document, by place."""
    found = find_pii(read_table(spark, data_dir, "documents"))
    base = ("email", "ip", "card", "phone")
    fixed = F.concat(*[_listed(k, F.col(k)) for k in base])
    known = F.concat(*[F.col(k)["start"] for k in (*base, "secret")])
    learned = F.filter("learned", lambda s: ~F.array_contains(known, s["start"]))
    everything = F.concat(fixed, _listed("secret", F.col("secret")), _listed("learned", learned))
    total = F.size("secret") + F.size(learned)
    for kind in base:
        total = total + F.size(kind)
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(F.array_join(fixed, ","), 256).alias("base_sha256"), F.array_join(everything, ",").alias("spans"),
        total.cast("long").alias("n_spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in each document."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest other vectors of every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places, sizes and checksums of all documents in freshly written token files."""
    folder = run_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), folder, _tokenizer("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded."""
    coded = encode_and_decode(read_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of low quality and toxic, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    scored = score_toxicity(docs, fit_chain(docs, labels, ["low_quality", "toxic"]))
    return scored.select(
        "doc_id", F.col("low_quality").alias("p_low_quality"), F.col("toxic").alias("p_toxic"), (F.col("toxic") >= 0.5).alias("toxic")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document and web page.

    Rows of documents have a doc_id, those of pages a page_id.  A document's source
    stands for its host, and its language column for a declaration.
    """
    docs, pages = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "pages")
    model = fit_text_model(docs)
    host = F.try_parse_url("url", F.lit("HOST"))
    none = F.lit(None)
    both = docs.select(
        "doc_id", none.cast("long").alias("page_id"), "text", F.col("lang").alias("declared"),
        none.cast("string").alias("suffix"), F.col("source").alias("host"),
    ).unionByName(
        pages.select(
            none.cast("long").alias("doc_id"), "page_id", visible_text(F.col("html")).alias("text"),
            declared_language(F.col("html")).alias("declared"), F.regexp_extract(host, r"[^.]+$", 0).alias("suffix"), host.alias("host"),
        )
    )
    columns = [F.col(c) for c in ("text", "declared", "suffix", "host")]
    return identify_languages(both, model, *columns).select("doc_id", "page_id", "language", "confidence")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five quality filters removes from each source, in every order of applying them."""
    labels = read_table(spark, data_dir, "labels")
    labels = labels.select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return audit_filters(failed_filters(read_table(spark, data_dir, "documents")), labels)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of the language of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
