"""From raw documents to token ids: the steps that prepare a training corpus.

Each step takes the documents that the one before it kept and returns those that it
keeps, with the columns of ``documents``; the last one returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.bpe import encode
from roadpulse.llm.decontaminate import find_contamination
from roadpulse.llm.language import fit_text_model, identify_languages
from roadpulse.llm.line_dedup import remove_boilerplate
from roadpulse.llm.ngram_join import near_duplicates
from roadpulse.llm.text import broadcast_if_small, written
from roadpulse.sources.tables import read_table

#: Ids (8 bytes each) that may be broadcast to filter documents.
BROADCAST_ROWS = 2_000_000


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a recognised language; those without letters or a clear language go."""
    found = identify_languages(docs, fit_text_model(docs), F.col("text"), declared=F.col("lang"), host=F.col("source"))
    return found.where("confidence >= 0.5").select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that many sources share; documents that held nothing else go."""
    short = remove_boilerplate(docs)
    short = short.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return short.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(broadcast_if_small(written(ids, "corpus"), BROADCAST_ROWS), "doc_id", "left_anti").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    A repeated row stays once; different texts under that one id all stay.
    """
    groups = written(near_duplicates(docs), "corpus")
    repeated = written(groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "corpus")
    kept = _without(docs, groups.where("component_id != doc_id").select("doc_id").distinct())
    again = kept.join(broadcast_if_small(repeated, BROADCAST_ROWS), "doc_id", "left_semi").select(docs.columns)
    return _without(kept, repeated).unionByName(again.dropDuplicates(["doc_id", "text"]))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a notable part."""
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return _without(docs, found.where("contaminated").select("doc_id").distinct())


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, ready for training."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode(docs, path).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_language),
    ("line dedup", without_boilerplate),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All steps over the ``documents`` of ``data_dir``; each result is stored before the next step."""
    docs = read_table(spark, data_dir, "documents")
    for _, step in STAGES[:-1]:
        docs = written(step(spark, docs, data_dir), "corpus")
    return STAGES[-1][1](spark, docs, data_dir)
