"""License scan: exact phrases, and text blocks that contain a license notice.

A block matches a notice if it contains at least ``threshold`` of the notice's
distinct words, with those that name the license and none that name another.  Blocks
are the short lines, and overlapping runs of words, so words scattered over a long line
don't count and notices may be wrapped.  The search is an exact set-similarity join: the notices'
words are ordered by how many documents hold them, rarest first, and a notice is
looked up only by its first few words in that order (its prefix), one of which
every match must contain.  Length and position rule out most of the rest.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.text import row_key, words, written

#: Exact phrases and the labels that they give.
PHRASES = (
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
)

#: License notices as they are put into files: label, text, words that a block must hold
#: to be this notice, and words that make it another license's.
NOTICES = (
    ("mit", "Released under the MIT License", ("mit",), ()),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ("permission", "granted"), ()),
    ("apache", "Licensed under the Apache License, Version 2.0", ("apache",), ()),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", ("general", "public"), ("lesser", "affero")),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", ("redistribution", "binary"), ()),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", ("mozilla",), ()),
    (
        "cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
        ("creative", "commons", "attribution"), ("noncommercial", "noderivatives", "noderivs", "sharealike", "nc", "nd", "sa"),
    ),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc", "by", "nc"), ("nd", "sa")),
)


def _notice_words(text: str) -> list[str]:
    return sorted(set(re.findall("[0-9a-z]+", text.lower())))


def _text_array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def phrase_places(words: Column, phrases=PHRASES) -> Column:
    """Places where a phrase's words stand one after another: structs of start and label.

    ``words`` must be a plain column.
    """

    def labels_at(word: Column, i: Column) -> Column:
        found = F.lit(None).cast("string")
        for phrase, label in phrases:
            first, *rest = phrase.split()
            same = word == first
            for j, other in enumerate(rest, 1):
                same = same & (F.get(words, i + j) == other)
            found = F.when(same, F.lit(label)).otherwise(found)
        return F.struct(i.alias("start"), found.alias("label"))

    return F.filter(F.transform(words, labels_at), lambda p: p["label"].isNotNull())


def word_order(texts: DataFrame, vocabulary: list[str]) -> list[str]:
    """``vocabulary`` by how often its words occur in all of ``texts`` (key, text), rarest first."""
    every = texts.select(F.explode(words(F.col("text"))).alias("word")).where(F.col("word").isin(vocabulary))
    counts = {r["word"]: r["count"] for r in every.groupBy("word").count().collect()}  # at most the vocabulary
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def prefix_entries(notices, order: list[str], threshold: float) -> list[dict]:
    """For each notice, its first words in ``order``, one of which every matching block holds."""
    entries = []
    for label, text, must, never in notices:
        by_rank = sorted(_notice_words(text), key=order.index)
        need = math.ceil(threshold * len(by_rank))
        for at, word in enumerate(by_rank[: len(by_rank) - need + 1]):
            entries.append({"word": word, "at": at, "label": label, "need": need, "notice": by_rank, "must": list(must), "never": list(never)})
    return entries


def _index(spark: SparkSession, entries: list[dict]) -> DataFrame:
    column = lambda v: _text_array(v) if isinstance(v, list) else F.lit(v)
    rows = [F.struct(*[column(v).alias(k) for k, v in e.items()]) for e in entries]
    return spark.range(1).select(F.inline(F.array(*rows)))


def word_runs(words: Column, n: int) -> Column:
    """Overlapping runs of 2 * ``n`` words, so that any ``n`` words in a row lie in one of them.

    ``words`` must be a plain column.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - n, F.lit(1)), F.lit(n))
    return F.transform(starts, lambda i: F.slice(words, i, 2 * n))


def matching_notices(blocks: DataFrame, index: DataFrame, order: list[str]) -> DataFrame:
    """Blocks (key, words) that contain a notice of the ``index``: key, label, containment.

    Only a block's words known from notices matter, sorted as ``order``.  With ``at``
    and ``pos`` the places of a common word in notice and line, no more words can be
    common than the smaller of both before it and the smaller of both from it on.
    """
    blocks = blocks.select("key", F.array_intersect(_text_array(order), "words").alias("block"))
    after = F.least(F.size("notice") - F.col("at"), F.size("block") - F.col("pos"))
    overlap = F.size(F.array_intersect("block", "notice"))
    return (
        blocks.select("key", "block", F.posexplode("block").alias("pos", "word"))
        .join(F.broadcast(index), "word")  # a few rows for each notice given
        .where((F.size("block") >= F.col("need")) & (F.least("at", "pos") + after >= F.col("need")))
        .where((overlap >= F.col("need")) & (F.size(F.array_except("must", "block")) == 0) & ~F.arrays_overlap("never", "block"))
        .select("key", "label", (overlap / F.size("notice")).alias("containment"))
    )


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases=PHRASES,
    notices=NOTICES,
    threshold: float = 0.8,
) -> DataFrame:
    """Licenses named or quoted in each document.

    Returns one row per row of ``docs``: the id, ``n_words``, ``places`` (start and
    label of each exact phrase, by word), ``phrase_labels``, ``labels`` (those and
    the labels of notices found by similarity; both sorted and distinct) and
    ``score``: 1 for an exact phrase, else the largest share of a notice's words
    found in one block, else 0.  Null and empty texts have no words and no labels.
    Repeated rows get equal results.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    order = word_order(texts, sorted({w for _, text, must, never in notices for w in (*_notice_words(text), *must, *never)}))
    entries = prefix_entries(notices, order, threshold)
    index = _index(docs.sparkSession, entries)
    rare = sorted({e["word"] for e in entries})

    split = texts.withColumns({"key": row_key(F.col("text")), "words": words(F.col("text"))})
    no_places = F.array().cast("array<struct<start:int,label:string>>")
    last_words = _text_array(sorted({phrase.split()[-1] for phrase, _ in phrases}))
    found = split.select(
        "key",
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.when(F.arrays_overlap("words", last_words), phrase_places(F.col("words"), phrases))
        .otherwise(no_places)
        .alias("places"),
        F.when(F.arrays_overlap("words", _text_array(rare)), F.split("text", "\n")).alias("lines"),
    )
    found = written(found, "licenses")
    lines = found.where(F.size("lines") > 0).select("key", F.transform("lines", words).alias("lines"))
    lines = lines.withColumn("words", F.flatten("lines"))
    # A quarter longer than the longest notice, for words put in between.
    longest = math.ceil(1.25 * max((len(re.findall("[0-9a-z]+", text.lower())) for _, text, *_ in notices), default=1))
    short = F.filter("lines", lambda line: F.size(line).between(1, 2 * longest))
    blocks = F.concat(short, word_runs(F.col("words"), longest))
    similar = matching_notices(lines.select("key", F.explode(blocks).alias("words")), index, order)
    similar = written(
        similar.groupBy("key").agg(F.collect_set("label").alias("more"), F.max("containment").alias("best")),
        "licenses",
    )
    named = F.array_sort(F.array_distinct(F.col("places")["label"]))
    more = F.coalesce("more", F.array().cast("array<string>"))
    return found.join(similar, "key", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        "places",
        named.alias("phrase_labels"),
        F.array_sort(F.array_union(named, more)).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )
