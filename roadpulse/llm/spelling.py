"""Group spelling variants of words: those one edit apart, the rarer led to the more frequent."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.text import written


def letter_runs(docs: DataFrame) -> DataFrame:
    """Each longest run of Latin letters in the texts, with its doc_id, as ``word``; A-Z in lower case.

    Letters are A-Z, a-z and the characters from U+00C0 to U+00FF.  Null text has no runs.
    """
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    runs = docs.select("doc_id", F.explode(F.split(text, "[^a-z\u00C0-\u00FF]+")).alias("word"))
    return runs.where("word != ''")


def word_counts(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n`` of the words of at least ``min_length`` characters that occur ``min_count`` times or more.

    Occurrences are counted before the shuffle, so a frequent word costs no task more.
    """
    long_enough = words.where(F.length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _chunks(word: Column) -> Column:
    """Two disjoint chunks of equal length that begin and end a word, with place and word length."""
    length = F.length(word)
    q = F.floor(length / 2).cast("int")
    ends = [(F.lit(0), F.substring(word, F.lit(1), q)), (length - q, F.substring(word, length - q + 1, q))]
    return F.array(*[F.struct(length.alias("length"), place.alias("place"), gram.alias("gram")) for place, gram in ends])


def _grams(word: Column) -> Column:
    """The positional grams of a word that a chunk of an equally long or one longer word can match.

    A chunk stands at the same place or, behind a deleted character, one further left.
    Grams at other places than these match nothing and are left out.
    """
    length = F.length(word)
    out = []
    for more in (0, 1):
        other = length + more
        q = F.floor(other / 2).cast("int")
        for place, shift in ((F.lit(0), 0), (other - q, more)):
            gram = F.substring(word, place - shift + 1, q)
            out.append(F.struct(other.alias("length"), place.alias("place"), gram.alias("gram")))
    return F.array(*out)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of distinct ``word`` values that one inserted, deleted or replaced character parts.

    The longer word of a pair (of equally long ones, either) is cut into two disjoint
    chunks.  One edit leaves one of them whole, at its place or one beside it in the other
    word, which contributes its positional grams.  So an equality join on gram, place and
    length finds every pair, and only pairs that share half a word are compared.  Each
    pair comes once, with the smaller word first if both are equally long, else the longer.
    """
    cut = words.select(F.col("word").alias("a"), F.inline(_chunks(F.col("word"))))
    grams = words.select(F.col("word").alias("b"), F.inline(_grams(F.col("word"))))
    once = (F.length("b") < F.col("length")) | (F.col("a") < F.col("b"))
    # Both chunks are whole if the edit lies between them: then the first one alone gives the pair.
    q = F.length("gram")
    new = (F.col("place") == 0) | (F.substring("a", F.lit(1), q) != F.substring("b", F.lit(1), q))
    return cut.join(grams, ["length", "place", "gram"]).where(once & new & (F.levenshtein("a", "b", 1) == 1)).select("a", "b")


def spelling_variants(counts: DataFrame, ratio: int = 5) -> DataFrame:
    """The usual form of each word: word, n, n_near, form, form_n and root.

    ``counts`` has each ``word`` once with its count ``n``.  ``n_near`` is the number of
    words one edit away.  ``form`` is the most frequent of them (the smallest, if several
    are), provided that it occurs at least ``ratio`` (over 1) times as often as the word.
    ``root`` is where the forms end that lead on from the word.  Counts grow at each step,
    so forms never lead in a circle and a few joins reach all roots.  An empty table gives no row.
    """
    counts = written(counts.select("word", "n"), "spelling")
    pairs = near_words(counts)
    both = pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("other")), F.struct(F.col("b").alias("word"), F.col("a").alias("other"))
    )))
    sizes = counts.select(F.col("word").alias("other"), F.col("n").alias("form_n"))
    best = both.join(sizes, "other").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rank"), F.col("other").alias("form"))).alias("best")
    )
    usual = -F.col("best.rank") >= ratio * F.col("n")
    variants = written(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n"),
    ), "spelling")

    # Each round doubles the steps taken: a root is reached when it leads nowhere.
    steps = variants.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling")
        steps = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            break
    return variants.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))
