"""Language identification that weighs text against what a page says about itself.

Letter trigrams give the likelihood of the text in each language.  The declared
language, the ending of the address and the host add evidence: how often each value
goes with a language is counted over all rows by their text alone.  A host's counts
are smoothed by those of its domain, and the domain's by those of all rows, so rare
hosts borrow and large hosts speak for themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.text import broadcast_if_small, use_small_batches, written

#: Hashed trigrams told apart, and the most of them that count for one text: its
#: trigrams depend on each other, so a long text is no surer than this.
BUCKETS, MAX_TRIGRAMS = 1 << 14, 100
BROADCAST_ROWS = 1_000_000


def _trigrams(text: str | None) -> np.ndarray:
    """Hashes of the byte trigrams of a text in lower case that touch a letter."""
    b = np.frombuffer(b" " + (text or "").lower().encode("utf-8", "replace") + b" ", np.uint8)
    letter = (b >= 128) | ((b >= 97) & (b <= 122))
    b = np.where(letter, b, 32).astype(np.uint32)
    mixed = (b[:-2] * np.uint32(0x01000193) + b[1:-1]) * np.uint32(0x01000193) + b[2:]
    mixed = (mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - 14)
    return mixed[letter[1:-1]].astype(np.int64)


def fit_text_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_texts: int = 5_000) -> dict[str, np.ndarray]:
    """Log-probabilities of trigrams for each language of the labelled rows.

    A language with more than about ``max_texts`` different texts is learned from so many,
    chosen by a hash; a rarer one from all of its texts.  Copies of a text count once.
    Rows without text or label are ignored.
    """
    use_small_batches(labelled.sparkSession)
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).dropna()
    rows = rows.withColumn("hash", F.xxhash64("text"))
    sizes = rows.select("lang", "hash").distinct().groupBy("lang").count()
    every = F.ceil(F.col("count") / max_texts)
    rows = rows.join(F.broadcast(sizes), "lang").where(F.pmod("hash", every) == 0)  # a row for each language
    rows = rows.dropDuplicates(["lang", "hash"]).select("lang", "text").repartition(8)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                totals[lang] = totals.get(lang, 0) + np.bincount(_trigrams(text), minlength=BUCKETS)
        if totals:
            yield pd.DataFrame({"lang": list(totals), "counts": [t.astype("<i8").tobytes() for t in totals.values()]})

    totals: dict[str, np.ndarray] = {}
    for r in rows.mapInPandas(count, "lang string, counts binary").collect():  # 8 rows a language at most
        totals[r.lang] = totals.get(r.lang, 0) + np.frombuffer(r.counts, "<i8")
    return {lang: np.log((t + 0.5) / (t.sum() + 0.5 * BUCKETS)) for lang, t in sorted(totals.items())}


def _smoothed(counts: DataFrame, key: str, langs: list[str], parent: Column, weight: float) -> Column:
    """Shares of the languages in a key's counts, with ``weight`` rows of ``parent`` added."""
    n = reduce(add, [F.col(f"{key}_n")[i] for i in range(len(langs))])
    return F.array(*[(F.col(f"{key}_n")[i] + weight * parent[i]) / (n + weight) for i in range(len(langs))])


def identify_languages(
    rows: DataFrame,
    model: dict[str, np.ndarray],
    text: Column,
    declared: Column | None = None,
    suffix: Column | None = None,
    host: Column | None = None,
    weight: float = 5.0,
) -> DataFrame:
    """``rows`` with ``language`` and ``confidence`` (replacing columns of these names).

    ``declared``, ``suffix`` and ``host`` are expressions over ``rows``; a null value,
    or evidence left out, says nothing.  The confidence is the posterior probability.
    Rows whose text has no letters have a null language and confidence 0, as do all
    rows if the ``model`` knows no language.
    """
    use_small_batches(rows.sparkSession)
    langs = list(model)
    keep = [c for c in rows.columns if c not in ("language", "confidence")]
    if not langs:
        return rows.select(*keep, F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"))
    table = np.stack([model[lang] for lang in langs], axis=1)

    @F.pandas_udf("array<double>")
    def likelihoods(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            found = _trigrams(t)
            fits = table[found].sum(axis=0) * min(1, MAX_TRIGRAMS / len(found)) if len(found) else []
            out.append(list(fits))
        return pd.Series(out)

    # Or else Spark evaluates it again for each filter on its result, in a second Python worker.
    likelihoods = likelihoods.asNondeterministic()
    value = lambda c: F.lit(None).cast("string") if c is None else F.lower(c.cast("string"))
    facts = rows.select(
        F.struct(*keep).alias("row"), likelihoods(text.cast("string")).alias("fits"), value(declared).alias("declared"),
        value(suffix).alias("suffix"), value(host).alias("host"),
    ).withColumn("domain", F.regexp_extract("host", r"([^.]*\.)?[^.]*$", 0))
    best = F.array_position("fits", F.array_max("fits")).cast("int")
    counts = facts.where(F.size("fits") > 0).groupBy("declared", "suffix", "host", "domain", best.alias("best")).count()
    counts = written(counts, "languages")
    by_lang = F.array(*[F.coalesce(F.sum(F.when(F.col("best") == i + 1, F.col("count"))), F.lit(0)) for i in range(len(langs))])
    total = counts.agg(by_lang.alias("n")).head().n
    shares = F.array(*[F.lit((n + 1.0) / (sum(total) + len(langs))) for n in total])

    for key in ("declared", "suffix", "host", "domain"):
        own = counts.where(F.col(key).isNotNull()).groupBy(key).agg(by_lang.alias(f"{key}_n"))
        facts = facts.join(broadcast_if_small(own, BROADCAST_ROWS), key, "left")
    none = F.array(*[F.lit(0).cast("long")] * len(langs))
    facts = facts.withColumns({f"{k}_n": F.coalesce(f"{k}_n", none) for k in ("declared", "suffix", "host", "domain")})
    domain = _smoothed(facts, "domain", langs, shares, weight)
    facts = facts.withColumn("prior", domain)
    facts = facts.withColumn("prior", _smoothed(facts, "host", langs, F.col("prior"), weight))
    # By Bayes' rule a value's likelihood in a language is its share of it over the language's own.
    odds = [_smoothed(facts, key, langs, shares, weight) for key in ("declared", "suffix")]
    facts = facts.withColumns({"by_declared": odds[0], "by_suffix": odds[1]})
    scores = [
        F.col("fits")[i] + F.log(F.col("prior")[i]) + F.log(F.col("by_declared")[i] / shares[i]) + F.log(F.col("by_suffix")[i] / shares[i])
        for i in range(len(langs))
    ]
    facts = facts.withColumn("scores", F.when(F.size("fits") > 0, F.array(*scores)))
    top = F.array_max("scores")
    mass = F.aggregate("scores", F.lit(0.0), lambda a, s: a + F.exp(s - top))
    return facts.select(
        *[F.col("row")[c].alias(c) for c in keep],
        F.get(F.array(*map(F.lit, langs)), F.array_position("scores", top).cast("int") - 1).alias("language"),
        F.coalesce(1 / mass, F.lit(0.0)).alias("confidence"),
    )


def visible_text(html: Column) -> Column:
    """The text of a page without scripts, styles, comments and tags.

    What is never closed hides the rest of the page, as in a browser.
    """
    hidden = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<(?=[a-z/!?])[^>]*+(?:>|\z)"
    return F.regexp_replace(html, hidden, " ")


def declared_language(html: Column) -> Column:
    """The language that a page's html tag declares, without region; null if none."""
    # Whole tags first: one pass, however long they are.
    tags = F.array_join(F.regexp_extract_all(html, F.lit(r"(?i)<html\b[^>]*+"), 0), ">")
    found = F.regexp_extract(tags, r"(?i)\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1)
    return F.when(found != "", found)
