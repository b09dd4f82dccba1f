"""Toxicity by a chain of classifiers.

Categories are predicted one after another, and each linear model also sees the
probabilities of the categories before it.  For training these come from models that
did not see the row (out-of-fold), so later models learn how far to trust them.
"""

from __future__ import annotations

import math
import re
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.text import broadcast_if_small, written

_WORD = re.compile(r"[^\W\d_]{3,}")


def word_features(text: str | None) -> set[str]:
    """The distinct words of three or more letters, and their first five letters with a hyphen.

    Beginnings tie together the forms of a word.
    """
    words = set(_WORD.findall((text or "").lower()))
    return words | {w[:5] + "-" for w in words}


def choose_features(labelled: DataFrame, categories: list[str], per_category: int) -> list[str]:
    """Features whose presence tells most about a category (largest chi-squared)."""
    features = F.pandas_udf(lambda s: s.map(lambda t: list(word_features(t))), "array<string>")
    total = labelled.agg(F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in categories]).head()
    seen = labelled.select(F.explode(features("text")).alias("feature"), *categories).groupBy("feature")
    seen = written(seen.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).where("n >= 3"), "toxicity")
    chosen: set[str] = set()
    for c in categories:
        if 0 < total[c] < total.n:
            expected = F.col("n") * total[c] / total.n
            gain = F.pow(F.col(c) - expected, 2) / (expected * (1 - F.col("n") / (total.n + 1)))
            chosen |= {r.feature for r in seen.orderBy(F.desc(gain), "feature").limit(per_category).collect()}
    return sorted(chosen)


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: list[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    max_rows: int = 20_000,
    per_category: int = 400,
    folds: int = 3,
) -> dict:
    """Fit one model for each category on about ``max_rows`` labelled documents.

    ``labels`` has the id and a column of 0 and 1 for each category; rows with nulls
    are ignored.  Rows are chosen by a hash of their id.
    """
    marked = labels.select(F.col(id_col).alias("id"), *[F.col(c).cast("double") for c in categories]).dropna()
    every = max(1, math.ceil(marked.count() / max_rows))
    marked = marked.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    labelled = written(texts.join(broadcast_if_small(marked, 2 * max_rows), "id"), "toxicity")
    names = choose_features(labelled, categories, per_category)
    if not names:
        return {"features": [], "categories": categories, "models": [(np.zeros(i), -20.0) for i in range(len(categories))]}

    place = {f: i for i, f in enumerate(names)}

    @F.pandas_udf("array<double>")
    def present(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.bincount([place[f] for f in word_features(t) if f in place], minlength=len(place)).astype(float))

    rows = labelled.repartition(3).select("id", *categories, present("text").alias("x"), F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(folds)).alias("fold"))
    rows = written(rows, "toxicity")
    models = []
    for i, category in enumerate(categories):
        data = rows.select("id", "fold", *categories, "x", array_to_vector("x").alias("features"))
        learner = LogisticRegression(labelCol=category, regParam=0.003, elasticNetParam=1.0, maxIter=60)
        fitted = learner.fit(data)
        models.append((fitted.coefficients.toArray(), float(np.clip(fitted.intercept, -20, 20))))
        if i + 1 < len(categories):
            parts = []
            for fold in range(folds):
                train = data.where(F.col("fold") != fold)
                model = fitted if train.isEmpty() else learner.fit(train)
                seen = model.transform(data.where(F.col("fold") == fold))
                chained = F.concat("x", F.array(vector_to_array("probability")[1]))
                parts.append(seen.select("id", "fold", *categories, chained.alias("x")))
            rows = written(reduce(DataFrame.unionByName, parts), "toxicity")
    return {"features": names, "categories": categories, "models": models}


def score_toxicity(docs: DataFrame, chain: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id and the probability of each category.

    Null and empty texts score as texts without any known word.  Other columns are not read.
    """
    place, models = {f: i for i, f in enumerate(chain["features"])}, chain["models"]

    @F.pandas_udf("array<double>")
    def probabilities(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            found, before = [place[f] for f in word_features(text) if f in place], []
            for weights, intercept in models:
                z = intercept + weights[found].sum() + np.dot(weights[len(place) :], before)
                before.append(float(1 / (1 + np.exp(-np.clip(z, -50, 50)))))
            out.append(before)
        return pd.Series(out)

    scored = docs.select(F.col(id_col), probabilities(F.col(text_col).cast("string")).alias("p"))
    return scored.select(id_col, *[F.col("p")[i].alias(c) for i, c in enumerate(chain["categories"])])
