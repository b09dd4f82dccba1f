"""How quality filters interact: what each one removes, in every order of applying them."""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.text import written

#: White space between words.
SPACES = "\t\n\x0b\x0c\r"


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails each of four filters, by the filter's letter.

    A: it has under 200 words.  B: fewer than half of its words are distinct.  C: more than
    2 % of its characters are capitals A-Z.  D: it holds one of ``#$%&*|``.
    """
    words = F.filter(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), lambda w: w != "")
    # The list of words stands once in a one-element transform, so it is made once.
    counts = F.get(F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct"))), F.lit(0))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": counts["all"] < 200,
        "B": 100 * counts["distinct"] < 50 * counts["all"],
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failed_filters(docs: DataFrame) -> DataFrame:
    """The letters of the filters that each document fails: doc_id, part and ``failed``.

    Besides those of :func:`text_failures` there is E, failed by a text that a document
    with a smaller id holds as well.  The smallest id of each text is found by aggregation,
    so a text with very many copies costs no task more than others.  Null text is empty; a
    document without an id neither fails E nor makes others fail; of rows that repeat the
    smallest id none fails.  A null source is the part named by empty text.
    """
    text = F.coalesce("text", F.lit(""))
    marks = F.concat(*[F.when(fails, letter).otherwise("") for letter, fails in text_failures(text).items()])
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("content"), marks.alias("failed"))
    rows = written(rows, "filter-audit")
    first = rows.groupBy("content").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    found = rows.join(first.drop("copies"), "content", "left")
    again = F.when(F.col("doc_id") > F.col("first"), "E").otherwise("")
    return found.select("doc_id", "part", F.concat("failed", again).alias("failed"))


def audit_filters(failed: DataFrame, labels: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """Counts for each part, order of the filters and step; all orders are covered.

    ``failed`` has doc_id, part and the letters of the failed filters.  ``labels`` has
    doc_id, good and toxic (true or not); a document is what any of its labels says, and
    a label without an id belongs to none.

    Documents are first counted by part and set of failed filters.  Each such cell is then
    folded over the orders, which are constants of the plan, into one struct of counts per
    order and step, and the structs of a part's cells are added up place by place.  So the
    work on orders doesn't depend on the number of documents.  Without documents there is
    no row.

    ``kept``: documents left after this step.  ``removed``: those that go here.
    ``redundant``: those that fail this filter but went earlier.  ``unique_fails``: those
    that fail no other filter.  ``good_lost``, ``toxic_lost``: labelled ones that go here.
    ``shapley``: what this filter removes in all orders together.
    """
    kinds = labels.where("good or toxic").groupBy("doc_id").agg(F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    cells = failed.join(kinds, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    orders = F.lit(["".join(p) for p in permutations(filters)])
    parts = {
        "kept": lambda there, fails, letter: there & ~fails,
        "removed": lambda there, fails, letter: there & fails,
        "redundant": lambda there, fails, letter: fails & ~there,
        "unique_fails": lambda there, fails, letter: F.col("failed") == letter,
        "good_lost": lambda there, fails, letter: there & fails,
        "toxic_lost": lambda there, fails, letter: there & fails,
        "shapley": lambda there, fails, letter: fails,
    }
    # Each of the failed filters comes first among them in the same number of orders.
    led = (F.col("n") * F.lit(factorial(len(filters))) / F.greatest(F.length("failed"), F.lit(1))).cast("long")
    weights = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic"), "shapley": led}

    def fold(order: Column) -> Column:
        def add(so_far: Column, place: Column) -> Column:
            letter = F.substring(order, place, 1)
            state = so_far["there"], F.contains(F.col("failed"), letter), letter
            counts = [F.when(holds(*state), weights.get(c, F.col("n"))).otherwise(0).alias(c) for c, holds in parts.items()]
            step = F.struct(order.alias("filter_order"), place.alias("step"), *counts)
            return F.struct((state[0] & ~state[1]).alias("there"), F.concat(so_far["steps"], F.array(step)).alias("steps"))

        fields = "filter_order:string,step:int," + ",".join(f"{c}:bigint" for c in parts)
        start = F.struct(F.lit(True).alias("there"), F.array().cast(f"array<struct<{fields}>>").alias("steps"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(len(filters))), start, add, lambda done: done["steps"])

    steps = cells.select("part", F.inline(F.flatten(F.transform(orders, fold))))
    return steps.groupBy("part", "filter_order", "step").agg(*[F.sum(c).alias(c) for c in parts])
