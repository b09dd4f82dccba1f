"""Removal of boilerplate lines by the number of sites that carry them.

A line repeated within one site may be its style; one that many sites carry is
boilerplate.  The sites of each line are counted by HyperLogLog sketches, which
merge in the aggregate; only lines whose estimate lies near the threshold have
their sites counted exactly.  A long passage does not recur by chance, so two
documents that hold it are enough, even on one site.  One document keeps each line, so that no text is lost
when many sites carry all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.text import broadcast_if_small, row_key, written

#: Line hashes (8 bytes each, or 16 with a document) that may be broadcast.
BROADCAST_ROWS = 1_000_000
#: Rows of the table of bits that tells which documents change; up to 16 MB.
MARKS = 1 << 20


def boilerplate_lines(lines: DataFrame, min_sites: int, lg_k: int = 10, sigmas: float = 4.0) -> DataFrame:
    """Hashes of the lines that at least ``min_sites`` sites carry.

    ``lines`` has ``line`` (a hash) and ``site``.  A sketch of 2**lg_k registers errs
    by about 1.04 / sqrt(2**lg_k); estimates within ``sigmas`` times that of the
    threshold are replaced by exact counts.
    """
    near = sigmas * 1.04 / 2 ** (lg_k / 2)
    sketched = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(lg_k))).alias("sites")
    )
    spread = written(sketched.where(F.col("sites") >= int(min_sites * (1 - near))), "line-dedup")
    sure = F.col("sites") > min_sites * (1 + near)
    unsure = broadcast_if_small(spread.where(~sure).select("line"), BROADCAST_ROWS)
    exact = (
        lines.join(unsure, "line", "left_semi")
        .distinct()
        .groupBy("line")
        .count()
        .where(F.col("count") >= min_sites)
    )
    return spread.where(sure).select("line").unionByName(exact.select("line"))


def _split_by_marks(rows: DataFrame, drops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may have an entry in ``drops``, by ``doc``, and those that certainly have none.

    Each entry sets one of ``64 * MARKS`` bits.  The table of bits is small at any size of
    the corpus, so it reaches all rows by broadcast, and only rows whose bit is set need
    to move for a join.
    """
    def place(doc: Column) -> tuple[Column, Column]:
        return F.pmod(doc, F.lit(MARKS)).cast("int"), F.pmod(F.shiftright(doc, 40), F.lit(64)).cast("int")

    slot, bit = place(F.col("doc"))
    marks = drops.select(slot.alias("slot"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("mark"))
    marks = written(marks.groupBy("slot").agg(F.bit_or("mark").alias("marks")), "line-dedup")
    marked = rows.withColumn("slot", slot).join(F.broadcast(marks), "slot", "left")
    known = F.coalesce(F.getbit("marks", bit), F.lit(0)) == 1
    return marked.where(known).select(*rows.columns), marked.where(~known).select(*rows.columns)


def _is_passage(line: Column, min_words: int) -> Column:
    """Whether a line has ``min_words`` words, or six bytes for each: some scripts put no spaces between words."""
    return (
        F.when(F.octet_length(line) >= 6 * min_words, True)
        .when(F.length(line) < 2 * min_words - 1, False)
        .otherwise(F.size(F.filter(F.split(line, r"\s"), lambda w: w != "")) >= min_words)
    )


def remove_boilerplate(
    docs: DataFrame,
    text_col: str = "text",
    site_col: str = "source",
    min_sites: int = 5,
    min_chars: int = 20,
    lg_k: int = 10,
    id_col: str = "doc_id",
    passage_words: int = 50,
) -> DataFrame:
    """``docs`` with each line that at least ``min_sites`` sites carry left in one document.

    For lines of at least ``passage_words`` words, two documents of any site suffice.
    The document that keeps a line is the one with the smallest id of those that hold the line.  Rows of equal
    id, text and site are one document; those without an id come last.  Lines end at a line feed and are compared without surrounding white space and
    letter case.  Lines of fewer than ``min_chars`` characters stay, since short
    ones recur by chance.  Returns all columns of ``docs`` with the shortened text,
    and ``n_lines`` and ``n_removed`` (replacing columns of these names).  A text
    that loses every line becomes empty; null texts stay null with no lines.  A
    null site counts as one site of its own.  Repeated rows are all returned.
    """
    row = docs.select(F.struct("*").alias("row"))
    row = row.withColumn("text", F.col("row")[text_col].cast("string"))
    site = F.coalesce(F.concat(F.lit("="), F.col("row")[site_col].cast("string")), F.lit(""))
    # Hashing skips nulls: the flag tells a missing id from others.
    row = row.withColumns({"id": F.col("row")[id_col], "site": site})
    row = row.withColumn("doc", row_key(F.col("id").isNull(), F.col("id"), F.col("text"), F.col("site")))
    pieces = F.split("text", "\n")
    long_lines = F.filter(pieces, lambda s: F.length(F.trim(s)) >= min_chars)
    lines = row.select("doc", "id", "site", F.explode(long_lines).alias("s"))
    lines = lines.withColumn("s", F.lower(F.trim("s")))
    passage = _is_passage(F.col("s"), passage_words).alias("passage")
    lines = written(lines.select("doc", "id", "site", F.xxhash64("s").alias("line"), passage), "line-dedup")
    spread = boilerplate_lines(lines.where("not passage").select("line", "site"), min_sites, lg_k)
    repeated = lines.where("passage").groupBy("line").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a != b")
    common = written(spread.unionByName(repeated.select("line")), "line-dedup")
    carried = lines.select("doc", "id", "line").join(broadcast_if_small(common, BROADCAST_ROWS), "line")
    first = F.min_by("doc", F.struct(F.col("id").isNull(), "id", "doc"))
    keepers = written(carried.groupBy("line").agg(first.alias("keeper")), "line-dedup")
    found = lines.select("doc", "line").join(broadcast_if_small(keepers, BROADCAST_ROWS), "line").where("doc != keeper")
    drops = written(found.groupBy("doc").agg(F.collect_set("line").alias("drop")), "line-dedup")
    # The text is taken from the row again after the join: only one copy of it moves.
    changed, same = _split_by_marks(row.select("row", "doc"), drops)
    joined = changed.join(drops, "doc", "left").unionByName(same.withColumn("drop", F.lit(None).cast("array<bigint>")))
    joined = joined.withColumn("text", F.col("row")[text_col].cast("string"))
    kept = F.filter(
        pieces,
        lambda s: (F.length(F.trim(s)) < min_chars) | ~F.array_contains("drop", F.xxhash64(F.lower(F.trim(s)))),
    )
    shortened = joined.withColumn("kept", F.when(F.col("drop").isNotNull(), kept))
    n_lines = F.coalesce(F.size(pieces), F.lit(0))
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in (text_col, "n_lines", "n_removed")]
    text = F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n"))
    out = shortened.select(
        *others,
        text.alias(text_col),
        F.when(F.col("text").isNull(), 0).otherwise(n_lines).cast("long").alias("n_lines"),
        F.when(F.col("kept").isNull(), 0).otherwise(n_lines - F.size("kept")).cast("long").alias("n_removed"),
    )
    return out.select(*[c for c in docs.columns if c not in ("n_lines", "n_removed")], "n_lines", "n_removed")
