"""Personal data and secrets: fixed formats, and identifiers learned from context.

Formats with known shapes (mail and network addresses, card and phone numbers) are
found by pattern and check.  Others are bootstrapped: known entities are the seeds,
the text just before them gives lexical patterns ("password=", 'token = "'), and
patterns and the strings that they introduce form a graph.  Scores pass along it a
fixed number of times: a pattern is as good as the strings it introduces, a string
as good as the patterns that introduce it.  Patterns that end with high confidence
mark strings that no format describes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.text import broadcast_if_small, row_key, written

# Possessive repeats and the anchor before a run match the same strings as plain
# ones, in one pass and without recursion, however long a run of characters is.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Long hexadecimal strings with letters and digits: keys and tokens.
SECRET = r"(?<![A-Za-z0-9])(?=[0-9]*+[a-f])(?=[a-f]*+[0-9])[0-9a-f]{16,}+(?![A-Za-z0-9])"

#: Digits in groups, as in numbers without a country code: 555-123-4567, (030) 123 45 67.
NUMBER = r"(?=[\x20().0-9-]{8})\(?[0-9]++(?:[\x20().-]{1,3}[0-9]{2,}+)*+(?![A-Za-z0-9_%+@]|[.-][A-Za-z0-9])"
#: A label ending in = or :, with an optional quote, and what it introduces: a match of a fixed format, a number, or 8 or more characters.
CONTEXT = (
    r"(?<![A-Za-z0-9_-])([A-Za-z][A-Za-z0-9_-]{1,30}+\x20?[=:]\x20?[\"']?)"
    rf"({EMAIL}|{PHONE}|(?=(?:[0-9][\x20-]?){{16}}){CARD}(?![A-Za-z0-9])|{IP}(?![A-Za-z0-9])|{NUMBER}|[A-Za-z0-9._%+@-]{{8,}}+)"
)

BROADCAST_ROWS = 1_000_000
SPANS = "array<struct<start:int,end:int,value:string>>"
#: Matches placed at once: each step of a fold copies what it has gathered, so long lists are folded in parts.
BLOCK = 100


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Luhn's check: from the right, every second digit doubled, digit sums add to a multiple of 10."""
    digits = F.split(F.reverse(_digits(value)), "")
    digits = F.transform(F.filter(digits, lambda d: d != ""), lambda d: d.cast("int"))
    added = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(F.when(d > 4, 2 * d - 9).otherwise(2 * d)))
    return F.aggregate(added, F.lit(0), lambda a, d: a + d) % 10 == 0


def _valid_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(r"^(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])\z"))


def _between(n: Column, low: int, high: int) -> Column:
    return (n >= low) & (n <= high)


#: Kind, pattern, text that any match contains (a cheap first look), and check of a match.
FORMATS = (
    ("email", EMAIL, r"@", lambda v: F.lit(True)),
    ("ip", IP, r"[0-9]\.[0-9]", _valid_ip),
    ("card", CARD, r"(?:[0-9][\x20-]?){15}[0-9]", lambda v: F.when(_between(F.length(_digits(v)), 16, 19), _passes_luhn(v)).otherwise(False)),
    ("phone", PHONE, r"\+[0-9]", lambda v: _between(F.length(_digits(v)), 8, 15)),
)


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def find_spans(text: Column, pattern: str, hint: str | None = None) -> Column:
    """Leftmost, non-overlapping matches with their places in characters (code points).

    ``text`` must be a plain column.  Starts add up the lengths of the matches and of
    the text between them.  The time taken is in proportion to the text.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    gaps = F.split(text, pattern, -1)
    pieces = F.filter(
        F.zip_with(gaps, matches, lambda g, m: F.struct(g.alias("gap"), m.alias("value"))),
        lambda p: p["value"].isNotNull(),
    )

    def add(acc: Column, piece: Column) -> Column:
        start = acc["at"] + F.length(piece["gap"])
        end = start + F.length(piece["value"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    def placed(part: Column, at: Column) -> Column:
        return F.aggregate(part, F.struct(at.alias("at"), F.array().cast(SPANS).alias("spans")), add, lambda acc: acc["spans"])

    def after(starts: Column, part: Column) -> Column:
        length = F.aggregate(part, F.lit(0), lambda n, piece: n + F.length(piece["gap"]) + F.length(piece["value"]))
        return F.concat(starts, F.array(F.element_at(starts, -1) + length))

    def in_parts(pieces: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(pieces), F.lit(1)), F.lit(BLOCK))
        return F.transform(firsts, lambda i: F.slice(pieces, i, BLOCK))

    def joined(parts: Column) -> Column:
        starts = F.slice(F.aggregate(parts, F.array(F.lit(0)), after), F.lit(1), F.size(parts))
        return F.flatten(F.zip_with(parts, starts, placed))

    spans = _once(_once(pieces, in_parts), joined)
    return F.when(text.rlike(hint or pattern), spans).otherwise(F.array().cast(SPANS))


def _passing(spans: Column, check) -> Column:
    return F.filter(spans, lambda s: check(s["value"]))


def _introduced(texts: DataFrame) -> DataFrame:
    """Strings after a label: key, pattern (the label), value, start, end, seed.

    A seed is a secret or passes as one of the fixed formats.  Other strings count
    from 8 characters with a digit.
    """
    found = texts.select("key", F.explode(find_spans(F.col("text"), CONTEXT, r"[=:]\x20?[\"']?[A-Za-z0-9._%+(-][A-Za-z0-9._%+@()\x20-]{4}")).alias("s"))
    label = F.regexp_extract(F.col("s.value"), CONTEXT, 1)
    value = F.substring(F.col("s.value"), F.length(label) + 1, F.length(F.col("s.value")))
    seed = F.col("value").rlike(rf"^(?:{SECRET})\z")
    for _, pattern, _, check in FORMATS:
        seed = seed | (F.col("value").rlike(rf"^(?:{pattern})\z") & check(F.col("value")))
    values = found.select(
        "key", F.lower(label).alias("pattern"), value.alias("value"),
        (F.col("s.start") + F.length(label)).alias("start"), F.col("s.end").alias("end"),
    )
    return values.withColumn("seed", seed).where(F.col("seed") | (F.col("value").rlike("[0-9]") & (F.length("value") >= 8)))


def score_patterns(links: DataFrame, rounds: int = 3) -> DataFrame:
    """Confidence of each pattern: pattern, score, seeds.

    ``links`` has distinct ``pattern``, ``value`` and ``seed`` (the value is a known
    entity).  A pattern scores the mean over its values, with one failure added, so
    that rare patterns stay low; a value that is no seed scores as the best of its
    patterns, halved, so confidence fades with the distance from seeds.
    """
    known = links.withColumn("value_score", F.col("seed").cast("double"))
    for step in range(rounds):
        patterns = known.groupBy("pattern").agg(
            (F.sum("value_score") / (F.count("*") + 1)).alias("score"), F.sum(F.col("seed").cast("long")).alias("seeds")
        )
        if step == rounds - 1:
            return patterns
        patterns = written(patterns, "pii")
        values = (
            links.join(broadcast_if_small(patterns, BROADCAST_ROWS), "pattern")
            .groupBy("value")
            .agg(F.max("score").alias("best"))
        )
        score = F.when(F.col("seed"), 1.0).otherwise(F.col("best") / 2)
        known = written(links.join(values, "value").withColumn("value_score", score).drop("best"), "pii")


def find_pii(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_confidence: float = 0.6,
    min_seeds: int = 3,
    rounds: int = 3,
) -> DataFrame:
    """Personal data in each document.

    Returns one row per row of ``docs``: the id; ``email``, ``ip``, ``card`` and
    ``phone`` (spans of the fixed formats: start, end, value); ``secret`` (long
    hexadecimal strings); ``learned`` (strings introduced by a pattern with at least
    ``min_seeds`` different known entities and ``min_confidence``).  A pattern's label has
    2 to 31 characters; of a longer name, nothing is learned.  Places count
    code points; ends are exclusive.  Null and empty texts have no spans.  Repeated
    rows get equal results.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("key", row_key(F.col("text")))

    introduced = written(_introduced(texts), "pii")
    links = written(introduced.select("pattern", "value", "seed").distinct(), "pii")
    good = score_patterns(links, rounds).where((F.col("score") >= min_confidence) & (F.col("seeds") >= min_seeds))
    good = written(good.select("pattern"), "pii")
    learned = (
        introduced.join(broadcast_if_small(good, BROADCAST_ROWS), "pattern", "left_semi")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end", "value"))).alias("learned"))
    )
    kinds = {
        kind: _passing(find_spans(F.col("text"), pattern, hint), check)
        for kind, pattern, hint, check in FORMATS
    }
    kinds["secret"] = find_spans(F.col("text"), SECRET)
    found = texts.select("key", "id", *[v.alias(k) for k, v in kinds.items()])
    return found.join(written(learned, "pii"), "key", "left").select(
        F.col("id").alias(id_col), *kinds, F.coalesce("learned", F.array().cast(SPANS)).alias("learned")
    )
