"""Secrets in texts, and credentials whose parts lie apart.

Assignments to secret-like names, access key ids and long hex strings are
reported wherever they stand.  User names, bare random-looking tokens and
addresses mean little alone.  They are reported only if the parts that make them usable
stand nearby: a token needs an identifier, an identifier needs a secret,
and an address needs both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import stored, text_or_empty

# Kind: pattern, group whose length counts, least length of that group.
STRONG = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
WEAK = {
    "identifier": (r"""(?i)\b(?:user|username|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", 0, 1),
    "random": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])[A-Za-z0-9+/_-]{24,}", 0, 24),
    "endpoint": (r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+""", 0, 1),
}
KINDS = {**STRONG, **WEAK}
IDENTIFIERS, SECRETS = ("access", "identifier"), ("assign", "hex", "random")
# Parts belong together within this many characters.
SCOPE = 400


def matches(text: Column, kind: str) -> Column:
    """Array of (kind, rank, n, before, length, value) for the leftmost non-overlapping matches of a kind.

    ``before`` counts the characters since the last match.  Splitting by the
    pattern gives what lies between the matches, and so their positions.
    """
    pattern, group, _ = KINDS[kind]
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    between = F.transform(F.split(text, pattern, -1), F.length)
    value = found if group == 0 else F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)
    label, rank = F.lit(kind).alias("kind"), F.lit(list(KINDS).index(kind)).alias("rank")
    # The text after the last match has no match to go with.
    together = F.filter(F.arrays_zip(found.alias("length"), between.alias("before"), value.alias("value")), lambda m: m["length"].isNotNull())
    return F.transform(together, lambda m, n: F.struct(label, rank, n.alias("n"), m["before"].alias("before"), m["length"].alias("length"), m["value"].alias("value")))


def located(rows: DataFrame) -> DataFrame:
    """One row per match that is long enough: row, kind, rank, start and end (exclusive), in code points."""
    so_far = Window.partitionBy("row", "rank").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    least = reduce(lambda found, kind: found.when(F.col("kind") == kind, KINDS[kind][2]), KINDS, F.when(F.lit(False), 0))
    ended = rows.select("row", F.inline("found")).withColumn("end", F.sum(F.col("before") + F.col("length")).over(so_far))
    return ended.filter(F.col("value") >= least).select("row", "kind", "rank", (F.col("end") - F.col("length")).alias("start"), "end")


def linked(spans: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Strong spans, and weak ones whose complementary parts lie within ``scope`` characters.

    The parts are joined by intervals: a sliding range over each document's
    spans tells which kinds stand near, without forming pairs.
    """
    near = Window.partitionBy("row").orderBy("start").rangeBetween(-scope, scope)
    earlier = Window.partitionBy("row").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, 0)
    # From the end, so that each row adds to the minimum instead of finding it anew.
    later = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    strong = F.col("kind").isin(*STRONG)
    covered = F.coalesce(F.max(F.when(strong, F.col("end"))).over(earlier) > F.col("start"), F.lit(False)) | F.coalesce(
        F.min(F.when(strong, F.col("start"))).over(later) < F.col("end"), F.lit(False)
    )
    marked = spans.withColumn("usable", strong | ~covered)
    has_identifier = F.max(F.col("kind").isin(*IDENTIFIERS) & F.col("usable")).over(near)
    has_secret = F.max(F.col("kind").isin(*SECRETS) & F.col("usable")).over(near)
    marked = marked.withColumns({"has_identifier": has_identifier, "has_secret": has_secret})
    complete = (
        F.when(F.col("kind") == "random", F.col("has_identifier"))
        .when(F.col("kind") == "identifier", F.col("has_secret"))
        .otherwise(F.col("has_identifier") & F.col("has_secret"))
    )
    return marked.filter(strong | (F.col("usable") & complete)).select("row", "kind", "rank", "start", "end")


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row per document: doc_id and spans, an array of (start, rank, kind, end) ordered by start, then kind.

    Positions count code points and ``end`` is exclusive.  Spans of different kinds may
    overlap, but a weak part inside a strong span is not reported again.  Null
    and empty texts have no spans.  Every row is scanned by itself, so null and
    repeated doc_ids do not matter; other columns are ignored.
    """
    text = F.col("scanned")
    scanned = docs.select("doc_id", text_or_empty().alias("scanned")).select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.concat(*[matches(text, kind) for kind in KINDS]).alias("found")
    )
    rows = stored(scanned, "secret-matches")
    spans = linked(located(rows), scope).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "kind", "end"))).alias("spans"))
    nothing = F.array().cast(spans.schema["spans"].dataType)
    return rows.select("row", "doc_id").join(spans, "row", "left").select("doc_id", F.coalesce("spans", nothing).alias("spans"))
