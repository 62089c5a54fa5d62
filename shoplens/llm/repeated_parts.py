"""Measuring parts of texts (sentences or lines) and removing marked ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import free_name

# Words from which a repeated passage counts, however few lines or sentences it has.
LONG_PASSAGE = 50
# Scripts without spaces between words: Chinese characters and kana, and the alphabets from Thai to Khmer.
IDEOGRAPHS = r"\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF"
WIDE_MARKS = r"\u3000-\u303F\uFF00-\uFF0F\uFF1A-\uFF20"
# Without spaces, two ideographs or five letters count as a word, about their usual length.
WORD = rf"[^\s{IDEOGRAPHS}{UNSPACED}{WIDE_MARKS}]++|[{IDEOGRAPHS}]{{1,2}}+|[{UNSPACED}]{{1,5}}+"


LONG = rf"\A(?>(?:[\s{WIDE_MARKS}]*+(?:{WORD})){{{LONG_PASSAGE}}})"


def is_long_passage(text: Column) -> Column:
    """Whether ``text`` has at least ``LONG_PASSAGE`` words.

    Words are only looked for where white space and characters of several bytes, which could
    part words without it, are many enough.
    """
    gaps = F.octet_length(text) - F.length(F.translate(text, " \t\n\x0b\f\r", ""))
    return F.when(gaps >= LONG_PASSAGE - 1, text.rlike(LONG)).otherwise(False)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it inside array functions."""
    return F.transform(F.array(value), use)[0]


def without_parts(
    rows: DataFrame, marks: DataFrame, row: str, parts: Column, separator: str, counts: list[str], counted: Column | None = None
) -> DataFrame:
    """``rows`` without column ``row``, with the marked parts of each text cut out.

    ``marks`` has one row per changed text: ``row``, ``n`` (array of positions in ``parts``, or in
    ``counted`` if only some parts are counted) and the columns in ``counts``, which are added and are 0 for the other texts.  Texts without marks,
    null ones included, stay as they are.
    """
    mark = free_name(rows, "mark")
    marks = marks.select(F.struct(F.col(row).alias("row"), "n", *counts).alias(mark))
    marked = F.col(f"{mark}.n")
    if counted is not None:
        marked = bound(counted, lambda positions: F.transform(F.col(f"{mark}.n"), lambda n: positions[n]))
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), marked)
    unmarked = F.col(mark).isNull()
    rest = bound(parts, lambda own: F.array_join(F.transform(kept, lambda i: own[i]), separator))
    text = F.when(unmarked, F.col("text")).otherwise(rest)
    return rows.join(marks, F.col(row) == F.col(f"{mark}.row"), "left").select(
        *[text.alias(c) if c.lower() == "text" else F.col(c) for c in rows.columns if c != row],
        *[F.when(unmarked, 0).otherwise(F.col(f"{mark}.{name}")).cast("int").alias(name) for name in counts],
    )
