"""Repeated runs of lines, found by prefix doubling as for a suffix array.

The corpus is a sequence of line ids, and every line starts a suffix that ends with its document.
Suffixes that share their first 1, 2, 4, 8, ... lines form the intervals of the
suffix array with at least that longest common prefix.  Each round
names the intervals of twice the length by pairing the names of two neighbouring
halves.  Only suffixes that still share their interval go on, so unique text drops
out after the first round, and the rounds end with the longest repeated run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.repeated_parts import is_long_passage, without_parts
from shoplens.llm.tables import free_name, stored

MIN_LINES = 2


def lines_of(text: Column) -> Column:
    return F.split(text, "\n", -1)


def filled_lines(text: Column) -> Column:
    """Positions of the lines that are not blank."""
    positions = F.transform(lines_of(text), lambda line, i: F.when(F.trim(line) != "", i))
    return F.filter(positions, lambda i: i.isNotNull())


def repeated_runs(rows: DataFrame, row: str) -> DataFrame:
    """Later copies of repeated line runs: ``row``, start, lines and is_long.

    ``start`` counts the document's lines that are not blank.  ``lines`` is the
    longest power of two that an earlier suffix shares, earlier meaning by ``row``, then by position.
    The runs of neighbouring suffixes overlap, and together they cover each maximal
    repeated run exactly: the end of a run is covered by a suffix that starts later in it.
    ``is_long`` tells whether the first line alone is a long passage.
    """
    lines = F.filter(lines_of(F.col("text")), lambda line: F.trim(line) != "")

    def lines_as(*parts: Callable[[Column], Column]) -> DataFrame:
        found = F.transform(lines, lambda line: F.struct(F.xxhash64(line).alias("name"), *[part(line) for part in parts]))
        return rows.select(F.col(row).alias("row"), found.alias("lines")).select("row", F.posexplode("lines").alias("start", "line")).select("row", "start", "line.*")

    # Finding what repeats needs no lengths, and measuring lines costs more than hashing them.
    names, suffixes = lines_as(), lines_as(lambda line: is_long_passage(line).alias("is_long"))
    length, runs = 1, None
    while True:
        intervals = names.groupBy("name").agg(F.min(F.struct("row", "start")).alias("first"), F.count("*").alias("n")).filter("n > 1")
        # Stored by themselves, so that the join can split an interval that very many suffixes share.
        intervals = stored(intervals.drop("n"), "intervals")
        shared = stored(suffixes.join(intervals, "name").select("row", "start", "name", "is_long", (F.struct("row", "start") != F.col("first")).alias("later")), "suffixes")
        found = shared.filter("later").select("row", "start", F.lit(length).alias("lines"), "is_long")
        runs = found if runs is None else runs.unionByName(found)
        if shared.isEmpty():
            return runs.groupBy(F.col("row").alias(row), "start").agg(F.max("lines").alias("lines"), F.max("is_long").alias("is_long"))
        second_half = F.max("name").over(Window.partitionBy("row").orderBy("start").rangeBetween(length, length))
        names = suffixes = shared.withColumn("half", second_half).dropna(subset="half").select("row", "start", F.xxhash64("name", "half").alias("name"), "is_long")
        length *= 2


def drop_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """``docs`` without the later copies of repeated runs of lines, plus removed_lines and longest_run.

    A run counts from ``min_lines`` lines, a power of two; a single line counts if it is a long
    passage, so short common lines stay.  The first copy, in the order in which the
    table is read, stays whole.  Lines are equal if every character is; blank lines neither
    count nor go.  A document whose lines are all repeated keeps an empty text or its blank
    lines.  Null and empty texts stay as they are; ids and other columns play no part.  ``longest_run`` is the largest
    power of two of lines repeated in one go.  Columns with the added names are replaced.
    """
    docs = docs.drop("removed_lines", "longest_run")
    row = free_name(docs, "row_number")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    runs = repeated_runs(rows, row).filter((F.col("lines") >= min_lines) | F.col("is_long"))
    # Every suffix inside a run has a run of its own, so their first lines cover it.
    last = F.col("start") + F.when(F.col("lines") >= min_lines, min_lines - 1).otherwise(0)
    covered = runs.select(row, "lines", F.explode(F.sequence("start", last)).alias("n"))
    marks = covered.groupBy(row).agg(F.collect_set("n").alias("n"), F.max("lines").alias("longest_run"))
    marks = marks.withColumn("removed_lines", F.size("n"))
    return without_parts(rows, marks, row, lines_of(F.col("text")), "\n", ["removed_lines", "longest_run"], filled_lines(F.col("text")))
