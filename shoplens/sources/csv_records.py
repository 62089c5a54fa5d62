"""Records of CSV files whose quoted fields may hold line breaks, read by many tasks.

Whether a line break ends a record depends on all quotes before it.  Each line is
therefore reduced to what it does to a reader that meets it inside or outside quotes.
These effects are chained within each part of a file, then over the few rows that
describe the parts, so no task reads a whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PART = ("file", "part")


def effect_of(line: Column) -> Column:
    """Whether a reader is inside quotes after ``line``: (outside, inside), named by where it was before.

    Outside, only a quote at the start of a field opens one; inside, every quote closes.  Doubled
    quotes change nothing in either case.
    """
    quotes = F.regexp_extract_all(F.concat(F.lit(","), F.replace(line, F.lit('""'), F.lit(""))), F.lit(',?"'), F.lit(0))

    def step(state: Column, quote: Column) -> Column:
        opens = quote == ',"'
        return F.struct((~state["outside"] & opens).alias("outside"), (~state["inside"] & opens).alias("inside"))

    return F.aggregate(quotes, F.struct(F.lit(False).alias("outside"), F.lit(True).alias("inside")), step)


def chained(rows: DataFrame, by: list[str], order: str) -> DataFrame:
    """``rows`` with ``before``, the joint effect of all earlier rows of the same group on a reader.

    An effect either keeps the reader's place, swaps it, or sets it.  So the last row that
    sets it and the number of swaps since then tell the joint effect.
    """
    ordered = Window.partitionBy(*by).orderBy(order)
    up_to, earlier = ordered.rowsBetween(Window.unboundedPreceding, 0), ordered.rowsBetween(Window.unboundedPreceding, -1)
    outside, inside = F.col("effect.outside"), F.col("effect.inside")
    rows = rows.withColumn("swaps", F.sum((outside & ~inside).cast("long")).over(up_to))
    rows = rows.withColumn("set", F.when(outside == inside, F.struct(outside.alias("to"), "swaps")))
    rows = rows.withColumns({"set": F.last("set", ignorenulls=True).over(earlier), "swaps": F.lag("swaps", 1, 0).over(ordered)})
    odd = (F.col("swaps") - F.coalesce("set.swaps", F.lit(0))) % 2 == 1
    place = lambda start: F.coalesce("set.to", F.lit(start)) != odd
    return rows.withColumn("before", F.struct(place(False).alias("outside"), place(True).alias("inside"))).drop("set", "swaps")


def after(before: Column, effect: Column) -> Column:
    """Place of a reader after ``effect``, given its place before."""
    return F.when(before, effect["inside"]).otherwise(effect["outside"])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of the CSV files at ``path``: file, record (1 is the header) and value, the record's text.

    Line breaks inside quotes stay in ``value``.  Blank lines between records are left out but counted.  A quote that
    is never closed makes the rest of its file one record.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("line"), "value"
    )
    lines = chained(lines.withColumn("effect", effect_of(F.col("value"))), [*PART], "line")
    joint = F.struct(*[after(F.col(f"before.{place}"), F.col("effect")).alias(place) for place in ("outside", "inside")])
    starts = [F.sum((~F.col(f"before.{place}")).cast("long")).alias(place) for place in ("outside", "inside")]
    parts = lines.groupBy(*PART).agg(F.max_by(joint, "line").alias("effect"), F.struct(*starts).alias("starts"))
    parts = chained(parts, ["file"], "part").withColumn("open", F.col("before.outside"))
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    own = F.when(F.col("open"), F.col("starts.inside")).otherwise(F.col("starts.outside"))
    parts = parts.select(*PART, "open", F.coalesce(F.sum(own).over(earlier), F.lit(0)).alias("earlier"))

    placed = lines.join(parts, [*PART]).withColumn("inside", after(F.col("open"), F.col("before")))
    up_to = Window.partitionBy(*PART).orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("record", F.col("earlier") + F.sum((~F.col("inside")).cast("long")).over(up_to))
    whole = ~F.col("inside") & ~after(F.col("inside"), F.col("effect"))
    pieces = F.array_sort(F.collect_list(F.struct("part", "line", "value")))
    broken = placed.filter(~whole).groupBy("file", "record").agg(F.array_join(F.transform(pieces, lambda p: p["value"]), "\n").alias("value"))
    records = placed.filter(whole).select("file", "record", "value").unionByName(broken)
    return records.withColumn("value", F.regexp_replace("value", r"\r\z", "")).filter("value != ''")
