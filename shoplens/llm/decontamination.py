"""Benchmark passages in training documents, found by spaced seeds.

A seed is a window of words of which only some positions count.  Documents and
benchmark items are cut into such windows and joined on their hashes, so a
changed word at an ignored position does not hide a match.  Around each
hit the item is laid over the document, and the share of words that agree decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.repeated_parts import IDEOGRAPHS, UNSPACED
from shoplens.llm.tables import free_name, stored, text_or_empty

# Seeds by the number of words from which items use them.  1: the word counts; 0: any word may stand there.
SEEDS = {15: ("1101011", "1011101"), 5: ("1101", "1011"), 4: ("1111",), 3: ("111",), 2: ("11",), 1: ("1",)}
LEAST_OVERLAP = 0.8
# Rows of benchmark seeds broadcast at a time.
BROADCAST_ROWS = 500_000


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words in lower case; everything but letters and digits separates words.

    In scripts without spaces every character is a word.
    """
    text, unspaced = F.lower(text), f"([{IDEOGRAPHS}{UNSPACED}])"
    spaced = F.when(text.rlike(unspaced), F.regexp_replace(text, unspaced, " $1 ")).otherwise(text)
    return F.transform(F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), ""), lambda word: F.xxhash64(word))


def seed_hashes(words: Column, seeds: list[str]) -> Column:
    """Hashes of the windows from every word on under the first seed, then under the second, and so on.

    Windows that run over the end hash fewer words and so match no whole window.
    """

    def under(seed: str) -> Column:
        counted = [i for i, use in enumerate(seed) if use == "1"]
        return F.transform(words, lambda _, at: F.xxhash64(F.lit(int(seed, 2)), *[F.get(words, at + i) for i in counted]))

    return F.concat(*map(under, seeds))


def item_seeds(items: DataFrame) -> tuple[DataFrame, list[str]]:
    """Seeds of all whole windows of benchmark items (item, length, seed, item_at), and which seeds they use."""
    length = F.size("item_words")
    least = reduce(lambda found, words: found.when(length >= words, words), SEEDS, F.when(F.lit(False), 0))
    used = sorted(r.least for r in items.select(least.alias("least")).distinct().collect())

    def of(words: int) -> DataFrame:
        hashed = items.filter(least == words).select("item", length.alias("length"), F.posexplode(seed_hashes(F.col("item_words"), SEEDS[words])).alias("n", "seed"))
        return hashed.select("item", "length", "seed", (F.col("n") % F.col("length")).alias("item_at")).filter(F.col("item_at") <= F.col("length") - len(SEEDS[words][0]))

    return reduce(DataFrame.unionByName, map(of, used or [1])), [seed for words in used or [1] for seed in SEEDS[words]]


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", least_overlap: float = LEAST_OVERLAP) -> DataFrame:
    """Benchmark items contained in documents: ``key``, item_id and overlap (0 to 1).

    ``overlap`` is the largest share of the item's words that stand at the same
    places in a stretch of the document; pairs below ``least_overlap`` are left out.  Rows with the same
    ``key`` are reported together.  Null and empty texts match nothing.
    Items of any length count: under five words every word must agree, so leave items out of
    ``benchmark`` that are too short to tell a leak from chance.  Repeated items are reported once per item_id.
    """
    items = benchmark.select("item_id", word_hashes(text_or_empty()).alias("item_words")).filter(F.size("item_words") > 0)
    items = stored(items.withColumn("item", F.monotonically_increasing_id()), "benchmark-items")
    seeds, used = item_seeds(items)
    seeds = stored(seeds, "benchmark-seeds")

    # The outer form keeps the optimiser from computing all seeds once more to drop texts without any.
    words = docs.select(F.col(key).alias("key"), word_hashes(text_or_empty()).alias("words"))
    windows = words.withColumn("seeds", seed_hashes(F.col("words"), used)).select("key", "words", F.posexplode_outer("seeds").alias("n", "seed"))
    # A large benchmark is matched in parts of bounded size; its rows hold numbers only, however long the items are.
    parts = max(1, -(-seeds.count() // BROADCAST_ROWS))
    hits = None
    for part in range(parts):
        own = seeds if parts == 1 else seeds.filter(F.pmod(F.xxhash64("item", "seed"), F.lit(parts)) == part)
        found = windows.join(F.broadcast(own), "seed")
        hits = found if hits is None else hits.unionByName(found)

    # One row per item and place, with only the stretch of the document that the item would cover.
    start = F.col("n") % F.size("words") - F.col("item_at")
    stretch = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length"))
    places = hits.select("key", "item", stretch.alias("stretch"), F.least(start, F.lit(0)).alias("shift")).distinct().join(items, "item")
    agreeing = F.size(F.filter("item_words", lambda word, i: F.get("stretch", i + F.col("shift")) == word))
    return (
        places.groupBy(F.col("key").alias(key), "item_id")
        .agg(F.max(agreeing / F.size("item_words")).alias("overlap"))
        .filter(F.col("overlap") >= least_overlap)
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least_overlap: float = LEAST_OVERLAP) -> DataFrame:
    """``docs`` without the rows that contain a benchmark item; the others stay as they are."""
    row = free_name(docs, "row_number")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    return rows.join(find_leaks(rows, benchmark, row, least_overlap), row, "left_anti").select(*docs.columns)
