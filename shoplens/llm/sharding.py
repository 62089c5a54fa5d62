"""Uniform shuffling of documents into shards of exact sizes.

Rows lie in source partitions.  How many rows each partition sends to each
destination follows the multivariate hypergeometric law, which is how the counts of a
uniform random permutation are distributed; rows are permuted inside their
partition, exchanged by those counts, and permuted again where they arrive.  The
result is a uniform shuffle, and every shard has exactly its size.

Shards are made of blocks of bounded size, and counts are drawn for blocks, so no
task holds a whole shard.  The matrix of counts is never built: its rows are the leaves of a
binary tree over the partitions, in which each node splits its counts between
its halves.  A task walks down to the partitions it reads, with a generator
seeded by the node, so every task draws the same numbers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import free_name, stored

SHARDS = 8
SEED = 20240
BLOCK_ROWS = 50_000
# NumPy draws hypergeometric numbers for populations below this size.
NUMPY_LIMIT = 10**9


def draw_hypergeometric(good: int, bad: int, taken: int, rng: np.random.Generator) -> int:
    """How many of ``taken`` items, drawn without replacement from good and bad ones, are good."""
    if good + bad < NUMPY_LIMIT:
        return int(rng.hypergeometric(good, bad, taken))
    total = good + bad
    mean = taken * good / total
    spread = 40 + 12 * int((mean * (bad / total) * ((total - taken) / (total - 1))) ** 0.5)
    low, high = max(0, taken - bad, int(mean) - spread), min(taken, good, int(mean) + spread)
    if low >= high:
        return low
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(taken - k) - np.log(k + 1) - np.log(bad - taken + k + 1)
    odds = np.concatenate(([0.0], np.cumsum(steps)))
    share = np.cumsum(np.exp(odds - odds.max()))
    return low + int(np.searchsorted(share, rng.random() * share[-1], side="right"))


def split_counts(counts: np.ndarray, taken: int, rng: np.random.Generator) -> np.ndarray:
    """Counts per block of ``taken`` rows drawn from rows with the given counts per block."""
    if counts.sum() < NUMPY_LIMIT:
        return rng.multivariate_hypergeometric(counts, taken, method="marginals")
    half = len(counts) // 2
    left, right = counts[:half], counts[half:]
    to_left = draw_hypergeometric(int(left.sum()), int(right.sum()), taken, rng)
    return np.concatenate((split_counts(left, to_left, rng), split_counts(right, taken - to_left, rng)))


def partition_counts(partition: int, ends: np.ndarray, blocks: np.ndarray, seed: int) -> np.ndarray:
    """The matrix row of one partition: rows it sends to each block.

    ``ends`` has a leading 0 and then the running row count of the partitions.
    """
    low, high = 0, len(ends) - 1
    while high - low > 1:
        middle = (low + high) // 2
        left = split_counts(blocks, int(ends[middle] - ends[low]), np.random.default_rng((seed, low, high)))
        if partition < middle:
            high, blocks = middle, left
        else:
            low, blocks = middle, blocks - left
    return blocks


def block_plan(rows: int, shards: int, block_rows: int = BLOCK_ROWS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size, shard and first slot of every block; shard sizes differ by one at most."""
    sizes = [rows // shards + (s < rows % shards) for s in range(shards)]
    per_shard = [-(-size // block_rows) for size in sizes]
    size = [size // n + (b < size % n) for size, n in zip(sizes, per_shard) for b in range(n)]
    first = [b * (size // n) + min(b, size % n) for size, n in zip(sizes, per_shard) for b in range(n)]
    return np.array(size, np.int64), np.repeat(np.arange(shards), per_shard), np.array(first, np.int64)


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All rows and columns of ``docs`` plus shard (from 0) and slot (position in the shard, gapless from 0).

    Every row counts once whatever it holds: null ids or texts, empty texts and
    repeated rows are placed like any other.  With fewer rows than shards the
    last shards are empty; an empty table gives no rows.  Existing columns
    named shard or slot are replaced.  The same stored table and seed give the same shards.
    """
    docs = docs.drop("shard", "slot")
    at, to = free_name(docs, "source_row"), free_name(docs, "block")
    # Partition and position are written down, so a repeated task finds the same ones.
    rows = stored(docs.withColumn(at, F.monotonically_increasing_id()), "numbered")
    counts = rows.groupBy(F.shiftright(at, 33).alias("p")).count().orderBy("p").collect()
    partitions, ends = np.array([r["p"] for r in counts], np.int64), np.cumsum([0, *[r["count"] for r in counts]])
    sizes, shard_of, first_slot = block_plan(int(ends[-1]), shards, block_rows)

    @F.pandas_udf("shard int, first_slot long")
    def destination(source: pd.Series) -> pd.DataFrame:
        source = source.to_numpy()
        block = np.empty(len(source), np.int64)
        for p in np.unique(source >> 33):
            here = source >> 33 == p
            k = int(np.searchsorted(partitions, p))
            bounds = np.cumsum(partition_counts(k, ends, sizes, seed))
            order = np.random.default_rng((seed, k)).permutation(int(ends[k + 1] - ends[k]))
            block[here] = np.searchsorted(bounds, order[source[here] & ((1 << 33) - 1)], side="right")
        return pd.DataFrame({"shard": shard_of[block].astype("int32"), "first_slot": first_slot[block]})

    arrival = Window.partitionBy(f"{to}.shard", f"{to}.first_slot").orderBy(F.xxhash64(at, F.lit(seed)), at)
    position = F.row_number().over(arrival) - 1
    return rows.withColumn(to, destination(at)).select(
        *docs.columns, F.col(f"{to}.shard").alias("shard"), (F.col(f"{to}.first_slot") + position).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder; a shard's rows are ordered by slot within its files."""
    sharded.repartition("shard", F.floor(F.col("slot") / BLOCK_ROWS)).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
