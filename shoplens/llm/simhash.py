"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits; documents whose fingerprints differ in at most
``max_bits`` bits are linked, and linked documents form components.

The search grows one vantage-point tree per band, the bands being
``max_bits + 1`` equal parts of the fingerprint.  A tree's vantage points are bit
patterns of its band, and a fingerprint follows the branches given by its
Hamming distances to them.  By the triangle inequality a link of d bits inside
the band can only cross to branches whose distances differ by at most d.  Two
linked fingerprints have at least one band without any differing bit; in that
band's tree every bound is 0, all other branches are pruned and both end in the
same leaf.  So each fingerprint visits one leaf per tree and no link is lost.
In a leaf the distance to one more vantage point, over all 64 bits, prunes again.
Leaves are shards of bounded size: a larger leaf is cut into parts, and each pair of
parts is compared as a shard of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.tables import free_name, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Fingerprints of a leaf compared in one go; larger leaves are cut into parts of this size.
LEAF_ROWS = 2000


def fingerprint_of(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text's word shingles, as a signed integer; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - span].tolist(), ends[span:].tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), 1 << 16):
        part = slice(at, at + (1 << 16))
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[part], ends[part])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text.cast("binary"))


def leaves(max_bits: int) -> Column:
    """Array of the fingerprint's leaf in each band's tree: a hash of its distances to the vantage points."""
    width, found = 64 // (max_bits + 1), []
    for band in range(max_bits + 1):
        size = width if band < max_bits else 64 - width * max_bits
        bits = F.shiftrightunsigned("fp", band * width).bitwiseAND(F.lit((1 << size) - 1 if size < 64 else -1).cast("long"))
        # Distances to the patterns 0, 1, 11, 111, ... tell all bit patterns apart.
        points = [F.lit((1 << n) - 1 if n < 64 else -1).cast("long") for n in range(size + 1)]
        found.append(F.xxhash64(F.lit(band), *[F.bit_count(bits.bitwiseXOR(p)) for p in points]))
    return F.array(*found)


def joined_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of each a and b; a group's root is its lowest index."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root != (above := root[root])).any():
            root = above
    return root


def links_within(shard: np.ndarray, ring: np.ndarray, fp: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is linked in each shard, one per fingerprint at most.

    Rows are sorted by shard, then ring.  Each row is compared with the next,
    the next but one and so on, until the shard ends or the rings lie too far apart.
    """
    root, live, step = np.arange(len(fp)), np.arange(len(fp)), 1
    bits = fp.view(np.uint64)
    while len(live := live[live + step < len(fp)]):
        other = live + step
        near = (shard[live] == shard[other]) & (ring[other] - ring[live] <= max_bits)
        live, other = live[near], other[near]
        linked = np.bitwise_count(bits[live] ^ bits[other]) <= max_bits
        root = joined_roots(root, live[linked], other[linked])
        step += 1
    rest = np.flatnonzero(root != np.arange(len(fp)))
    return fp[rest], fp[root[rest]]


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column fp) within ``max_bits`` bits.

    They join the same fingerprints as all pairs would, but number at most
    one per fingerprint and shard.
    """
    rows = stored(fingerprints.select("fp", F.explode(leaves(max_bits)).alias("leaf")), "leaves")
    # Stored by itself, so that the join can split a leaf with very many fingerprints.
    parts = stored(rows.groupBy("leaf").agg(F.count("*").alias("n")).filter("n > 1"), "leaf-sizes")
    own = F.pmod(F.xxhash64("fp"), F.col("parts"))
    shards = (
        rows.join(parts.select("leaf", F.ceil(F.col("n") / leaf_rows).alias("parts")), "leaf")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("fp", F.xxhash64("leaf", F.least("own", "other"), F.greatest("own", "other")).alias("shard"), F.bit_count("fp").alias("ring"))
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            shard = batch["shard"].to_numpy()
            whole = int(np.argmax(shard == shard[-1])) if len(batch) else 0
            rest = batch.iloc[whole:]
            yield linked(batch.iloc[:whole])
        if rest is not None:
            yield linked(rest)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = links_within(rows["shard"].to_numpy(), rows["ring"].to_numpy(), rows["fp"].to_numpy("int64"), max_bits)
        return pd.DataFrame({"a": a, "b": b})

    return shards.repartition("shard").sortWithinPartitions("shard", "ring").mapInPandas(search, "a long, b long")


def near_duplicates(
    docs: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS, keep_columns: list[str] | None = None
) -> DataFrame:
    """All rows of ``docs`` plus fingerprint (long), component_id and is_first.

    ``keep_columns`` names the columns to carry along, all by default.

    ``component_id`` is the smallest doc_id among the documents reachable
    over links, the row's own included; ``is_first`` marks one row per component,
    the one with that doc_id.  Rows without words (null text too) have fingerprint 0 and are
    linked like any other.  Null doc_ids come after all others: a component of
    such rows only has a null id, and still one first row.  Repeated rows share
    a component, of which one row is first.  An empty table gives no rows.
    Columns of ``docs`` with the added names are replaced.
    """
    docs = docs.drop("fingerprint", "component_id", "is_first")
    row, lead, fp = free_name(docs, "row_number"), free_name(docs, "lead"), "fingerprint"
    kept = keep_columns or docs.columns
    numbered = docs.withColumns({fp: fingerprint(F.col("text"), shingle_words), row: F.monotonically_increasing_id()})
    rows = stored(numbered.select(*{*kept, "doc_id"}, fp, row), "fingerprints")
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col(row).alias("row"))
    nodes = stored(rows.groupBy(F.col(fp).alias("fp")).agg(F.min(first).alias("first")), "distinct-fingerprints")
    groups = connected_components(linked_fingerprints(nodes, max_bits))
    labelled = nodes.join(groups, nodes["fp"] == groups["node"], "left").select("fp", "first", F.coalesce("component", "fp").alias("component"))
    labelled = stored(labelled, "components")
    firsts = labelled.groupBy("component").agg(F.min("first").alias("first"))
    leads = labelled.select(F.col("fp").alias(fp), "component").join(firsts, "component").select(fp, F.col("first").alias(lead))
    return rows.join(leads, fp).select(
        *kept, fp, F.col(f"{lead}.id").alias("component_id"), (F.col(f"{lead}.row") == F.col(row)).alias("is_first")
    )


def keep_first(docs: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row of each near-duplicate component, the one with the smallest doc_id."""
    return near_duplicates(docs, max_bits, shingle_words).filter("is_first").select(*docs.columns)
