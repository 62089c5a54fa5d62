"""Exact de-duplication as a stream with state that never expires.

Documents are read as a stream of appended files.  For each SHA-256 digest of
the normalised text the stream keeps, in a disk-backed state store, the smallest
doc_id seen, where that document's content lies (file and row) and how many documents had the
digest.  Later files are checked against everything seen before.  A hit on a digest is
confirmed by comparing the full text with the retained document's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import scratch_path, stored, text_or_empty

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# State on local disk with checkpoints in shared storage; without preallocation, which takes megabytes for each partition.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Files added with an old modification time count too.
EVERY_AGE = "36500d"


def normalised(text: str | Column = "text") -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(text_or_empty(text), WHITE_SPACE, " ")


def digest_of(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def content_order() -> Column:
    """Orders documents by doc_id, nulls last, and tells where each one's content lies."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").alias("id"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def start_digest_state(spark: SparkSession, source: str, target: str, checkpoint: str, digest=digest_of, files_per_batch: int | None = None):
    """Start the stream over the Parquet files at ``source`` and return its query; it ends when all files are read.

    Each batch writes the changed digests to a folder of its own under
    ``target``.  Running it again with the same folders reads new files only,
    against the state kept so far.  Both folders must be shared storage.
    """
    reader = spark.readStream.schema(spark.read.parquet(source).schema).option("recursiveFileLookup", True).option("maxFileAge", EVERY_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    seen = (
        reader.parquet(source)
        .select(digest(normalised()).alias("digest"), content_order().alias("content"))
        .groupBy("digest")
        .agg(F.min("content").alias("first"), F.count("*").alias("documents"))
    )

    def write_changes(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{target}/batch={batch}")

    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        return (
            seen.writeStream.outputMode("update")
            .foreachBatch(write_changes)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def current_digests(spark: SparkSession, target: str) -> DataFrame:
    """One row per digest: first (smallest doc_id and its content's place) and documents.

    Minimum and count only ever move one way, so the latest values are also
    the extreme ones, whatever batches were replayed.
    """
    changes = spark.read.parquet(target)
    return changes.groupBy("digest").agg(F.min("first").alias("first"), F.max("documents").alias("documents"))


def exact_duplicates(spark: SparkSession, source: str, digest=digest_of) -> DataFrame:
    """One row per document of the Parquet table at ``source``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after white space is normalised; null
    counts as empty.  Of equal texts the row with the smallest doc_id is
    kept; among rows that repeat that doc_id, the first by file and row.  Null
    doc_ids come after all others.  Documents whose digests agree but whose texts differ
    are grouped by their texts instead.  An empty table gives no rows.
    """
    state = scratch_path(spark, "digest-state")
    start_digest_state(spark, source, f"{state}/changes", f"{state}/checkpoint", digest).awaitTermination()
    docs = spark.read.parquet(source)
    rows = docs.select(content_order().alias("content"), normalised().alias("text")).withColumn("digest", digest(F.col("text")))
    if docs.isEmpty():
        digests = rows.select("digest", F.col("content").alias("first"), F.lit(0).cast("long").alias("documents"))
    else:
        digests = current_digests(spark, f"{state}/changes")
    # Stored by itself, so that the join can split a digest that very many documents have.
    repeated = stored(digests.filter("documents > 1"), "repeated-digests")

    # A merge join at every size: it is the kind that splits hot digests.
    hits = stored(rows.join(repeated.hint("merge"), "digest"), "digest-hits")
    retained = hits.filter(F.col("content") == F.col("first")).select("digest", F.col("text").alias("retained"))
    # Null unless a text differs from the retained one of its digest.
    checked = hits.join(retained, "digest").select(
        "digest", "content", F.when(F.col("text") != F.col("retained"), F.col("text")).alias("differing")
    )
    checked = stored(checked, "checked-hits")
    groups = checked.groupBy(F.col("digest").alias("d"), F.col("differing").alias("t")).agg(
        F.min("content").alias("first"), F.count("*").alias("size")
    )
    same = (F.col("digest") == F.col("d")) & F.col("differing").eqNullSafe(F.col("t"))
    copies = checked.join(groups, same).select("digest", "content", "first", "size")

    single = digests.filter("documents = 1").select("digest", F.col("first").alias("content"), "first", F.col("documents").alias("size"))
    return single.unionByName(copies).select(
        F.col("content.id").alias("doc_id"),
        F.col("first.id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("content") == F.col("first")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
