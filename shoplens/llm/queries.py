"""The corpus operators applied to the stored tables.

Each function takes ``(spark, data_dir)``, runs one operator with its usual
parameters over the whole table and returns compact columns: ids, positions
and digests instead of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.decontamination import find_leaks
from shoplens.llm.exact_dedup import exact_duplicates
from shoplens.llm.language_id import identify_language, train_language_models
from shoplens.llm.line_runs import drop_repeated_lines
from shoplens.llm.packing import pack_documents
from shoplens.llm.quality import ACCEPTED, quality_score, train_quality_model
from shoplens.llm.secret_scan import STRONG, find_secrets
from shoplens.llm.sentence_spans import drop_repeated_passages
from shoplens.llm.sharding import shuffle_into_shards
from shoplens.llm.simhash import near_duplicates
from shoplens.llm.tables import read_corpus_table, text_or_empty
from shoplens.sources.tables import table_file


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents packed into sequences of at most 2,048 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(read_corpus_table(spark, data_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    grouped = near_duplicates(read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), keep_columns=["doc_id"])
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and position of every document after a uniform shuffle into eight shards of equal row counts."""
    sharded = shuffle_into_shards(read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    text = text_or_empty().cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document every document repeats exactly, up to white space, and which one stays."""
    return exact_duplicates(spark, table_file(data_dir, "documents"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with later copies of shared passages removed."""
    return drop_repeated_passages(read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"))


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with later copies of repeated line runs removed."""
    return drop_repeated_lines(read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it."""
    return find_leaks(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the plain finds, and all spans as kind:start:end."""
    found = find_secrets(read_corpus_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*STRONG))
    return found.select("doc_id", *map(count_of, STRONG), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def held_out(parts: int, part: int) -> Column:
    """Whether a document's id falls into the fold kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read_corpus_table(spark, data_dir, "documents")
    aside = held_out(3, 1)
    models = train_language_models(docs.filter(~aside))
    return docs.select("doc_id", aside.alias("held_out"), identify_language(docs, models).alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.accepted"
    )


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their quality labels, without the fifth kept for testing.

    Texts are hashed before the join, so that counting distinct ones does not move the texts.
    """
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(labels.select("doc_id", "quality").filter(~held_out(5, 0)), "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_quality_model(labelled_documents(docs, read_corpus_table(spark, data_dir, "labels")))
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
