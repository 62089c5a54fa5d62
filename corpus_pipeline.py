"""From raw documents to packed training sequences.

Stages run in order, each on all that the one before has kept: drop
low-quality documents, delete repeated lines, keep one of each group of near
duplicates, drop documents that contain benchmark items, and pack the rest into sequences.  Every
stage's result is written to the shared checkpoint folder and read again, so a
lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.decontamination import drop_leaks
from shoplens.llm.line_runs import drop_repeated_lines
from shoplens.llm.packing import pack_documents
from shoplens.llm.quality import keep_good, train_quality_model
from shoplens.llm.queries import labelled_documents
from shoplens.llm.simhash import keep_first
from shoplens.llm.tables import read_corpus_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, train_quality_model(labelled_documents(docs, read_corpus_table(spark, sf_dir, "labels"))))


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without later copies of repeated line runs; n_chars follows the text."""
    cleaned = drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences with their token ids."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
