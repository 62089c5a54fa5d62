"""Reading the corpus tables and storing intermediate tables."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import checkpoint_dir
from shoplens.sources.tables import table_file


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``benchmark`` with the columns they are stored with."""
    return spark.read.parquet(table_file(data_dir, name))


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new folder name in the shared checkpoint folder, used by nothing else."""
    return f"{checkpoint_dir(spark).rstrip('/')}/shoplens-llm/{label}-{uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return the written copy.

    Lineage ends here: an executor lost later costs a re-read, not a
    recomputation, and values such as generated row numbers stay as they are.
    The folders are left to whatever policy clears the checkpoint folder.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str | Column = "text") -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
