"""Result tables that stay readable while they are replaced.

A result table is a folder of versions.  Every write goes to a version of its own, which counts once it
is marked as complete; the table is the newest complete version.  A DataFrame read from
an earlier one goes on working, and a write that fails or is stopped changes nothing.

Versions that this process wrote and replaced are deleted when it ends, or when a long-lived process calls
:func:`clear_replaced_versions`.  The newest version, and versions of other processes, are never touched.

Parquet keeps arrays and types; CSV is offered for exports, with arrays written as JSON text.
Writers return the stored copy, so callers continue from it instead of recomputing its lineage.
"""

from __future__ import annotations

import atexit
import hashlib
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPLETE = "_COMPLETE"
NESTED = (T.ArrayType, T.MapType, T.StructType)
# Line breaks and backslashes in CSV fields are kept by these settings.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True}

# Versions written by this process, oldest first, by table folder: each with its file system.
_written: dict[str, list[tuple]] = {}


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path as it takes it."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder, sorted; none if there is no such folder."""
    files, location = file_system(spark, path)
    return sorted(found.getPath().getName() for found in files.listStatus(location)) if files.exists(location) else []


def version_key(version: str) -> str:
    return hashlib.sha1(version.encode()).hexdigest()[:12]


def current_folder(spark: SparkSession, path: str, version: str | None = None) -> str | None:
    """Folder of the newest complete version of a table; none if there is none, or if it was not built for ``version``."""
    for name in reversed(children(spark, path)):
        files, mark = file_system(spark, f"{path}/{name}/{COMPLETE}")
        if files.exists(mark):
            return f"{path}/{name}" if version is None or name.split("-")[1] == version_key(version) else None
    return None


def write_version(spark: SparkSession, path: str, write: Callable[[str], object], version: str = "", whole: bool = True) -> str:
    """Let ``write`` fill a new folder, make it the current version of ``path``, and return it.

    A version that is not ``whole`` refers to earlier ones, which are then not deleted as replaced.
    """
    last = [name.split("-")[0] for name in children(spark, path) if name[:1].isdigit()]
    folder = f"{path}/{int(last[-1]) + 1 if last else 1:09d}-{version_key(version)}-{uuid4().hex[:8]}"
    write(folder)
    files, mark = file_system(spark, f"{folder}/{COMPLETE}")
    files.create(mark).close()
    if whole:
        _written.setdefault(path, []).append(file_system(spark, folder))
    return folder


@atexit.register
def clear_replaced_versions() -> None:
    """Delete the versions that this process wrote and replaced; results read from them end here."""
    for versions in _written.values():
        while len(versions) > 1:
            files, folder = versions.pop(0)
            files.delete(folder, True)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] | None = None, version: str = "") -> DataFrame:
    """Store ``df`` as the current version of the table at ``path`` and return the stored copy."""
    spark = df.sparkSession
    out = df
    if fmt == "csv":
        out = df.select(*[F.to_json(f.name).alias(f.name) if isinstance(f.dataType, NESTED) else F.col(f.name) for f in df.schema.fields])
    options = CSV_OPTIONS if fmt == "csv" else {}
    writer = out.write.format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    folder = write_version(spark, path, writer.save, version)
    # A partitioned table without rows has no file to read the columns from, and partition columns come back last.
    return spark.read.format(fmt).options(**options).schema(out.schema).load(folder).select(*out.columns)


def stored_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """The current version of the Parquet table at ``path``."""
    folder = current_folder(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no complete table at {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(folder)


def build_once(
    spark: SparkSession, path: str, version: str, build: Callable[[], DataFrame], schema: T.StructType | str | None = None, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """The stored table at ``path``, built only if the current one is not of this ``version``."""
    if current_folder(spark, path, version) is None:
        return write_table(build(), path, partition_by=partition_by, version=version)
    return stored_table(spark, path, schema)


def source_version(spark: SparkSession, path: str) -> str:
    """Digest of the names, sizes and modification times of the files at ``path``; their content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    row = files.agg(F.count(F.lit(1)).alias("files"), digest.alias("digest")).first()
    return f"{row['files']} files, {row['digest']}"
