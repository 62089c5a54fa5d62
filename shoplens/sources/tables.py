"""Readers for the input tables and the result tables the jobs write.

Inputs are read with a declared schema, so no scan infers types and every
column the operators need is checked at the entry.  Parquet is the default;
headed CSV exports are accepted too, with an explicit list of missing-value
tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.schemas import TABLE_SCHEMAS
from shoplens.sources.csv_records import csv_records
from shoplens.sources.sinks import current_folder

# Field texts that CSV exports commonly use for a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None", "#N/A", "<NA>")


def table_file(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared schema."""
    schema = schema or TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_file(data_dir, name))


def read_csv_texts(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Rows of headed CSV files with every field as text, columns by position, in the order of the files."""
    texts = ", ".join(f"`{name}` string" for name in columns)
    rows = csv_records(spark, path).filter("record > 1").orderBy("file", "record")
    return rows.select(F.from_csv("value", texts, {"escape": '"'}).alias("row")).select("row.*")


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType, missing_tokens=MISSING_TOKENS) -> DataFrame:
    """Read a headed CSV export (events or order lines) into ``schema``.

    Every field is read as text first, so any of ``missing_tokens`` becomes
    NULL before the typed cast; Spark's own CSV option accepts only one such
    token.  Quoting follows the standard (a doubled quote inside quotes), and
    fields may hold line breaks.  Large files are read by several tasks; rows come in
    the order of the file.
    """
    raw = read_csv_texts(spark, path, [f.name for f in schema.fields])
    tokens = [F.lit(t) for t in missing_tokens]
    return raw.select(
        *[F.when(F.col(f.name).isin(*tokens), F.lit(None)).otherwise(F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_events")


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def read_chat_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_files")


def read_chat_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_saves")


def read_chat_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_questions")


def read_conversation_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per JSON file of a conversation history folder: file name, modification time, raw text.

    Each file is read whole, so the conversation jobs can parse it as one
    document and skip malformed files instead of failing.
    """
    files = spark.read.option("wholetext", True).option("pathGlobFilter", "*.json").text(folder)
    return files.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.col("value").alias("body"),
    )


# Quoted items of a Python-style list or set text such as "['a', 'b']" or "frozenset({'a', 'b'})".
REPR_ITEM = r"'((?:[^'\\]|\\.)*)'|\"((?:[^\"\\]|\\.)*)\""


# Escapes in Python-style texts and what they mean; escaped backslashes are held apart until the others are done.
ESCAPES = ((r"\\\\", "\0"), (r"\\n", "\n"), (r"\\t", "\t"), (r"\\r", "\r"), (r"\\(['\"])", "$1"), ("\0", r"\\"))


def unescaped(item: Column) -> Column:
    for written, meant in ESCAPES:
        item = F.regexp_replace(item, written, meant)
    return item


def repr_list(text: Column) -> Column:
    """Array of the quoted strings in a Python-style list or set text, in order; never evaluated."""
    single = F.regexp_extract_all(text, F.lit(REPR_ITEM), 1)
    double = F.regexp_extract_all(text, F.lit(REPR_ITEM), 2)
    return F.transform(F.zip_with(single, double, lambda a, b: F.when(a != F.lit(""), a).otherwise(b)), unescaped)


def read_result(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet", lists: str = "json") -> DataFrame:
    """Read back a stored result table: its current version, or a plain file or folder of that format.

    Parquet keeps its own types.  A CSV export written by
    :func:`shoplens.sources.sinks.write_table` holds arrays and structs as JSON
    text; given the table's ``schema`` they are parsed back into their types.
    With ``lists="repr"``, array-of-string columns hold Python-style list or
    set text instead (as pandas writes them) and are parsed by pattern.
    """
    path = current_folder(spark, path) or path
    if fmt != "csv":
        return spark.read.format(fmt).load(path)
    if schema is None:
        raise ValueError("reading a CSV result needs its schema")
    text_schema = T.StructType(
        [
            T.StructField(f.name, T.StringType() if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) else f.dataType)
            for f in schema.fields
        ]
    )
    raw = spark.read.schema(text_schema).option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    def parsed(f: T.StructField):
        if lists == "repr" and isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StringType):
            return repr_list(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            return F.from_json(F.col(f.name), f.dataType).alias(f.name)
        return F.col(f.name)

    return raw.select(*[parsed(f) for f in schema.fields])


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    """Fail early, naming the missing columns, when an operator's input lacks some."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} needs columns {missing}; got {df.columns}")
