"""CSV files read in parts, over made-up files with line breaks and quotes in their fields."""

import csv
import random

import pytest
from pyspark.sql import functions as F

from shoplens.sources.csv_records import csv_records
from shoplens.sources.tables import read_csv_texts

PIECES = ["a", "b c", ",", '"', "\n", "\r\n", '""', "é漢", ',"', '",', "x" * 30]


@pytest.fixture
def small_parts(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "400", "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_fields_with_line_breaks_across_parts(spark, tmp_path, small_parts, ending):
    draw = random.Random(4)
    rows = [[str(i), "".join(draw.choices(PIECES, k=draw.randint(1, 9))), draw.choice(["end", "\n" * 300 + "late", '5" pipe'])] for i in range(300)]
    folder = tmp_path / "export"
    folder.mkdir()
    for name, own in (("1.csv", rows[:200]), ("2.csv", rows[200:])):
        with open(folder / name, "w", encoding="utf-8", newline="") as file:
            csv.writer(file, lineterminator=ending).writerows([["id", "text", "last"], *own])
    found = read_csv_texts(spark, str(folder), ["id", "text", "last"])
    assert [list(r) for r in found.collect()] == rows
    parts = spark.read.text(str(folder)).select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts > 20


def test_stray_quotes_and_blank_lines(spark, tmp_path, small_parts):
    path = tmp_path / "odd.csv"
    path.write_text('id,size\n1,5" pipe\n\n2,"6"" pipe"\n3,\n4,"never closed\n5,x\n', encoding="utf-8")
    assert [tuple(r) for r in read_csv_texts(spark, str(path), ["id", "size"]).limit(3).collect()] == [("1", '5" pipe'), ("2", '6" pipe'), ("3", None)]
    assert csv_records(spark, str(path)).agg(F.max("record")).first()[0] == 6
    path.write_text("id,size\n", encoding="utf-8")
    assert read_csv_texts(spark, str(path), ["id", "size"]).count() == 0
