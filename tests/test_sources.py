import json
import os

from shoplens.operators import baskets as A
from shoplens.sources import sinks
from shoplens.sources.sinks import build_once, clear_replaced_versions, current_folder, stored_table, write_table
from shoplens.sources.tables import read_result


def test_csv_result_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("s1", ["a", "b"], 2), ("s2", ["c, d", 'e "q"'], 2)], "user_session string, items array<string>, item_count int")
    write_table(df, str(tmp_path / "baskets"), fmt="csv")
    back = read_result(spark, str(tmp_path / "baskets"), df.schema, fmt="csv")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_wide_basket_matrix(spark):
    baskets = spark.createDataFrame([("s1", ["a", "b"]), ("s2", ["b", "c"])], "user_session string, items array<string>")
    inc = A.basket_item_incidence(baskets)
    wide = {r.user_session: r.asDict() for r in A.basket_matrix(inc, ["a", "b", "c"]).collect()}
    assert wide["s1"] == {"user_session": "s1", "a": True, "b": True, "c": False}
    assert wide["s2"] == {"user_session": "s2", "a": False, "b": True, "c": True}


def test_csv_export_with_missing_tokens(spark, tmp_path):
    from shoplens.operators.cleaning import clean_events
    from shoplens.schemas import SHOP_EVENTS
    from shoplens.sources.tables import read_csv_export

    # Made-up export rows for the test; 'NA' and 'null' stand for missing values.
    text = (
        "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session\n"
        '2024-01-06 10:00:00 UTC,view,1,10,a.x,"b, inc",49.99,7,s1\n'
        "2024-01-06 10:01:00 UTC,cart,1,10,a.x,NA,49.99,7,s1\n"
        "2024-01-06 10:02:00 UTC,purchase,1,10,null,b,49.99,7,s1\n"
        "2024-01-06 10:03:00 UTC,view,2,11,a.y,b,,7,s1\n"
    )
    path = tmp_path / "events.csv"
    path.write_text(text, encoding="utf-8")
    events = read_csv_export(spark, str(path), SHOP_EVENTS)
    rows = events.collect()
    assert [r.brand for r in rows] == ["b, inc", None, "b", "b"]
    assert rows[2].category_code is None and rows[3].price is None and rows[0].price == 49.99
    assert clean_events(events).count() == 1


def test_repr_list_results(spark, tmp_path):
    from pyspark.sql import types as T

    # Made-up rows for the test, written the way pandas writes lists and frozensets to CSV.
    text = 'support,itemsets\n0.5,"frozenset({\'a.x\', \'b.y\'})"\n0.25,"[\'x\', ""it\'s""]"\n0.1,[]\n' + r'''0.05,"['two\nlines', 'back\\nslash']"'''
    path = tmp_path / "itemsets.csv"
    path.write_text(text, encoding="utf-8")
    schema = T.StructType([T.StructField("support", T.DoubleType()), T.StructField("itemsets", T.ArrayType(T.StringType()))])
    rows = read_result(spark, str(path), schema, fmt="csv", lists="repr").collect()
    assert [r.itemsets for r in rows] == [["a.x", "b.y"], ["x", "it's"], [], ["two\nlines", "back\\nslash"]]


def test_results_stay_readable_while_their_table_is_replaced(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "_written", {})
    path = str(tmp_path / "table")
    first = write_table(spark.range(3), path, version="a")
    second = write_table(spark.range(5), path, version="b")
    assert (first.count(), second.count(), stored_table(spark, path).count(), read_result(spark, path).count()) == (3, 5, 5, 5)
    # A version without its mark, as a stopped write leaves it, does not count.
    spark.range(9).write.parquet(f"{path}/000000009-x-unfinished")
    assert stored_table(spark, path).count() == 5 and write_table(spark.range(6), path, version="b").count() == 6
    assert current_folder(spark, path, "b") and current_folder(spark, path, "a") is None
    assert build_once(spark, path, "b", lambda: spark.range(7)).count() == 6
    assert build_once(spark, path, "c", lambda: spark.range(7)).count() == 7
    clear_replaced_versions()
    assert stored_table(spark, path).count() == 7 and len(os.listdir(path)) == 2
