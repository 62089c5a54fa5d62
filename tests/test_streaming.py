import os
import shutil

import pyarrow.parquet as pq

from conftest import data_dir
from oracle import assert_same, norm
from shoplens.operators.cleaning import clean_events
from shoplens.operators.sessions import session_features
from shoplens.plans import baskets, events


def split_table(src, folder, name, parts, reverse=True):
    """Write a table as several files; later rows first, so copies and late rows arrive out of order."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(src)
    size = (table.num_rows + parts - 1) // parts
    chunks = [table.slice(i * size, size) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


# Made-up carts and purchases: user, product, type, minute, price.
CARTS = [
    (1, 1, "cart", 5, 3.0), (1, 1, "cart", 9, 4.0), (1, 1, "purchase", 7, 3.0), (1, 1, "cart", 9, 5.0),
    (1, 2, "cart", 4, 1.0), (1, 2, "purchase", 4, 1.0), (2, 1, "cart", 1, 2.0), (2, 1, "purchase", 3, 2.0), (2, 2, "view", 1, 2.0), (3, 1, "cart", 8, 6.0),
]


def test_related_products(spark):
    folder = data_dir("sf0.001")
    assert_same(baskets.related_products(spark, folder), baskets.RELATED_PRODUCTS_SQL, folder)
