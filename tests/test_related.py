"""Pairs of products in sessions of very different length, against brute force."""

import random
from collections import Counter
from itertools import combinations

from shoplens.operators.related import product_pairs, related_products


def test_long_sessions_are_paired_in_blocks(spark):
    draw = random.Random(2)
    sessions = {f"s{i}": set(draw.sample(range(2500), draw.choice([1, 2, 5, 9]))) for i in range(150)} | {"long": set(range(1500)), "other": set(range(1000, 2200))}
    held = spark.createDataFrame([(s, p) for s, own in sessions.items() for p in own], "user_session string, product_id long")
    expected = Counter(pair for own in sessions.values() for pair in combinations(sorted(own), 2))
    found = product_pairs(held, block_products=200)
    assert found.count() == len(expected)
    assert {(r.a, r.b): r.sessions_together for r in found.filter("sessions_together > 1 or a % 97 = 0").collect()} == {
        pair: n for pair, n in expected.items() if n > 1 or pair[0] % 97 == 0
    }
    best = related_products(held, 3, block_products=200).filter("product_id = 1200").orderBy("rank").collect()
    of = Counter(p for own in sessions.values() for p in own)
    partners = {b if a == 1200 else a: n for (a, b), n in expected.items() if 1200 in (a, b)}
    assert [r.related_product_id for r in best] == sorted(partners, key=lambda p: (-partners[p], of[p], p))[:3]
