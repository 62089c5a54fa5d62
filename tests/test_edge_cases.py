import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.operators import baskets as A
from shoplens.operators import behaviour as B
from shoplens.operators.cleaning import clean_events
from shoplens.operators.sessions import session_features
from shoplens.schemas import ORDER_LINES, SHOP_EVENTS

# Made-up clickstream rows for the test, all on Saturday 2024-01-06.
EDGE_EVENTS = [
    ("s1", "10:00:00", "view", 1, "a.x", "b", 49.99),
    ("s1", "10:00:00", "view", 1, "a.x", "b", 49.99),
    ("s1", "10:01:00", "cart", 1, "a.x", "b", 49.99),
    ("s1", "10:02:30", "purchase", 1, "a.x", "b", 49.99),
    ("s2", "17:00:00", "purchase", 2, "a.y", "b", 50.00),
    ("s2", "17:05:00", "cart", 3, "a.x", "b", 100.00),
    ("s3", "06:59:59", "view", 4, "a.z", None, 20.00),
    ("s3", "07:00:00", "view", 1, "a.x", "b", 49.99),
    ("s4", "12:00:00", "cart", 2, "a.y", "b", 50.00),
    ("s4", "12:00:00", "purchase", 2, "a.y", "b", 50.00),
    ("s5", "12:00:00", "view", 5, None, "b", 5000.00),
]


def edge_frame(spark):
    rows = [(f"2024-01-06 {t} UTC", kind, prod, 100 + prod, cat, brand, price, 7, sess) for sess, t, kind, prod, cat, brand, price in EDGE_EVENTS]
    return spark.createDataFrame(rows, SHOP_EVENTS)


def test_cleaning_and_funnel(spark):
    events = clean_events(edge_frame(spark))
    assert events.count() == 8
    funnel = {r.stage: (r.events, r.pct_of_views) for r in B.event_funnel(events).collect()}
    assert funnel == {"view": (2, 100.0), "cart": (3, 150.0), "purchase": (3, 150.0)}
    flags = {(r.user_session, r.hour): (r.at_night, r.during_the_day, r.is_weekend, r.weekday) for r in events.collect()}
    assert flags[("s2", 17)] == (True, False, True, 5)
    assert flags[("s3", 7)] == (False, True, True, 5)


def test_session_features_edge_rows(spark):
    rows = {r.user_session: r for r in session_features(clean_events(edge_frame(spark))).collect()}
    expect = {
        "s1": (3, 1, 1, 1, 2.5, 49.99, True, 1),
        "s2": (2, 2, 1, 1, 5.0, 50.0, False, 2),
        "s3": (1, 1, 0, 0, 0.0, 0.0, False, 1),
        "s4": (2, 1, 1, 1, 0.0, 50.0, False, 1),
    }
    assert set(rows) == set(expect)
    for s, (n, prods, carts, buys, minutes, amount, first, cats) in expect.items():
        r = rows[s]
        assert (r.event_count, r.unique_products, r.cart_count, r.purchase_count) == (n, prods, carts, buys)
        assert r.session_duration_min == pytest.approx(minutes)
        assert r.purchase_amount == pytest.approx(amount)
        assert (r.cart_to_purchase, r.unique_categories, r.has_purchase) == (first, cats, buys > 0)


def test_baskets_from_raw_rows(spark):
    baskets = {r.user_session: r.items for r in A.session_baskets(edge_frame(spark)).collect()}
    assert baskets == {"s2": ["a.x", "a.y"], "s3": ["a.x", "a.z"]}


def test_price_band_edge(spark):
    bands = {r.band: r.events for r in B.price_band_counts(clean_events(edge_frame(spark))).collect()}
    assert bands == {"0-50": 4, "50-100": 3, "100-200": 1}


def order_frame(spark, rows):
    full = []
    for i, (age, qty, price, discount, total) in enumerate(rows):
        full.append((i, f"ORD-{i}", f"CUST-{i}", "2024-01-06", age, "Male", "Mobile", None, "Books", qty, price, discount, total, 0.0, 3, True, 2, None))
    return spark.createDataFrame(full, ORDER_LINES)


event_rows = st.lists(
    st.tuples(
        st.sampled_from(["s1", "s2", "s3", "s4"]),
        st.integers(0, 86399),
        st.sampled_from(["view", "cart", "purchase", "other"]),
        st.integers(1, 4),
        st.sampled_from(["a.x", "a.y", "", None]),
        st.sampled_from(["b", "", None]),
        st.sampled_from([0.0, 10.5, 50.0, 120.0]),
    ),
    min_size=0,
    max_size=30,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=event_rows)
def test_session_properties(spark, rows):
    base = dt.datetime(2024, 1, 6)
    data = [((base + dt.timedelta(seconds=t)).strftime("%Y-%m-%d %H:%M:%S") + " UTC", k, p, p, c, b, pr, 1, s) for s, t, k, p, c, b, pr in rows]
    # Repeat every row once so de-duplication is exercised.
    raw = spark.createDataFrame(data + data, SHOP_EVENTS)
    events = clean_events(raw)
    n = events.count()
    sessions = session_features(events).collect()
    assert sum(r.event_count for r in sessions) == n
    assert all(r.has_purchase == (r.purchase_count > 0) for r in sessions)
    again = session_features(clean_events(raw.repartition(3, F.col("price")))).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, sessions))
    assert n == clean_events(spark.createDataFrame(data, SHOP_EVENTS)).count()


def brute_ordered_funnel(rows):
    """Plain-Python ordered funnel over (session, product, type, time) rows."""
    by_pair = {}
    for s, p, kind, t in rows:
        by_pair.setdefault((s, p), []).append((kind, t))
    viewed, carted, bought = set(), set(), set()
    for (s, _), evs in by_pair.items():
        views = [t for k, t in evs if k == "view"]
        if not views:
            continue
        viewed.add(s)
        carts = [t for k, t in evs if k == "cart" and t >= min(views)]
        if not carts:
            continue
        carted.add(s)
        if any(k == "purchase" and t >= min(carts) for k, t in evs):
            bought.add(s)
    return len(viewed), len(carted), len(bought)


def test_ordered_funnel_edge_rows(spark):
    events = clean_events(edge_frame(spark))
    got = {r.stage: r.sessions for r in B.ordered_session_funnel(events).collect()}
    # s1 views, then carts and buys product 1; s2 never views; s3 only views; s4 has no view.
    assert got == {"view": 2, "cart": 1, "purchase": 1}


def test_ordered_funnel_matches_brute_force(spark):
    from conftest import data_dir
    from shoplens.plans import events as E

    events = E.cleaned_events(spark, data_dir("sf0.01"))
    rows = [(r.user_session, r.product_id, r.event_type, r.event_time) for r in events.select("user_session", "product_id", "event_type", "event_time").collect()]
    v, c, p = brute_ordered_funnel(rows)
    got = {r.stage: r for r in B.ordered_session_funnel(events).collect()}
    assert (got["view"].sessions, got["cart"].sessions, got["purchase"].sessions) == (v, c, p)
    assert got["purchase"].pct_of_previous <= 100.0
