import itertools

import pytest

from conftest import data_dir
from shoplens.operators.cleaning import clean_events
from shoplens.operators.sessions import session_features
from shoplens.plans import baskets as PB
from shoplens.plans import events as E
from shoplens.sources.tables import read_shop_events


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_session_features_shuffle_once(spark):
    df = session_features(E.cleaned_events(spark, data_dir("sf0.01")))
    # The prepared table is read, so the only exchange groups by session; no joins between aggregates.
    executed = df._jdf.queryExecution().executedPlan().toString()
    assert executed.count("Exchange hashpartitioning") == 1


def test_cleaning_moves_the_rows_once(spark):
    raw = read_shop_events(spark, data_dir("sf0.01"))
    dated = E.dated_events(raw.union(raw))
    assert plan_text(dated).count("Exchange ") == 1
    assert dated.count() == E.cleaned_events(spark, data_dir("sf0.01")).count() == clean_events(raw).count()


def test_frequent_itemsets_downward_closed(spark):
    sets = {tuple(r.itemsets): r.basket_count for r in PB.frequent_itemsets(spark, data_dir("sf0.01")).collect()}
    for items, count in sets.items():
        for k in range(1, len(items)):
            for sub in itertools.combinations(items, k):
                assert sets[sub] >= count


def test_lift_is_symmetric(spark):
    rules = {(tuple(r.antecedents), tuple(r.consequents)): r.lift for r in PB.basket_rule_mining(spark, data_dir("sf0.01")).collect()}
    for (a, c), lift in rules.items():
        assert rules[(c, a)] == pytest.approx(lift, rel=1e-12)
