"""Reuse of stored tables, coupon targets and the check of rules on later baskets, on rows made up for the test."""

import itertools
from fractions import Fraction

import pytest

from shoplens.plans import baskets, events
from shoplens.schemas import SHOP_EVENTS

CATEGORIES = ["a.x", "b.x", "c.x", "d.x"]
SESSIONS = [[f"{letter}.x" for letter in held] for held in ("ab", "ab", "abc", "cd", "cd", "acd", "bd")]


def event(day, session, category, user=1, kind="view"):
    return (f"2026-05-{day:02d} 10:00:00 UTC", kind, 1, 1, category, "brand", 5.0, user, session)


def save(spark, folder, rows):
    spark.createDataFrame(rows, SHOP_EVENTS).coalesce(1).write.mode("append").parquet(f"{folder}/shop_events.parquet")


@pytest.fixture
def shop(spark, tmp_path):
    rows = []
    for n in range(60):
        held = SESSIONS[n % len(SESSIONS)]
        rows += [event(1 + n % 20, f"s{n}", c, user=n % 25, kind="purchase" if (n + i) % 3 == 0 else "view") for i, c in enumerate(held)]
    save(spark, tmp_path, rows)
    return str(tmp_path), rows


def test_events_are_cleaned_again_only_after_a_change(spark, shop, monkeypatch):
    folder, rows = shop
    calls = []
    clean = events.clean_events
    monkeypatch.setattr(events, "clean_events", lambda raw: calls.append(1) or clean(raw))
    assert events.cleaned_events(spark, folder).count() == len(rows)
    events.session_features(spark, folder)
    events.event_funnel(spark, folder).collect()
    assert len(calls) == 1
    save(spark, folder, [event(25, "new", "a.x")])
    assert events.cleaned_events(spark, folder).count() == len(rows) + 1
    assert events.session_features(spark, folder).filter("user_session = 'new'").count() == 1
    assert len(calls) == 2


def test_rules_are_mined_once_and_stay_readable(spark, shop, monkeypatch):
    folder, _ = shop
    held = baskets.basket_rule_mining(spark, folder)
    monkeypatch.setattr(baskets.A, "frequent_itemsets", lambda *a, **k: pytest.fail("mined again"))
    assert baskets.top_rules(spark, folder, 3).count() == 3 and baskets.mining_summary(spark, folder).count() > 0
    monkeypatch.undo()
    expected = sorted(map(str, held.collect()))
    baskets.basket_rule_mining(spark, folder, min_support=0.4).collect()
    assert sorted(map(str, held.collect())) == expected and expected


def baskets_of(rows):
    held, day = {}, {}
    for time, _, _, _, category, _, _, _, session in rows:
        held.setdefault(session, set()).add(category)
        day[session] = time[:10]
    return [(day[s], items) for s, items in held.items() if len(items) > 1]


def test_coupon_targets_match_brute_force(spark, shop):
    folder, rows = shop
    rules = [r.asDict() for r in baskets.session_rules(spark, folder).collect()]
    owned = {}
    for r in rows:
        if r[1] == "purchase":
            owned.setdefault(r[7], set()).add(r[4])
    expected = {}
    for user, own in owned.items():
        for rule in sorted(rules, key=lambda r: (-Fraction(r["n_ac"], r["n_a"] * r["n_c"]), r["antecedents_str"], r["consequents_str"])):
            if set(rule["antecedents"]) <= own:
                for target in set(rule["consequents"]) - own:
                    first = expected.setdefault((user, target), [0, rule["antecedents_str"], rule["consequents_str"]])
                    first[0] += 1
    got = {(r.user_id, r.category_code): [r.rules, r.antecedents_str, r.consequents_str] for r in baskets.coupon_targets(spark, folder).collect()}
    assert got == expected and expected


def test_rule_holdout_matches_brute_force(spark, shop):
    folder, rows = shop
    all_baskets = baskets_of(rows)
    last_day = max(int(day[-2:]) for day, _ in all_baskets)
    earlier = [items for day, items in all_baskets if int(day[-2:]) <= last_day - 7]
    later = [items for day, items in all_baskets if int(day[-2:]) > last_day - 7]

    def count(side, own):
        return sum(set(side) <= items for items in own)

    expected = {}
    for size in range(2, 5):
        for whole in itertools.combinations(CATEGORIES, size):
            for cut in range(1, size):
                for a in itertools.combinations(whole, cut):
                    c = tuple(x for x in whole if x not in a)
                    n = count(whole, earlier)
                    if n and n * len(earlier) >= count(a, earlier) * count(c, earlier):
                        la, lc, lb = count(a, later), count(c, later), count(whole, later)
                        expected[a, c] = (lb / len(later), lb / la if la else None, bool(la and lc and lb * len(later) >= la * lc))
    got = {(tuple(r.antecedents), tuple(r.consequents)): r for r in baskets.rule_holdout_check(spark, folder).collect()}
    assert got.keys() == expected.keys() and expected
    for key, (support, confidence, holds) in expected.items():
        assert (got[key].later_support, got[key].later_confidence, got[key].holds) == (pytest.approx(support), pytest.approx(confidence), holds)


def test_rule_holdout_without_events(spark, tmp_path):
    save(spark, tmp_path, [])
    assert baskets.rule_holdout_check(spark, str(tmp_path)).count() == 0
    assert baskets.coupon_targets(spark, str(tmp_path)).count() == 0
