import bisect

import pytest

from conftest import data_dir
from shoplens.operators import behaviour as B
from shoplens.plans import baskets as PB
from shoplens.plans import events as E
from shoplens.schemas import SESSION_FEATURES

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_approx_overview_within_five_percent(spark, scale):
    folder = data_dir(scale)
    exact = E.dataset_overview(spark, folder).first()
    approx = E.approx_dataset_overview(spark, folder).first()
    assert approx.events == exact.events
    for e, a in [(exact.users, approx.users_estimate), (exact.sessions, approx.sessions_estimate), (exact.categories, approx.categories_estimate)]:
        assert abs(a - e) <= 0.05 * e


@pytest.mark.parametrize("scale", SCALES)
def test_approx_daily_active_users(spark, scale):
    folder = data_dir(scale)
    events = E.cleaned_events(spark, folder)
    from pyspark.sql import functions as F

    exact = {
        r.d: (r.n, r.u, r.s)
        for r in events.groupBy(F.to_date("event_time").alias("d")).agg(
            F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("u"), F.countDistinct("user_session").alias("s")
        ).collect()
    }
    got = {r.event_date: r for r in E.approx_daily_active_users(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for d, (n, u, s) in exact.items():
        assert got[d].events == n
        assert abs(got[d].users_estimate - u) <= 0.05 * u
        assert abs(got[d].sessions_estimate - s) <= 0.05 * s


def rank_window(values, v):
    lo = bisect.bisect_left(values, v)
    hi = bisect.bisect_right(values, v)
    return lo, hi


@pytest.mark.parametrize("scale", SCALES)
def test_approx_quartiles_rank_bound(spark, scale):
    folder = data_dir(scale)
    approx = {r.feature: r for r in E.approx_session_quartiles(spark, folder).collect()}
    exact = {r.feature: r for r in E.describe_session_features(spark, folder).collect()}
    sessions = E.session_features(spark, folder).collect()
    n = len(sessions)
    for f in SESSION_FEATURES:
        values = sorted(float(getattr(r, f) or 0.0) for r in sessions)
        a, e = approx[f], exact[f]
        assert (a["count"], a.min, a.max) == (e["count"], e.min, e.max)
        assert a.mean == pytest.approx(e.mean) and a.std == pytest.approx(e.std)
        for q, v in [(0.25, a.p25), (0.5, a.p50), (0.75, a.p75)]:
            lo, hi = rank_window(values, v)
            assert lo < hi, "estimate must be a value of the feature"
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
        assert a.min <= a.p25 <= a.p50 <= a.p75 <= a.max


def test_behavior_analysis_long_form(spark):
    folder = data_dir("sf0.01")
    study = E.behavior_analysis(spark, folder).collect()
    names = {r.analysis for r in study}
    assert names == set(E.STUDY_KEYS)
    funnel = {r.stage: r.events for r in E.event_funnel(spark, folder).collect()}
    got = {r.item: r.value for r in study if r.analysis == "event_funnel" and r.metric == "events"}
    assert got == {k: float(v) for k, v in funnel.items()}


def test_kpi_summary_agrees_with_single_queries(spark):
    from shoplens.plans import report as R

    folder = data_dir("sf0.01")
    kpi = R.kpi_summary(spark, folder, k=3).collect()
    rows = {(r.section, r.metric, r.label): r.value for r in kpi}
    overview = E.dataset_overview(spark, folder).first()
    assert rows[("size", "events", None)] == overview.events
    assert rows[("clusters", "k", None)] == 3.0
    rules = PB.basket_rule_mining(spark, folder).count()
    assert rows[("rules", "count", None)] == rules
    top = PB.top_rules(spark, folder, 1).first()
    strongest = [v for (sec, met, lab), v in rows.items() if sec == "strongest_rule" and met == "lift"]
    assert strongest == [pytest.approx(top.lift)]
    events = E.cleaned_events(spark, folder)
    best = B.top_viewed_categories(events, 1).first()
    assert rows[("top_viewed_category", "views", best.category_code)] == best.views
