import pytest

from oracle import assert_same
from shoplens.plans import events as E

CASES = [
    ("event_preprocessing", E.event_preprocessing, E.EVENT_PREPROCESSING_SQL, False),
    ("session_features", E.session_features, E.SESSION_FEATURES_SQL, False),
    ("null_profile_events", E.null_profile_events, E.NULL_PROFILE_EVENTS_SQL, True),
    ("dataset_overview", E.dataset_overview, E.DATASET_OVERVIEW_SQL, False),
    ("event_funnel", E.event_funnel, E.EVENT_FUNNEL_SQL, True),
    ("daily_funnel", E.daily_funnel, E.DAILY_FUNNEL_SQL, False),
    ("hourly_activity", E.hourly_activity, E.HOURLY_ACTIVITY_SQL, False),
    ("weekday_activity", E.weekday_activity, E.WEEKDAY_ACTIVITY_SQL, False),
    ("weekend_split", E.weekend_split, E.WEEKEND_SPLIT_SQL, False),
    ("hourly_by_type", E.hourly_by_type, E.HOURLY_BY_TYPE_SQL, False),
    ("activity_extremes", E.activity_extremes, E.ACTIVITY_EXTREMES_SQL, True),
    ("top_viewed_categories", E.top_viewed_categories, E.TOP_VIEWED_CATEGORIES_SQL, True),
    ("top_purchased_categories", E.top_purchased_categories, E.TOP_PURCHASED_CATEGORIES_SQL, True),
    ("top_revenue_categories", E.top_revenue_categories, E.TOP_REVENUE_CATEGORIES_SQL, True),
    ("category_conversion", E.category_conversion, E.CATEGORY_CONVERSION_SQL, True),
    ("price_band_counts", E.price_band_counts, E.PRICE_BAND_COUNTS_SQL, True),
    ("price_band_conversion", E.price_band_conversion, E.PRICE_BAND_CONVERSION_SQL, True),
    ("price_band_extremes", E.price_band_extremes, E.PRICE_BAND_EXTREMES_SQL, True),
    ("describe_session_features", E.describe_session_features, E.DESCRIBE_SESSION_FEATURES_SQL, True),
    ("brand_conversion", E.brand_conversion, E.BRAND_CONVERSION_SQL, True),
    ("repeat_buyers", E.repeat_buyers, E.REPEAT_BUYERS_SQL, True),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, name, job, sql, ordered, scale):
    from conftest import data_dir

    folder = data_dir(scale)
    assert_same(job(spark, folder), sql, folder, ordered=ordered)


def test_purchase_records_order(spark):
    from conftest import data_dir

    folder = data_dir("sf0.01")
    rows = E.purchase_records(spark, folder).collect()
    sessions = [r.user_session for r in rows]
    assert sessions == sorted(sessions)
    funnel = {r.stage: r.events for r in E.event_funnel(spark, folder).collect()}
    assert len(rows) == funnel["purchase"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_study_tables_equal_single_tables(spark, scale):
    from conftest import data_dir
    from oracle import norm
    from shoplens.operators import behaviour as B

    folder = data_dir(scale)
    events = E.cleaned_events(spark, folder)
    study = B.study_counts(events).cache()
    singles = {
        "event_funnel": B.event_funnel(events),
        "daily_funnel": B.daily_funnel(events),
        "hourly_activity": B.hourly_activity(events),
        "weekday_activity": B.weekday_activity(events),
        "weekend_split": B.weekend_split(events),
        "hourly_by_type": B.hourly_by_type(events),
        "activity_extremes": B.activity_extremes(events),
        "top_viewed_categories": B.top_viewed_categories(events),
        "top_purchased_categories": B.top_purchased_categories(events),
        "top_revenue_categories": B.top_revenue_categories(events),
        "category_conversion": B.category_conversion(events),
        "price_band_counts": B.price_band_counts(events),
        "price_band_conversion": B.price_band_conversion(events),
        "price_band_extremes": B.price_band_extremes(B.price_band_conversion(events)),
    }
    for name, table in B.study_tables(study).items():
        a = sorted(tuple(norm(x) for x in r) for r in table.collect())
        b = sorted(tuple(norm(x) for x in r) for r in singles[name].collect())
        assert table.columns == singles[name].columns, name
        assert a == b, name
    study.unpersist()
