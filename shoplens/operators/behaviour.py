"""Behaviour aggregations over cleaned events.

Each table is built in two steps: event counts by a few keys (stage, hour,
weekday, weekend, category, price band, date), then a finishing step on
those counts (rates, rankings, names).  The keys have a small,
data-independent number of values, so the counting shuffle carries a few
partial rows per map task and the finishing steps work on tiny tables.

A single table counts its own keys with one grouped aggregate.  The whole
study (:func:`study_tables`) counts all key sets in one grouping-sets
aggregate instead -- one scan of the events and one shuffle for every
table -- and finishes each table from its slice of the result.

Rankings use ``orderBy(...).limit(n)``, which Spark plans as a distributed
top-k, and number the at most n kept rows afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exprs import exact_money_sum, left_closed_bin, percent, round_half_even

STAGES = ("view", "cart", "purchase")

# English day names, Monday first, matching weekday numbers 0 to 6.
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Left-closed price band edges in US dollars, and their labels.
PRICE_BAND_EDGES = (0, 50, 100, 200, 500, 1000, 5000, float("inf"))
PRICE_BAND_LABELS = ("0-50", "50-100", "100-200", "200-500", "500-1000", "1000-5000", "5000+")

# Key sets counted for the behaviour study, by name.
KEY_SETS = {
    "stage": ["event_type"],
    "hour": ["hour"],
    "weekday": ["weekday"],
    "weekend": ["is_weekend"],
    "hour_stage": ["hour", "event_type"],
    "category_stage": ["category_code", "event_type"],
    "band_stage": ["band_order", "band", "event_type"],
    "date_stage": ["event_date", "event_type"],
}


def _is(kind: str):
    return F.col("event_type") == F.lit(kind)


def _n(kind: str):
    """Summed count of one event type, 0 when absent."""
    return F.coalesce(F.sum(F.when(_is(kind), F.col("n"))), F.lit(0)).cast("long")


def with_study_keys(events: DataFrame, edges=PRICE_BAND_EDGES, labels=PRICE_BAND_LABELS) -> DataFrame:
    ordinal, label = left_closed_bin("price", edges, labels)
    return events.withColumn("band_order", ordinal).withColumn("band", label).withColumn("event_date", F.to_date("event_time"))


def count_by(events: DataFrame, keys: list[str]) -> DataFrame:
    """Events per key combination (``n``), with the exact revenue of purchases."""
    return events.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), exact_money_sum(F.when(_is("purchase"), F.col("price"))).alias("revenue")
    )


def study_counts(events: DataFrame) -> DataFrame:
    """Counts for every key set of the study in one grouping-sets aggregate; ``key_set`` names the set."""
    keyed = with_study_keys(events)
    columns = list(dict.fromkeys(c for keys in KEY_SETS.values() for c in keys))
    counted = keyed.groupingSets([list(k) for k in KEY_SETS.values()], *columns).agg(
        F.count(F.lit(1)).alias("n"),
        exact_money_sum(F.when(_is("purchase"), F.col("price"))).alias("revenue"),
        F.grouping_id().alias("gid"),
    )
    name = None
    for set_name, keys in KEY_SETS.items():
        gid = sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in keys)
        cond = F.col("gid") == F.lit(gid)
        name = F.when(cond, F.lit(set_name)) if name is None else name.when(cond, F.lit(set_name))
    return counted.withColumn("key_set", name).drop("gid")


def counts_of(study: DataFrame, key_set: str) -> DataFrame:
    """The slice of :func:`study_counts` for one key set, shaped like :func:`count_by`."""
    return study.filter(F.col("key_set") == F.lit(key_set)).select(*KEY_SETS[key_set], "n", "revenue")


# Finishing steps, from counts.


def funnel_from(stage: DataFrame) -> DataFrame:
    totals = stage.agg(_n("view").alias("views"), _n("cart").alias("carts"), _n("purchase").alias("purchases"))
    v, c, p = F.col("views"), F.col("carts"), F.col("purchases")

    def of_views(x):
        return F.when(v != 0, percent(x, v)).otherwise(F.lit(0.0))

    no_rate = F.lit(None).cast("double")
    rows = F.array(
        F.struct(F.lit("view").alias("stage"), v.alias("events"), F.lit(100.0).alias("pct_of_views"), no_rate.alias("pct_of_carts")),
        F.struct(F.lit("cart").alias("stage"), c.alias("events"), of_views(c).alias("pct_of_views"), no_rate.alias("pct_of_carts")),
        F.struct(F.lit("purchase").alias("stage"), p.alias("events"), of_views(p).alias("pct_of_views"), percent(p, c).alias("pct_of_carts")),
    )
    return totals.select(F.inline(rows))


def hourly_from(hour: DataFrame) -> DataFrame:
    return hour.select("hour", F.col("n").alias("events"))


def weekday_from(weekday: DataFrame) -> DataFrame:
    names = F.array(*[F.lit(d) for d in DAY_NAMES])
    return weekday.select("weekday", F.element_at(names, F.col("weekday") + 1).alias("day_name"), F.col("n").alias("events"))


def weekend_from(weekend: DataFrame) -> DataFrame:
    counts = weekend.select(
        F.when(F.col("is_weekend"), F.lit("weekend")).otherwise(F.lit("weekday")).alias("period"), F.col("n").alias("events")
    )
    total = counts.agg(F.sum("events")).scalar()
    return counts.select("period", "events", round_half_even(F.lit(100.0) * F.col("events") / total, 1).alias("share_pct"))


def hourly_by_type_from(hour_stage: DataFrame) -> DataFrame:
    return hour_stage.filter(F.col("event_type").isin(*STAGES)).select("hour", "event_type", F.col("n").alias("events"))


def _extremes(counts: DataFrame, key: str, dimension: str) -> DataFrame:
    n, k = F.col("events"), F.col(key)
    return counts.agg(
        F.lit(dimension).alias("dimension"),
        F.min_by(k, F.struct(-n, k)).cast("int").alias("busiest"),
        F.max(n).alias("busiest_events"),
        F.min_by(k, F.struct(n, k)).cast("int").alias("quietest"),
        F.min(n).alias("quietest_events"),
    )


def extremes_from(hourly: DataFrame, weekday: DataFrame) -> DataFrame:
    return _extremes(hourly, "hour", "hour").unionByName(_extremes(weekday, "weekday", "weekday"))


def _ranked(top: DataFrame, order) -> DataFrame:
    # ``top`` holds at most n rows, so one task numbers them.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *top.columns)


def _categorized(category_stage: DataFrame) -> DataFrame:
    code = F.col("category_code")
    return category_stage.filter(code.isNotNull() & (code != F.lit("")))


def top_categories_from(category_stage: DataFrame, event_type: str, n: int = 15, value: str = "events") -> DataFrame:
    counted = _categorized(category_stage).filter(_is(event_type)).select("category_code", F.col("n").alias(value))
    order = [F.col(value).desc(), F.col("category_code").asc()]
    return _ranked(counted.orderBy(*order).limit(n), order)


def top_revenue_from(category_stage: DataFrame, n: int = 15) -> DataFrame:
    summed = _categorized(category_stage).filter(_is("purchase")).select("category_code", F.col("revenue").alias("exact_revenue"))
    order = [F.col("exact_revenue").desc(), F.col("category_code").asc()]
    ranked = _ranked(summed.orderBy(*order).limit(n), order)
    return ranked.select("rank", "category_code", round_half_even(F.col("exact_revenue").cast("double")).alias("revenue"))


def category_conversion_from(category_stage: DataFrame, n: int = 15) -> DataFrame:
    counted = _categorized(category_stage).groupBy("category_code").agg(
        _n("view").alias("views"), _n("cart").alias("carts"), _n("purchase").alias("purchases")
    )
    order = [F.col("views").desc(), F.col("category_code").asc()]
    return _ranked(counted.orderBy(*order).limit(n), order).withColumn("conversion_pct", percent("purchases", "views"))


def band_counts_from(band_stage: DataFrame) -> DataFrame:
    return (
        band_stage.filter(F.col("band_order").isNotNull())
        .groupBy("band_order", "band")
        .agg(F.sum("n").cast("long").alias("events"))
        .orderBy("band_order")
    )


def band_conversion_from(band_stage: DataFrame) -> DataFrame:
    return (
        band_stage.filter(F.col("band_order").isNotNull())
        .groupBy("band_order", "band")
        .agg(_n("view").alias("views"), _n("cart").alias("carts"), _n("purchase").alias("purchases"))
        .withColumn("conversion_pct", percent("purchases", "views"))
        .orderBy("band_order")
    )


def daily_funnel_from(date_stage: DataFrame) -> DataFrame:
    return (
        date_stage.groupBy("event_date")
        .agg(
            _n("view").alias("views"),
            _n("cart").alias("carts"),
            _n("purchase").alias("purchases"),
            F.sum("n").cast("long").alias("events"),
        )
        .withColumn("view_to_purchase_pct", percent("purchases", "views"))
    )


# Single tables, each counting its own keys.


def event_funnel(events: DataFrame) -> DataFrame:
    """View, cart and purchase counts with their rates of views and of carts.

    The funnel is a ratio of event counts, not an ordered per-user funnel,
    so rates may exceed 100.
    """
    return funnel_from(count_by(events, ["event_type"]))


def hourly_activity(events: DataFrame) -> DataFrame:
    """Events per observed hour of day."""
    return hourly_from(count_by(events, ["hour"]))


def weekday_activity(events: DataFrame) -> DataFrame:
    """Events per observed weekday (Monday 0), with the day's name."""
    return weekday_from(count_by(events, ["weekday"]))


def weekend_split(events: DataFrame) -> DataFrame:
    """Weekday and weekend event counts with each share of the total (1 decimal)."""
    return weekend_from(count_by(events, ["is_weekend"]))


def hourly_by_type(events: DataFrame) -> DataFrame:
    """Events per (hour, event type) for the three funnel types."""
    return hourly_by_type_from(count_by(events.filter(F.col("event_type").isin(*STAGES)), ["hour", "event_type"]))


def activity_extremes(events: DataFrame) -> DataFrame:
    """Busiest and quietest hour and weekday with their counts; the lowest key wins a tie."""
    return extremes_from(hourly_activity(events), weekday_activity(events))


def _category_stage(events: DataFrame, kinds=None) -> DataFrame:
    code = F.col("category_code")
    rows = events.filter(code.isNotNull() & (code != F.lit("")))
    if kinds:
        rows = rows.filter(F.col("event_type").isin(*kinds))
    return count_by(rows, ["category_code", "event_type"])


def top_categories(events: DataFrame, event_type: str, n: int = 15, value: str = "events") -> DataFrame:
    """The n categories with most events of ``event_type``; ties go to the lower code."""
    return top_categories_from(_category_stage(events, [event_type]), event_type, n, value)


def top_viewed_categories(events: DataFrame, n: int = 15) -> DataFrame:
    return top_categories(events, "view", n, "views")


def top_purchased_categories(events: DataFrame, n: int = 15) -> DataFrame:
    return top_categories(events, "purchase", n, "purchases")


def top_revenue_categories(events: DataFrame, n: int = 15) -> DataFrame:
    """The n categories with most purchase revenue, summed exactly in decimal."""
    return top_revenue_from(_category_stage(events, ["purchase"]), n)


def category_conversion(events: DataFrame, n: int = 15) -> DataFrame:
    """Stage counts and purchase-to-view rate of the n most viewed categories."""
    return category_conversion_from(_category_stage(events), n)


def brand_conversion(events: DataFrame) -> DataFrame:
    """Stage counts and purchase-to-view rate per brand, most viewed first (ties: brand ascending).

    Brands compare exactly, so 'abc ' and 'abc' stay apart; rows without a
    brand are left out.
    """
    code = F.col("brand")
    counted = count_by(events.filter(code.isNotNull() & (code != F.lit(""))), ["brand", "event_type"])
    per_brand = counted.groupBy("brand").agg(_n("view").alias("views"), _n("cart").alias("carts"), _n("purchase").alias("purchases"))
    return per_brand.withColumn("conversion_pct", percent("purchases", "views")).orderBy(F.col("views").desc(), F.col("brand").asc())


def ordered_session_funnel(events: DataFrame) -> DataFrame:
    """Sessions that view, then cart, then purchase the same product, in that order.

    A product is carted in order when it has a cart at or after its first
    view in the session, and bought in order when it has a purchase at or
    after that cart.  One row per stage: sessions reaching it (for any
    product), share of the previous stage's sessions and of viewing sessions.
    Unlike the count funnel, these rates cannot exceed 100.

    Each step is a pre-aggregate per (session, product) -- map-side partial
    aggregation collapses a hot pair before the shuffle -- joined back to the
    next stage's events on the pair, where adaptive execution splits a
    skewed key.
    """
    keys = ["user_session", "product_id"]
    t = F.col("event_time")
    first_view = events.filter(_is("view")).groupBy(*keys).agg(F.min(t).alias("fv"))
    first_cart = (
        events.filter(_is("cart"))
        .join(first_view, keys)
        .filter(t >= F.col("fv"))
        .groupBy(*keys)
        .agg(F.min(t).alias("fc"))
    )
    bought = events.filter(_is("purchase")).join(first_cart, keys).filter(t >= F.col("fc"))
    spark = events.sparkSession

    def sessions(df: DataFrame):
        return df.agg(F.countDistinct("user_session")).scalar()

    totals = spark.range(1).select(sessions(first_view).alias("v"), sessions(first_cart).alias("c"), sessions(bought).alias("p"))
    v, c, p = F.col("v"), F.col("c"), F.col("p")
    rows = F.array(
        F.struct(F.lit("view").alias("stage"), v.alias("sessions"), F.lit(None).cast("double").alias("pct_of_previous"), F.when(v != 0, F.lit(100.0)).alias("pct_of_viewing")),
        F.struct(F.lit("cart").alias("stage"), c.alias("sessions"), percent(c, v).alias("pct_of_previous"), percent(c, v).alias("pct_of_viewing")),
        F.struct(F.lit("purchase").alias("stage"), p.alias("sessions"), percent(p, c).alias("pct_of_previous"), percent(p, v).alias("pct_of_viewing")),
    )
    return totals.select(F.inline(rows))


def repeat_buyers(events: DataFrame) -> DataFrame:
    """Per calendar month: users who purchase, users who purchase in two or more sessions, and their share.

    Purchases are first reduced to distinct (month, user, session) triples, so
    a user with many purchases in one session counts once there and a heavy
    user's rows collapse before the per-user count.
    """
    month = F.trunc(F.to_date("event_time"), "month").alias("month")
    triples = events.filter(_is("purchase")).select(month, "user_id", "user_session").distinct()
    per_user = triples.groupBy("month", "user_id").agg(F.count(F.lit(1)).alias("sessions"))
    return (
        per_user.groupBy("month")
        .agg(F.count(F.lit(1)).alias("purchasing_users"), F.count_if(F.col("sessions") >= 2).alias("repeat_buyers"))
        .withColumn("repeat_share_pct", percent("repeat_buyers", "purchasing_users"))
        .orderBy("month")
    )


def with_price_band(events: DataFrame, edges=PRICE_BAND_EDGES, labels=PRICE_BAND_LABELS) -> DataFrame:
    """Adds band_order and band; negative, NaN and NULL prices get no band."""
    ordinal, label = left_closed_bin("price", edges, labels)
    return events.withColumn("band_order", ordinal).withColumn("band", label)


def _band_stage(events: DataFrame, edges, labels) -> DataFrame:
    banded = with_price_band(events, edges, labels).filter(F.col("band_order").isNotNull())
    return count_by(banded, ["band_order", "band", "event_type"])


def price_band_counts(events: DataFrame, edges=PRICE_BAND_EDGES, labels=PRICE_BAND_LABELS) -> DataFrame:
    """Events per observed price band, in band order."""
    return band_counts_from(_band_stage(events, edges, labels))


def price_band_conversion(events: DataFrame, edges=PRICE_BAND_EDGES, labels=PRICE_BAND_LABELS) -> DataFrame:
    """Stage counts and purchase-to-view rate per observed price band, in band order."""
    return band_conversion_from(_band_stage(events, edges, labels))


def price_band_extremes(conversion: DataFrame) -> DataFrame:
    """Best and worst band by the rounded rate; the lower band wins a tie, bands without a rate are skipped."""
    rated = conversion.filter(F.col("conversion_pct").isNotNull())
    band = F.struct("band", "band_order", "conversion_pct")
    rate, order = F.col("conversion_pct"), F.col("band_order")
    picked = rated.agg(
        F.min_by(band, F.struct(-rate, order)).alias("best"),
        F.min_by(band, F.struct(rate, order)).alias("worst"),
    )
    rows = F.array(
        F.struct(F.lit("best").alias("which"), F.col("best").alias("b")),
        F.struct(F.lit("worst").alias("which"), F.col("worst").alias("b")),
    )
    return (
        picked.select(F.inline(rows))
        .filter(F.col("b").isNotNull())
        .select("which", F.col("b.band").alias("band"), F.col("b.band_order").alias("band_order"), F.col("b.conversion_pct").alias("conversion_pct"))
    )


def dataset_overview(events: DataFrame) -> DataFrame:
    """Events, and exact distinct users, sessions and non-empty categories."""
    code = F.col("category_code")
    return events.agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("user_session").alias("sessions"),
        F.countDistinct(F.when(code != F.lit(""), code)).alias("categories"),
    )


# Relative standard deviation asked of HyperLogLog++: 1% keeps a 5% error bound
# more than four deviations away.
APPROX_RSD = 0.01


def approx_dataset_overview(events: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Exact event count with HyperLogLog++ estimates of distinct users, sessions and categories."""
    code = F.col("category_code")
    return events.agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_id", rsd).alias("users_estimate"),
        F.approx_count_distinct("user_session", rsd).alias("sessions_estimate"),
        F.approx_count_distinct(F.when(code != F.lit(""), code), rsd).alias("categories_estimate"),
    )


def daily_funnel(events: DataFrame) -> DataFrame:
    """Stage counts, all events and view-to-purchase rate per calendar date."""
    return daily_funnel_from(count_by(events.withColumn("event_date", F.to_date("event_time")), ["event_date", "event_type"]))


def approx_daily_active_users(events: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Events and estimated distinct users and sessions per calendar date."""
    return events.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_id", rsd).alias("users_estimate"),
        F.approx_count_distinct("user_session", rsd).alias("sessions_estimate"),
    )


def study_tables(study: DataFrame, n: int = 15) -> dict[str, DataFrame]:
    """Every count-based table of the behaviour study, finished from one :func:`study_counts` result."""
    hourly = hourly_from(counts_of(study, "hour"))
    weekday = weekday_from(counts_of(study, "weekday"))
    category_stage = counts_of(study, "category_stage")
    conversion = band_conversion_from(counts_of(study, "band_stage"))
    return {
        "event_funnel": funnel_from(counts_of(study, "stage")),
        "daily_funnel": daily_funnel_from(counts_of(study, "date_stage")),
        "hourly_activity": hourly,
        "weekday_activity": weekday,
        "weekend_split": weekend_from(counts_of(study, "weekend")),
        "hourly_by_type": hourly_by_type_from(counts_of(study, "hour_stage")),
        "activity_extremes": extremes_from(hourly, weekday),
        "top_viewed_categories": top_categories_from(category_stage, "view", n, "views"),
        "top_purchased_categories": top_categories_from(category_stage, "purchase", n, "purchases"),
        "top_revenue_categories": top_revenue_from(category_stage, n),
        "category_conversion": category_conversion_from(category_stage, n),
        "price_band_counts": band_counts_from(counts_of(study, "band_stage")),
        "price_band_conversion": conversion,
        "price_band_extremes": price_band_extremes(conversion),
    }
