"""Jobs over the clickstream: preparation, session features and the behaviour study.

Each job takes a session and the folder holding the input tables and
returns a DataFrame.  Jobs that the rest of the system reads from
(``event_preprocessing``, ``session_features``, ``purchase_records``) also
store their tables under the session's output folder and return the stored
copy.  The ``*_SQL`` constants state the same results in DuckDB SQL over the
raw tables; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import table_path
from shoplens.operators import behaviour as B
from shoplens.operators.cleaning import clean_events, purchase_records as purchase_rows
from shoplens.operators.profiling import describe_features, null_profile
from shoplens.operators.sessions import session_features as session_rows
from shoplens.schemas import SESSION_FEATURES
from shoplens.sources.sinks import build_once, source_version, write_table
from shoplens.sources.tables import read_shop_events, table_file

PREPARED_COLUMNS = [
    "event_time", "event_type", "product_id", "category_id", "category_code", "brand", "price",
    "user_id", "user_session", "day", "hour", "weekday", "is_weekend", "at_night", "during_the_day",
]
PREPARED_SCHEMA = (
    "event_time timestamp_ntz, event_type string, product_id long, category_id long, category_code string, brand string, price double, "
    "user_id long, user_session string, day int, hour int, weekday int, is_weekend boolean, at_night boolean, during_the_day boolean, event_date date"
)


def events_version(spark: SparkSession, data_dir: str) -> str:
    """Changes whenever the files of the clickstream do."""
    return source_version(spark, table_file(data_dir, "shop_events"))


def dated_events(raw: DataFrame) -> DataFrame:
    """Cleaned events with their date, laid out for a table partitioned by it.

    The raw rows are exchanged once, in ranges of time.  Copies of a row meet in one task, which removes them
    without a second exchange, and a task holds few dates, so each date gets few files.  Session and product
    split the rows of a busy moment.
    """
    by_time = raw.repartitionByRange("event_time", "user_session", "product_id")
    return clean_events(by_time).withColumn("event_date", F.to_date("event_time"))


def cleaned_events(spark: SparkSession, data_dir: str, version: str | None = None) -> DataFrame:
    """Cleaned events of the input folder (see :func:`shoplens.operators.cleaning.clean_events`).

    The clickstream is cleaned once into the prepared event table, which all
    jobs read; it is built anew when the input files change.  The table is
    partitioned by event date for pruning.
    ``version`` spares looking at the input files again where the caller knows it.
    """

    def build() -> DataFrame:
        return dated_events(read_shop_events(spark, data_dir))

    version = version or events_version(spark, data_dir)
    table = build_once(spark, table_path(spark, data_dir, "prepared_events"), version, build, PREPARED_SCHEMA, ["event_date"])
    return table.select(*PREPARED_COLUMNS)


def event_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw clickstream and store the prepared events, purchase records and session features."""
    version = events_version(spark, data_dir)
    purchase_records(spark, data_dir, version)
    session_features(spark, data_dir, version)
    return cleaned_events(spark, data_dir, version)


def stored_from_events(spark: SparkSession, data_dir: str, name: str, derive: Callable[[DataFrame], DataFrame], version: str | None) -> DataFrame:
    """Table ``name``, derived from the cleaned events once for each state of the input."""
    version = version or events_version(spark, data_dir)
    return build_once(spark, table_path(spark, data_dir, name), version, lambda: derive(cleaned_events(spark, data_dir, version)))


def session_features(spark: SparkSession, data_dir: str, version: str | None = None) -> DataFrame:
    """One feature row per session, stored as the session feature table."""
    return stored_from_events(spark, data_dir, "session_features", session_rows, version)


def purchase_records(spark: SparkSession, data_dir: str, version: str | None = None) -> DataFrame:
    """Cleaned purchases ordered by session, stored as the purchase record table."""
    return stored_from_events(spark, data_dir, "purchase_records", purchase_rows, version).orderBy("user_session")


def null_profile_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, and type and missing values per column, of the raw clickstream."""
    return null_profile(read_shop_events(spark, data_dir))


def describe_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, extremes and exact quartiles of the seven session clustering features."""
    return describe_features(session_features(spark, data_dir), SESSION_FEATURES)


def approx_session_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same summary with approximate quartiles, in bounded memory for very large session tables."""
    return describe_features(session_features(spark, data_dir), SESSION_FEATURES, approximate=True)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned events with exact distinct users, sessions and non-empty categories."""
    return B.dataset_overview(cleaned_events(spark, data_dir))


def approx_dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned events with HyperLogLog estimates of distinct users, sessions and categories."""
    return B.approx_dataset_overview(cleaned_events(spark, data_dir))


def event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """View, cart and purchase counts of the cleaned events with their rates (a ratio of counts)."""
    return B.event_funnel(cleaned_events(spark, data_dir))


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage counts and view-to-purchase rate per calendar date."""
    return B.daily_funnel(cleaned_events(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and estimated distinct users and sessions per calendar date."""
    return B.approx_daily_active_users(cleaned_events(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned events per observed hour of day."""
    return B.hourly_activity(cleaned_events(spark, data_dir))


def weekday_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned events per observed weekday, with the day's name."""
    return B.weekday_activity(cleaned_events(spark, data_dir))


def weekend_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday and weekend event counts with their shares."""
    return B.weekend_split(cleaned_events(spark, data_dir))


def hourly_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned events per hour for each funnel event type."""
    return B.hourly_by_type(cleaned_events(spark, data_dir))


def activity_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest and quietest hour and weekday."""
    return B.activity_extremes(cleaned_events(spark, data_dir))


def top_viewed_categories(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The n most viewed categories."""
    return B.top_viewed_categories(cleaned_events(spark, data_dir), n)


def top_purchased_categories(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The n most purchased categories."""
    return B.top_purchased_categories(cleaned_events(spark, data_dir), n)


def top_revenue_categories(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The n categories with most purchase revenue (exact decimal sums)."""
    return B.top_revenue_categories(cleaned_events(spark, data_dir), n)


def category_conversion(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """Stage counts and purchase-to-view rate of the n most viewed categories."""
    return B.category_conversion(cleaned_events(spark, data_dir), n)


def price_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned events per price band."""
    return B.price_band_counts(cleaned_events(spark, data_dir))


def price_band_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage counts and purchase-to-view rate per price band."""
    return B.price_band_conversion(cleaned_events(spark, data_dir))


def price_band_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and worst converting price bands."""
    return B.price_band_extremes(B.price_band_conversion(cleaned_events(spark, data_dir)))


def brand_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """View, cart and purchase counts and purchase-to-view rate per brand."""
    return B.brand_conversion(cleaned_events(spark, data_dir))


def ordered_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions reaching view, then cart, then purchase of the same product, in order."""
    return B.ordered_session_funnel(cleaned_events(spark, data_dir))


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchasing users, users buying in two or more sessions, and their share, per calendar month."""
    return B.repeat_buyers(cleaned_events(spark, data_dir))


def behaviour_tables(spark: SparkSession, data_dir: str, events: DataFrame, n: int = 15) -> dict[str, DataFrame]:
    """Every table of the behaviour study, keyed by name.

    The count-based tables share one grouping-sets aggregate over the events,
    stored once; only the exact distinct counts of the overview scan again.
    """
    study = write_table(B.study_counts(events), table_path(spark, data_dir, "behaviour/study_counts"))
    return {**B.study_tables(study, n), "dataset_overview": B.dataset_overview(events)}


def long_form(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """Melt one result table into (analysis, item, metric, value) rows."""
    numeric = [f.name for f in df.schema.fields if f.name not in keys and f.dataType.typeName() in ("long", "integer", "double")]
    item = F.concat_ws(" / ", *[F.col(k).cast("string") for k in keys]) if keys else F.lit("")
    base = df.select(item.alias("item"), *[F.col(c).cast("double").alias(c) for c in numeric])
    return base.unpivot(["item"], numeric, "metric", "value").select(F.lit(name).alias("analysis"), "item", "metric", "value")


STUDY_KEYS = {
    "event_funnel": ["stage"],
    "daily_funnel": ["event_date"],
    "hourly_activity": ["hour"],
    "weekday_activity": ["day_name"],
    "weekend_split": ["period"],
    "hourly_by_type": ["hour", "event_type"],
    "activity_extremes": ["dimension"],
    "top_viewed_categories": ["category_code"],
    "top_purchased_categories": ["category_code"],
    "top_revenue_categories": ["category_code"],
    "category_conversion": ["category_code"],
    "price_band_counts": ["band"],
    "price_band_conversion": ["band"],
    "price_band_extremes": ["which", "band"],
    "dataset_overview": [],
}


def behavior_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The behaviour study: clean once, count once, store every table in one long-form table."""
    prepared = cleaned_events(spark, data_dir)
    parts = [long_form(name, table, STUDY_KEYS[name]) for name, table in behaviour_tables(spark, data_dir, prepared).items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return write_table(out, table_path(spark, data_dir, "behaviour/study"))


# DuckDB statement of the cleaned event table, shared by the DuckDB statements below.
CLEANED_EVENTS_SQL = """
WITH kept AS (
  SELECT DISTINCT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
  FROM shop_events
  WHERE event_time IS NOT NULL AND event_time <> '' AND event_type IS NOT NULL AND event_type <> ''
    AND product_id IS NOT NULL AND category_id IS NOT NULL
    AND category_code IS NOT NULL AND category_code <> '' AND brand IS NOT NULL AND brand <> ''
    AND price IS NOT NULL AND user_id IS NOT NULL AND user_session IS NOT NULL AND user_session <> ''
), parsed AS (
  SELECT TRY_CAST(trim(replace(event_time, 'UTC', '')) AS TIMESTAMP) AS event_time,
         event_type, product_id, category_id, category_code, brand, price, user_id, user_session
  FROM kept
), events AS (
  SELECT *, CAST(dayofmonth(event_time) AS INTEGER) AS day, CAST(hour(event_time) AS INTEGER) AS hour,
         CAST(isodow(event_time) - 1 AS INTEGER) AS weekday, isodow(event_time) >= 6 AS is_weekend,
         (hour(event_time) <= 6 OR hour(event_time) >= 17) AS at_night,
         (hour(event_time) BETWEEN 7 AND 16) AS during_the_day
  FROM parsed
)"""

EVENT_PREPROCESSING_SQL = CLEANED_EVENTS_SQL + "\nSELECT * FROM events"

SESSION_FEATURES_SQL = CLEANED_EVENTS_SQL + """
SELECT user_session,
       COUNT(*)::BIGINT AS event_count,
       COUNT(DISTINCT product_id)::BIGINT AS unique_products,
       COUNT(*) FILTER (WHERE event_type = 'purchase') > 0 AS has_purchase,
       COUNT(*) FILTER (WHERE event_type = 'cart')::BIGINT AS cart_count,
       COUNT(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchase_count,
       (epoch_us(MAX(event_time)) - epoch_us(MIN(event_time))) / 60000000.0 AS session_duration_min,
       COALESCE(SUM(price::DECIMAL(20,2)) FILTER (WHERE event_type = 'purchase'), 0)::DOUBLE AS purchase_amount,
       COALESCE(MIN(event_time) FILTER (WHERE event_type = 'cart') < MIN(event_time) FILTER (WHERE event_type = 'purchase'), false) AS cart_to_purchase,
       COUNT(DISTINCT category_code)::BIGINT AS unique_categories
FROM events GROUP BY user_session"""

PURCHASE_RECORDS_SQL = CLEANED_EVENTS_SQL + """
SELECT user_id, product_id, category_code, user_session FROM events WHERE event_type = 'purchase'
ORDER BY user_session"""

NULL_PROFILE_EVENTS_SQL = """
SELECT column_name, data_type, rows, missing FROM (
  SELECT 1 AS o, 'event_time' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE event_time IS NULL) AS missing FROM shop_events
  UNION ALL SELECT 2, 'event_type', 'string', COUNT(*), COUNT(*) FILTER (WHERE event_type IS NULL) FROM shop_events
  UNION ALL SELECT 3, 'product_id', 'bigint', COUNT(*), COUNT(*) FILTER (WHERE product_id IS NULL) FROM shop_events
  UNION ALL SELECT 4, 'category_id', 'bigint', COUNT(*), COUNT(*) FILTER (WHERE category_id IS NULL) FROM shop_events
  UNION ALL SELECT 5, 'category_code', 'string', COUNT(*), COUNT(*) FILTER (WHERE category_code IS NULL) FROM shop_events
  UNION ALL SELECT 6, 'brand', 'string', COUNT(*), COUNT(*) FILTER (WHERE brand IS NULL) FROM shop_events
  UNION ALL SELECT 7, 'price', 'double', COUNT(*), COUNT(*) FILTER (WHERE price IS NULL OR isnan(price)) FROM shop_events
  UNION ALL SELECT 8, 'user_id', 'bigint', COUNT(*), COUNT(*) FILTER (WHERE user_id IS NULL) FROM shop_events
  UNION ALL SELECT 9, 'user_session', 'string', COUNT(*), COUNT(*) FILTER (WHERE user_session IS NULL) FROM shop_events
) ORDER BY o"""

DATASET_OVERVIEW_SQL = CLEANED_EVENTS_SQL + """
SELECT COUNT(*)::BIGINT AS events, COUNT(DISTINCT user_id)::BIGINT AS users, COUNT(DISTINCT user_session)::BIGINT AS sessions,
       COUNT(DISTINCT CASE WHEN category_code <> '' THEN category_code END)::BIGINT AS categories FROM events"""

EVENT_FUNNEL_SQL = CLEANED_EVENTS_SQL + """
, c AS (SELECT COUNT(*) FILTER (WHERE event_type = 'view')::BIGINT AS v, COUNT(*) FILTER (WHERE event_type = 'cart')::BIGINT AS ca,
               COUNT(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS p FROM events)
SELECT 'view' AS stage, v AS events, 100.0::DOUBLE AS pct_of_views, NULL::DOUBLE AS pct_of_carts FROM c
UNION ALL SELECT 'cart', ca, CASE WHEN v = 0 THEN 0.0 ELSE round_even(100.0::DOUBLE * ca / v * 100, 0) / 100 END, NULL FROM c
UNION ALL SELECT 'purchase', p, CASE WHEN v = 0 THEN 0.0 ELSE round_even(100.0::DOUBLE * p / v * 100, 0) / 100 END,
                 CASE WHEN ca = 0 THEN NULL ELSE round_even(100.0::DOUBLE * p / ca * 100, 0) / 100 END FROM c"""

DAILY_FUNNEL_SQL = CLEANED_EVENTS_SQL + """
SELECT CAST(event_time AS DATE) AS event_date,
       COUNT(*) FILTER (WHERE event_type = 'view')::BIGINT AS views,
       COUNT(*) FILTER (WHERE event_type = 'cart')::BIGINT AS carts,
       COUNT(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       COUNT(*)::BIGINT AS events,
       CASE WHEN COUNT(*) FILTER (WHERE event_type = 'view') = 0 THEN NULL
            ELSE round_even(100.0::DOUBLE * COUNT(*) FILTER (WHERE event_type = 'purchase') / COUNT(*) FILTER (WHERE event_type = 'view') * 100, 0) / 100 END AS view_to_purchase_pct
FROM events GROUP BY 1"""

HOURLY_ACTIVITY_SQL = CLEANED_EVENTS_SQL + "\nSELECT hour, COUNT(*)::BIGINT AS events FROM events GROUP BY hour"

WEEKDAY_ACTIVITY_SQL = CLEANED_EVENTS_SQL + """
SELECT weekday, ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][weekday + 1] AS day_name,
       COUNT(*)::BIGINT AS events FROM events GROUP BY weekday"""

WEEKEND_SPLIT_SQL = CLEANED_EVENTS_SQL + """
, c AS (SELECT CASE WHEN is_weekend THEN 'weekend' ELSE 'weekday' END AS period, COUNT(*)::BIGINT AS events FROM events GROUP BY 1)
SELECT period, events, round_even(100.0::DOUBLE * events / SUM(events) OVER () * 10, 0) / 10 AS share_pct FROM c"""

HOURLY_BY_TYPE_SQL = CLEANED_EVENTS_SQL + """
SELECT hour, event_type, COUNT(*)::BIGINT AS events FROM events
WHERE event_type IN ('view', 'cart', 'purchase') GROUP BY hour, event_type"""

ACTIVITY_EXTREMES_SQL = CLEANED_EVENTS_SQL + """
, h AS (SELECT hour AS k, COUNT(*)::BIGINT AS n FROM events GROUP BY 1),
  w AS (SELECT weekday AS k, COUNT(*)::BIGINT AS n FROM events GROUP BY 1)
SELECT 'hour' AS dimension, (SELECT k FROM h ORDER BY n DESC, k LIMIT 1)::INTEGER AS busiest, (SELECT MAX(n) FROM h) AS busiest_events,
       (SELECT k FROM h ORDER BY n, k LIMIT 1)::INTEGER AS quietest, (SELECT MIN(n) FROM h) AS quietest_events
UNION ALL
SELECT 'weekday', (SELECT k FROM w ORDER BY n DESC, k LIMIT 1)::INTEGER, (SELECT MAX(n) FROM w),
       (SELECT k FROM w ORDER BY n, k LIMIT 1)::INTEGER, (SELECT MIN(n) FROM w)"""


def _top_category_sql(kind: str, value: str) -> str:
    return CLEANED_EVENTS_SQL + f"""
, c AS (SELECT category_code, COUNT(*)::BIGINT AS {value} FROM events
        WHERE category_code IS NOT NULL AND category_code <> '' AND event_type = '{kind}' GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY {value} DESC, category_code) AS INTEGER) AS rank, category_code, {value}
FROM c ORDER BY {value} DESC, category_code LIMIT 15"""


TOP_VIEWED_CATEGORIES_SQL = _top_category_sql("view", "views")
TOP_PURCHASED_CATEGORIES_SQL = _top_category_sql("purchase", "purchases")

TOP_REVENUE_CATEGORIES_SQL = CLEANED_EVENTS_SQL + """
, c AS (SELECT category_code, SUM(price::DECIMAL(20,2)) AS r FROM events
        WHERE category_code IS NOT NULL AND category_code <> '' AND event_type = 'purchase' GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY r DESC, category_code) AS INTEGER) AS rank, category_code,
       round_even(r::DOUBLE * 100, 0) / 100 AS revenue
FROM c ORDER BY r DESC, category_code LIMIT 15"""

CATEGORY_CONVERSION_SQL = CLEANED_EVENTS_SQL + """
, c AS (SELECT category_code, COUNT(*) FILTER (WHERE event_type = 'view')::BIGINT AS views,
               COUNT(*) FILTER (WHERE event_type = 'cart')::BIGINT AS carts,
               COUNT(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases
        FROM events WHERE category_code IS NOT NULL AND category_code <> '' GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY views DESC, category_code) AS INTEGER) AS rank, category_code, views, carts, purchases,
       CASE WHEN views = 0 THEN NULL ELSE round_even(100.0::DOUBLE * purchases / views * 100, 0) / 100 END AS conversion_pct
FROM c ORDER BY views DESC, category_code LIMIT 15"""

PRICE_BANDS_SQL = CLEANED_EVENTS_SQL + """
, banded AS (
  SELECT *, CASE WHEN price IS NULL OR isnan(price) OR price < 0 THEN NULL
                 WHEN price < 50 THEN 1 WHEN price < 100 THEN 2 WHEN price < 200 THEN 3 WHEN price < 500 THEN 4
                 WHEN price < 1000 THEN 5 WHEN price < 5000 THEN 6 ELSE 7 END::INTEGER AS band_order
  FROM events
), labelled AS (
  SELECT *, ['0-50','50-100','100-200','200-500','500-1000','1000-5000','5000+'][band_order] AS band FROM banded WHERE band_order IS NOT NULL
)"""

PRICE_BAND_COUNTS_SQL = PRICE_BANDS_SQL + """
SELECT band_order, band, COUNT(*)::BIGINT AS events FROM labelled GROUP BY 1, 2 ORDER BY 1"""

PRICE_BAND_CONVERSION_SQL = PRICE_BANDS_SQL + """
SELECT band_order, band, COUNT(*) FILTER (WHERE event_type = 'view')::BIGINT AS views,
       COUNT(*) FILTER (WHERE event_type = 'cart')::BIGINT AS carts,
       COUNT(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       CASE WHEN COUNT(*) FILTER (WHERE event_type = 'view') = 0 THEN NULL
            ELSE round_even(100.0::DOUBLE * COUNT(*) FILTER (WHERE event_type = 'purchase') / COUNT(*) FILTER (WHERE event_type = 'view') * 100, 0) / 100 END AS conversion_pct
FROM labelled GROUP BY 1, 2 ORDER BY 1"""

PRICE_BAND_EXTREMES_SQL = PRICE_BANDS_SQL + """
, conv AS (
  SELECT band_order, band, CASE WHEN COUNT(*) FILTER (WHERE event_type = 'view') = 0 THEN NULL
            ELSE round_even(100.0::DOUBLE * COUNT(*) FILTER (WHERE event_type = 'purchase') / COUNT(*) FILTER (WHERE event_type = 'view') * 100, 0) / 100 END AS conversion_pct
  FROM labelled GROUP BY 1, 2
), rated AS (SELECT * FROM conv WHERE conversion_pct IS NOT NULL)
SELECT * FROM (SELECT 'best' AS which, band, band_order, conversion_pct FROM rated ORDER BY conversion_pct DESC, band_order LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'worst', band, band_order, conversion_pct FROM rated ORDER BY conversion_pct, band_order LIMIT 1)"""

BRAND_CONVERSION_SQL = CLEANED_EVENTS_SQL + """
SELECT brand, COUNT(*) FILTER (WHERE event_type = 'view')::BIGINT AS views,
       COUNT(*) FILTER (WHERE event_type = 'cart')::BIGINT AS carts,
       COUNT(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       CASE WHEN COUNT(*) FILTER (WHERE event_type = 'view') = 0 THEN NULL
            ELSE round_even(100.0::DOUBLE * COUNT(*) FILTER (WHERE event_type = 'purchase') / COUNT(*) FILTER (WHERE event_type = 'view') * 100, 0) / 100 END AS conversion_pct
FROM events WHERE brand IS NOT NULL AND brand <> '' GROUP BY brand ORDER BY views DESC, brand"""

REPEAT_BUYERS_SQL = CLEANED_EVENTS_SQL + """
, t AS (SELECT DISTINCT CAST(date_trunc('month', event_time) AS DATE) AS month, user_id, user_session FROM events WHERE event_type = 'purchase'),
u AS (SELECT month, user_id, COUNT(*) AS sessions FROM t GROUP BY 1, 2)
SELECT month, COUNT(*)::BIGINT AS purchasing_users, COUNT(*) FILTER (WHERE sessions >= 2)::BIGINT AS repeat_buyers,
       round_even(100.0::DOUBLE * COUNT(*) FILTER (WHERE sessions >= 2) / COUNT(*) * 100, 0) / 100 AS repeat_share_pct
FROM u GROUP BY month ORDER BY month"""

_FEATURE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS feature, {i} AS o, CASE WHEN {name} IS NULL OR isnan({name}::DOUBLE) OR isinf({name}::DOUBLE) "
    f"THEN 0.0 ELSE {name}::DOUBLE END AS x FROM sf"
    for i, name in enumerate(SESSION_FEATURES)
)

DESCRIBE_SESSION_FEATURES_SQL = f"""
WITH sf AS ({SESSION_FEATURES_SQL}), f AS ({_FEATURE_ROWS_SQL})
SELECT feature, COUNT(*)::BIGINT AS count, AVG(x) AS mean, STDDEV_SAMP(x) AS std, MIN(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, MAX(x) AS max
FROM f GROUP BY feature, o ORDER BY o"""
