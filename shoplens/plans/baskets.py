"""Jobs that mine category association rules from session and order baskets.

``basket_rule_mining`` is the full path: baskets from the raw clickstream,
frequent itemsets, rules with all twelve measures.  Each stage is stored once for
each state of the input, so the other jobs read baskets, itemsets and rules instead of mining again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import table_path
from shoplens.operators import baskets as A
from shoplens.operators.cleaning import parse_event_time
from shoplens.operators.related import related_products as related
from shoplens.plans.events import CLEANED_EVENTS_SQL, cleaned_events, events_version, purchase_records
from shoplens.sources.sinks import build_once, source_version
from shoplens.sources.tables import read_order_lines, read_shop_events, table_file

MIN_SUPPORT = 0.01


def session_baskets(spark: SparkSession, data_dir: str, version: str | None = None) -> DataFrame:
    """Distinct categories per session with two or more, stored as the basket table once for each state of the input."""
    path = table_path(spark, data_dir, "session_baskets")
    return build_once(spark, path, version or events_version(spark, data_dir), lambda: A.session_baskets(read_shop_events(spark, data_dir)))


@dataclass
class Mined:
    """Number of baskets, and the stored itemsets and rules (with their counts) mined from them."""

    baskets: int
    itemsets: DataFrame
    rules: DataFrame


def mine(spark: SparkSession, data_dir: str, baskets: DataFrame, prefix: str, min_support: float, version: str) -> Mined:
    """Mine stored ``baskets`` once for each ``version`` of them and each support; later calls read the stored tables."""
    n, version = baskets.count(), f"{version}, support {min_support}"

    def table(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return build_once(spark, table_path(spark, data_dir, f"{prefix}_{name}"), version, build)

    itemsets = table("itemsets", lambda: A.frequent_itemsets(baskets, min_support, n_baskets=n))
    return Mined(n, itemsets, table("rules", lambda: A.by_strength(A.rules_with_counts(itemsets, n))))


def mined_sessions(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> Mined:
    """Itemsets and rules of the session baskets."""
    version = events_version(spark, data_dir)
    return mine(spark, data_dir, session_baskets(spark, data_dir, version), "session", min_support, version)


def basket_item_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form basket x item incidence with each item's position in the sorted vocabulary."""
    return A.basket_item_incidence(session_baskets(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Every category set in at least ``min_support`` of the session baskets, stored."""
    return A.by_support(mined_sessions(spark, data_dir, min_support).itemsets)


def session_rules(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Stored session rules with their counts."""
    return mined_sessions(spark, data_dir, min_support).rules


def basket_rule_mining(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Baskets, itemsets and rules of the clickstream, all stored; returns the rule table, highest lift first."""
    return A.by_strength(session_rules(spark, data_dir, min_support)).select(*A.RULE_COLUMNS)


def top_rules(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n session rules with the highest exact lift."""
    return A.top_rules(session_rules(spark, data_dir), n)


def filter_rules(spark: SparkSession, data_dir: str, min_confidence: float = 0.5, pattern: str | None = None) -> DataFrame:
    """Session rules above a confidence floor, optionally matching a pattern on either side."""
    return A.filter_rules(session_rules(spark, data_dir), min_confidence, pattern)


def rule_graph(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Edges between the two sides of the n strongest session rules, weighted by lift."""
    return A.rule_graph(A.top_rules(session_rules(spark, data_dir), n))


def mining_summary(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Counts along the mining path: raw and categorised rows, baskets, items, itemsets, rules."""
    mined = mined_sessions(spark, data_dir, min_support)
    return A.mining_summary(read_shop_events(spark, data_dir), session_baskets(spark, data_dir), mined.itemsets, mined.rules, min_support)


def coupon_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every buyer, the categories that session rules link to earlier purchases and that were not bought yet."""
    return A.coupon_targets(purchase_records(spark, data_dir), session_rules(spark, data_dir))


def rule_holdout_check(spark: SparkSession, data_dir: str, days: int = 7, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Rules mined from all but the last ``days`` dates, with their measures over the baskets of those last days.

    A basket belongs to the date of its earliest event.
    """
    version = events_version(spark, data_dir)

    def build() -> DataFrame:
        events = parse_event_time(read_shop_events(spark, data_dir))
        return A.session_baskets(events, extra=[F.to_date(F.min("event_time")).alias("basket_date")])

    dated = build_once(spark, table_path(spark, data_dir, "dated_session_baskets"), version, build)
    latest = dated.agg(F.max("basket_date")).first()[0]
    later = F.coalesce(F.col("basket_date") > F.date_sub(F.lit(latest).cast("date"), days), F.lit(False))
    mined = mine(spark, data_dir, dated.filter(~later), "earlier_session", min_support, f"{version}, without {days} days")
    return A.check_rules(mined.rules, dated.filter(later))


def order_baskets(spark: SparkSession, data_dir: str, version: str | None = None) -> DataFrame:
    """Categories of each order in line order, repeats kept, stored as the order basket table."""
    version = version or source_version(spark, table_file(data_dir, "order_lines"))
    return build_once(spark, table_path(spark, data_dir, "order_baskets"), version, lambda: A.order_baskets(read_order_lines(spark, data_dir)))


def order_basket_rules(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Rules between categories bought in the same order (distinct categories, two or more)."""
    version = source_version(spark, table_file(data_dir, "order_lines"))
    build = lambda: A.distinct_baskets(order_baskets(spark, data_dir, version))
    baskets = build_once(spark, table_path(spark, data_dir, "order_distinct_baskets"), version, build)
    return A.by_strength(mine(spark, data_dir, baskets, "order", min_support, version).rules).select(*A.RULE_COLUMNS)


def related_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For every product, the n products most often seen in the same sessions."""
    return related(cleaned_events(spark, data_dir), n)


SESSION_BASKETS_SQL = """
SELECT user_session, list_sort(list(DISTINCT category_code)) AS items, CAST(COUNT(DISTINCT category_code) AS INTEGER) AS item_count
FROM shop_events WHERE user_session IS NOT NULL AND category_code IS NOT NULL AND category_code <> ''
GROUP BY user_session HAVING COUNT(DISTINCT category_code) >= 2"""

BASKET_ITEM_INCIDENCE_SQL = f"""
WITH b AS ({SESSION_BASKETS_SQL}), p AS (SELECT user_session, unnest(items) AS item FROM b),
v AS (SELECT item, CAST(ROW_NUMBER() OVER (ORDER BY item) - 1 AS INTEGER) AS item_index FROM (SELECT DISTINCT item FROM p))
SELECT p.user_session, p.item, v.item_index FROM p JOIN v USING (item)"""

ORDER_BASKETS_SQL = """
SELECT order_id, list(product_category ORDER BY line_id) AS items, CAST(COUNT(*) AS INTEGER) AS item_count
FROM order_lines GROUP BY order_id"""

RELATED_PRODUCTS_SQL = f"""
{CLEANED_EVENTS_SQL},
held AS (SELECT DISTINCT user_session, product_id FROM events),
counted AS (SELECT product_id, count(*) AS sessions FROM held GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS related_product_id, count(*) AS sessions_together
  FROM held a JOIN held b ON a.user_session = b.user_session AND a.product_id <> b.product_id GROUP BY ALL),
ranked AS (
  SELECT p.*, x.sessions AS own, y.sessions AS other,
    row_number() OVER (PARTITION BY p.product_id ORDER BY sessions_together DESC, y.sessions, p.related_product_id) AS rank
  FROM pairs p JOIN counted x ON x.product_id = p.product_id JOIN counted y ON y.product_id = p.related_product_id)
SELECT product_id, CAST(rank AS INTEGER) AS rank, related_product_id, sessions_together, sessions_together / own AS confidence,
  sessions_together / own / (other / (SELECT count(DISTINCT user_session) FROM events)) AS lift
FROM ranked WHERE rank <= 10"""
