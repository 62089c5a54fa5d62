"""One behaviour feature row per session.

All ten columns come from a single ``groupBy(user_session).agg``: one
shuffle, with map-side partial aggregation, so a session holding a large
share of the rows reaches its reducer as one partial row per map task.
The distinct-product and distinct-category sets are bounded by the catalogue,
not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exprs import exact_money_sum
from shoplens.sources.tables import require_columns

MICROS_PER_MINUTE = 60_000_000.0


def session_feature_aggregates() -> list[Column]:
    t = F.col("event_time")
    kind = F.col("event_type")
    is_cart = kind == F.lit("cart")
    is_purchase = kind == F.lit("purchase")
    first_cart = F.min(F.when(is_cart, t))
    first_purchase = F.min(F.when(is_purchase, t))
    return [
        F.count(F.lit(1)).alias("event_count"),
        F.size(F.collect_set("product_id")).cast("long").alias("unique_products"),
        (F.count_if(is_purchase) > 0).alias("has_purchase"),
        F.count_if(is_cart).alias("cart_count"),
        F.count_if(is_purchase).alias("purchase_count"),
        (F.timestamp_diff("MICROSECOND", F.min(t), F.max(t)) / F.lit(MICROS_PER_MINUTE)).alias("session_duration_min"),
        F.coalesce(exact_money_sum(F.when(is_purchase, F.col("price"))).cast("double"), F.lit(0.0)).alias("purchase_amount"),
        F.coalesce(first_cart < first_purchase, F.lit(False)).alias("cart_to_purchase"),
        F.size(F.collect_set("category_code")).cast("long").alias("unique_categories"),
    ]


def session_features(events: DataFrame) -> DataFrame:
    """Counts, distinct products and categories, duration, spend and cart-before-purchase per session.

    ``cart_to_purchase`` is true when some cart is strictly earlier than the
    session's first purchase, for any product; a cart at the same instant
    does not count.
    """
    require_columns(events, ["user_session", "event_time", "event_type", "product_id", "price", "category_code"], "session_features")
    return events.groupBy("user_session").agg(*session_feature_aggregates())
