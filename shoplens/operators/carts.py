"""Products left in the cart: carts of a user and product that no purchase of the same two follows.

A history holds the last purchase and the carts after it.  Histories of different parts of the events can be merged in
any order, so late events, carts or purchases, need no special care.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CART_KEYS = ["user_id", "product_id"]


def merged_histories(histories: DataFrame) -> DataFrame:
    """One history per user and product; a purchase closes the carts of its own second, too."""
    merged = histories.groupBy(*CART_KEYS).agg(F.max("purchased_at").alias("purchased_at"), F.flatten(F.collect_list("carts")).alias("carts"))
    is_open = lambda cart: F.col("purchased_at").isNull() | (cart["at"] > F.col("purchased_at"))
    return merged.withColumn("carts", F.filter("carts", is_open))


def cart_histories(events: DataFrame) -> DataFrame:
    """Histories of cleaned events: user_id, product_id, purchased_at, and carts with their second, highest price and number."""
    seconds = events.groupBy(*CART_KEYS, "event_time").agg(
        F.count_if(F.col("event_type") == "cart").alias("events"),
        F.max(F.when(F.col("event_type") == "cart", F.col("price"))).alias("price"),
        F.max(F.when(F.col("event_type") == "purchase", F.col("event_time"))).alias("purchased_at"),
    )
    cart = F.struct(F.col("event_time").alias("at"), "price", "events")
    return merged_histories(seconds.select(*CART_KEYS, "purchased_at", F.when(F.col("events") > 0, F.array(cart)).otherwise(F.array()).alias("carts")))


def open_carts(histories: DataFrame) -> DataFrame:
    """The carts left open: when the latest was filled, how many there are, and the price then."""
    latest = F.array_max("carts")
    number = F.aggregate("carts", F.lit(0).cast("long"), lambda total, cart: total + cart["events"])
    return histories.filter(F.size("carts") > 0).select(*CART_KEYS, latest["at"].alias("carted_at"), number.alias("carts"), latest["price"].alias("price"))
