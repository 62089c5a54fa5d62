"""Products seen together in the same sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Products of a session that are paired in one row; longer sessions are cut into blocks.
BLOCK_PRODUCTS = 500


def product_pairs(held: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """How many sessions hold both products of a pair: a, b (the larger id) and sessions_together.

    ``held`` has distinct (user_session, product_id).  A session of up to ``block_products`` products is paired within its
    row.  The products of a longer one are dealt to blocks, and every two blocks are paired in a row of
    their own, so that no task has a whole long session.
    """
    sizes = held.groupBy("user_session").agg(F.ceil(F.count("*") / block_products).cast("int").alias("blocks"))
    sized = held.join(sizes, "user_session").withColumn("block", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))
    blocks = sized.groupBy("user_session", "blocks", "block").agg(F.collect_list("product_id").alias("own"))
    short = blocks.filter("blocks = 1").select("own", F.col("own").alias("others"), F.lit(True).alias("same"))
    long = blocks.filter("blocks > 1")
    partners = long.select("user_session", F.col("block").alias("partner"), F.col("own").alias("others"))
    met = long.withColumn("partner", F.explode(F.sequence("block", F.col("blocks") - 1))).join(partners, ["user_session", "partner"])
    paired = short.unionByName(met.select("own", "others", (F.col("block") == F.col("partner")).alias("same")))
    each = paired.select(F.explode("own").alias("x"), "others", "same").select("x", F.explode("others").alias("y"), "same")
    each = each.filter("not same or x < y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    return each.groupBy("a", "b").agg(F.count("*").alias("sessions_together"))


def related_products(events: DataFrame, n: int = 10, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """For every product of the cleaned ``events``, the ``n`` products most often seen in the same sessions.

    Among equals, products of fewer sessions come first, then those of smaller id.
    """
    held = events.select("user_session", "product_id").distinct()
    sessions = held.groupBy("product_id").agg(F.count("*").alias("sessions"))
    total = events.agg(F.count_distinct("user_session")).scalar()
    pairs = product_pairs(held, block_products)

    def of(side: str) -> DataFrame:
        return sessions.select(F.col("product_id").alias(side), F.col("sessions").alias(f"{side}_sessions"))

    counted = pairs.join(of("a"), "a").join(of("b"), "b")

    def directed(one: str, other: str) -> Column:
        names = ("product_id", "related_product_id", "own", "other")
        return F.struct(*[F.col(c).alias(name) for c, name in zip((one, other, f"{one}_sessions", f"{other}_sessions"), names)])

    both = counted.select("sessions_together", F.explode(F.array(directed("a", "b"), directed("b", "a"))).alias("p")).select("sessions_together", "p.*")
    order = Window.partitionBy("product_id").orderBy(F.desc("sessions_together"), "other", "related_product_id")
    kept = both.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    return kept.select(
        "product_id",
        "rank",
        "related_product_id",
        "sessions_together",
        (F.col("sessions_together") / F.col("own")).alias("confidence"),
        (F.col("sessions_together").cast("double") * total / (F.col("own").cast("double") * F.col("other"))).alias("lift"),
    )
