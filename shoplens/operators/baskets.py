"""Baskets, frequent itemsets and association rules.

Baskets are built with one grouped aggregate.  Frequent itemsets come from
MLlib's parallel FP-Growth, which yields the same sets as Apriori.  Its
threshold is applied to an exact minimum count worked out in rational
arithmetic, so a set in exactly ``min_support * N`` baskets is never lost
to float rounding.

Rules are generated here rather than by ``FPGrowthModel.associationRules``,
which only produces one-item consequents: every frequent itemset of m items
is split into its 2^m - 2 (antecedent, consequent) pairs with a bit mask,
and the two sides are joined back to the itemset table for their counts.
The measures follow from the three counts and N.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.exprs import join_dictionary
from shoplens.operators.cleaning import categorized
from shoplens.operators.ranking import sorted_positions

ITEMSET_SCHEMA = T.StructType(
    [
        T.StructField("itemsets", T.ArrayType(T.StringType())),
        T.StructField("length", T.IntegerType()),
        T.StructField("basket_count", T.LongType()),
        T.StructField("support", T.DoubleType()),
    ]
)

RULE_COLUMNS = [
    "antecedents",
    "consequents",
    "antecedent_support",
    "consequent_support",
    "support",
    "confidence",
    "lift",
    "representativity",
    "leverage",
    "conviction",
    "zhangs_metric",
    "jaccard",
    "certainty",
    "kulczynski",
    "antecedents_str",
    "consequents_str",
]

# Rule sides are split with a bit mask in a 64-bit integer.
MAX_ITEMSET_LENGTH = 62


def session_baskets(raw_events: DataFrame, min_items: int = 2, extra: Sequence[Column] = ()) -> DataFrame:
    """Distinct categories of each session, over raw events of every type.

    Rows without a session or a category are left out; sessions touching
    fewer than ``min_items`` categories are dropped.  The number of rows is
    the support denominator N.  ``extra`` adds further aggregates of the rows
    that form a basket.
    """
    rows = categorized(raw_events).filter(F.col("user_session").isNotNull())
    return (
        rows.groupBy("user_session")
        .agg(F.array_sort(F.collect_set("category_code")).alias("items"), *extra)
        .withColumn("item_count", F.size("items"))
        .filter(F.col("item_count") >= min_items)
    )


def basket_item_incidence(baskets: DataFrame, key: str = "user_session") -> DataFrame:
    """Long-form basket x item incidence with each item's position in the sorted vocabulary."""
    pairs = baskets.select(key, F.explode("items").alias("item"))
    vocabulary = sorted_positions(pairs.select("item").distinct(), "item", "item_index")
    vocabulary = vocabulary.withColumn("item_index", F.col("item_index").cast("int"))
    return join_dictionary(pairs, vocabulary, "item").select(key, "item", "item_index")


def basket_matrix(incidence: DataFrame, vocabulary: list[str], key: str = "user_session") -> DataFrame:
    """Wide basket x item boolean table over a given item vocabulary (one column per item).

    The vocabulary is passed in, so the number of columns is fixed by the
    caller rather than by the data; items outside it are ignored.
    """
    wide = incidence.groupBy(key).pivot("item", list(vocabulary)).agg(F.count(F.lit(1)))
    return wide.select(key, *[F.coalesce(F.col(f"`{v}`") > 0, F.lit(False)).alias(v) for v in vocabulary])


def minimum_count(min_support: float, n_baskets: int) -> int:
    """Smallest basket count that reaches ``min_support`` of N, decided in exact arithmetic."""
    return max(1, math.ceil(Fraction(str(min_support)) * n_baskets))


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.01, n_baskets: int | None = None, partitions: int | None = None) -> DataFrame:
    """Every itemset, of any size, contained in at least ``min_support`` of the baskets.

    ``baskets.items`` must hold distinct items.  Rows are ordered by support,
    highest first, then by length and items.
    """
    spark = baskets.sparkSession
    n = baskets.count() if n_baskets is None else n_baskets
    if n == 0:
        return spark.createDataFrame([], ITEMSET_SCHEMA)
    m = minimum_count(min_support, n)
    if m > n:
        return spark.createDataFrame([], ITEMSET_SCHEMA)
    growth = FPGrowth(itemsCol="items", minSupport=(m - 0.5) / n, minConfidence=1.0)
    if partitions:
        growth = growth.setNumPartitions(partitions)
    model = growth.fit(baskets.select("items"))
    found = model.freqItemsets
    return (
        found.filter(F.col("freq") >= m)
        .select(
            F.array_sort("items").alias("itemsets"),
            F.size("items").alias("length"),
            F.col("freq").cast("long").alias("basket_count"),
            (F.col("freq") / F.lit(float(n))).alias("support"),
        )
        .orderBy(F.col("basket_count").desc(), "length", "itemsets")
    )


def rules_with_counts(itemsets: DataFrame, n_baskets: int, min_lift: float = 1.0) -> DataFrame:
    """All rules A -> C of the frequent itemsets with lift >= ``min_lift``, keeping the three counts.

    Extra columns: ``n_a``, ``n_c``, ``n_ac`` and ``lift_key``, the lift computed
    from the counts alone, so that a rule and its mirror image compare equal.
    """
    longest = itemsets.agg(F.max("length")).first()[0]
    if longest is not None and longest > MAX_ITEMSET_LENGTH:
        raise ValueError(f"itemsets longer than {MAX_ITEMSET_LENGTH} items cannot be split into rules")
    n = F.lit(n_baskets).cast("decimal(20,0)")
    counts = itemsets.select(F.col("itemsets").alias("side"), F.col("basket_count").alias("side_count"))
    splits = (
        itemsets.filter(F.col("length") >= 2)
        .select(
            "itemsets",
            F.col("basket_count").alias("n_ac"),
            F.explode(F.sequence(F.lit(1).cast("long"), F.expr("shiftleft(1L, length) - 2"))).alias("mask"),
        )
        .select(
            "n_ac",
            F.expr("filter(itemsets, (x, i) -> (shiftright(mask, i) & 1) = 1)").alias("antecedents"),
            F.expr("filter(itemsets, (x, i) -> (shiftright(mask, i) & 1) = 0)").alias("consequents"),
        )
    )
    joined = (
        splits.join(counts.withColumnsRenamed({"side": "antecedents", "side_count": "n_a"}), "antecedents")
        .join(counts.withColumnsRenamed({"side": "consequents", "side_count": "n_c"}), "consequents")
    )
    num = F.col("n_ac").cast("decimal(20,0)") * n
    den = F.col("n_a").cast("decimal(20,0)") * F.col("n_c").cast("decimal(20,0)")
    if min_lift == 1.0:
        keep = num >= den
    else:
        keep = num >= den * F.lit(repr(float(min_lift))).cast("decimal(38,18)")
    total = float(n_baskets)
    a = F.col("n_a") / F.lit(total)
    c = F.col("n_c") / F.lit(total)
    s = F.col("n_ac") / F.lit(total)
    confidence = s / a
    leverage = s - a * c
    zhang_den = F.greatest(s * (F.lit(1.0) - a), a * (c - s))
    measures = joined.filter(keep).select(
        "antecedents",
        "consequents",
        a.alias("antecedent_support"),
        c.alias("consequent_support"),
        s.alias("support"),
        confidence.alias("confidence"),
        (confidence / c).alias("lift"),
        F.lit(1.0).alias("representativity"),
        leverage.alias("leverage"),
        F.when(F.col("n_ac") == F.col("n_a"), F.lit(float("inf")))
        .otherwise((F.lit(1.0) - c) / (F.lit(1.0) - confidence))
        .alias("conviction"),
        F.when(zhang_den == 0, F.lit(0.0)).otherwise(leverage / zhang_den).alias("zhangs_metric"),
        (s / (a + c - s)).alias("jaccard"),
        F.when(F.col("n_c") == F.lit(n_baskets), F.lit(0.0)).otherwise((confidence - c) / (F.lit(1.0) - c)).alias("certainty"),
        ((s / a + s / c) / F.lit(2.0)).alias("kulczynski"),
        F.array_join("antecedents", ", ").alias("antecedents_str"),
        F.array_join("consequents", ", ").alias("consequents_str"),
        "n_a",
        "n_c",
        "n_ac",
        ratio_digits(num, den).alias("lift_key"),
    )
    return measures


def ratio_digits(num: Column, den: Column) -> Column:
    """Whole part and 51 decimal digits of num / den by long division, to compare ratios of counts exactly."""
    digits, rest = [], num.cast("decimal(38,0)")
    for i in range(4):
        left = rest % den
        digits.append(((rest - left) / den).cast("decimal(20,0)").alias(f"d{i}"))
        rest = (left * F.lit(10**17).cast("decimal(18,0)")).cast("decimal(38,0)")
    return F.struct(*digits)


def by_support(itemsets: DataFrame) -> DataFrame:
    """Itemsets in most baskets first, then shorter ones, then by their items."""
    return itemsets.orderBy(F.col("basket_count").desc(), "length", "itemsets")


def by_strength(rules: DataFrame) -> DataFrame:
    """Rules ordered by exact lift, highest first, then by both sides' text."""
    return rules.orderBy(F.col("lift_key").desc(), "antecedents_str", "consequents_str")


def association_rules(itemsets: DataFrame, n_baskets: int, min_lift: float = 1.0) -> DataFrame:
    """Rules with the twelve measures, highest lift first."""
    return by_strength(rules_with_counts(itemsets, n_baskets, min_lift)).select(*RULE_COLUMNS)


def top_rules(rules: DataFrame, n: int = 10) -> DataFrame:
    """The n rules with the highest lift, compared exactly, with their rank.

    ``rules`` must carry the counts of :func:`rules_with_counts`.
    """
    order = [F.col("lift_key").desc(), F.col("antecedents_str").asc(), F.col("consequents_str").asc()]
    top = rules.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "antecedents_str",
        "consequents_str",
        "support",
        "confidence",
        "lift",
    )


def filter_rules(rules: DataFrame, min_confidence: float = 0.5, pattern: str | None = None) -> DataFrame:
    """Rules with confidence above ``min_confidence`` and, if given, a regex match on either side.

    ``rules`` must carry the counts of :func:`rules_with_counts`.
    """
    # Compared on counts: the quotient of two doubles may miss the floor by its last bit.
    floor = F.lit(repr(float(min_confidence))).cast("decimal(18,15)")
    keep = F.col("n_ac").cast("decimal(19,0)") > F.col("n_a").cast("decimal(19,0)") * floor
    if pattern is not None:
        keep = keep & (F.col("antecedents_str").rlike(pattern) | F.col("consequents_str").rlike(pattern))
    return rules.filter(keep).select(
        "antecedents", "consequents", "antecedents_str", "consequents_str", "support", "confidence", "lift"
    )


def rule_graph(top: DataFrame) -> DataFrame:
    """Directed edges from the antecedent text to the consequent text, weighted by lift."""
    return top.select(F.col("antecedents_str").alias("src"), F.col("consequents_str").alias("dst"), F.col("lift").alias("weight"))


def rule_graph_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def order_baskets(lines: DataFrame) -> DataFrame:
    """The product categories of each order's lines in line order, repeats kept."""
    ordered = F.array_sort(F.collect_list(F.struct("line_id", "product_category")))
    return (
        lines.groupBy("order_id")
        .agg(ordered.alias("lines"))
        .select("order_id", F.transform("lines", lambda x: x["product_category"]).alias("items"))
        .withColumn("item_count", F.size("items"))
    )


def distinct_baskets(baskets: DataFrame, min_items: int = 2) -> DataFrame:
    """Baskets reduced to their sorted distinct items, keeping those with ``min_items`` or more."""
    return (
        baskets.withColumn("items", F.array_sort(F.array_distinct("items")))
        .withColumn("item_count", F.size("items"))
        .filter(F.col("item_count") >= min_items)
    )


def mining_summary(raw_events: DataFrame, baskets: DataFrame, itemsets: DataFrame, rules: DataFrame, min_support: float) -> DataFrame:
    """Counts along the mining path, one row of scalar subqueries."""
    code = F.col("category_code")
    one = F.count(F.lit(1))
    return raw_events.sparkSession.range(1).select(
        raw_events.agg(one).scalar().alias("raw_events"),
        raw_events.agg(F.count_if(code.isNotNull() & (code != F.lit("")))).scalar().alias("categorized_events"),
        baskets.agg(one).scalar().alias("baskets"),
        baskets.select(F.explode("items").alias("item")).agg(F.countDistinct("item")).scalar().alias("items"),
        F.lit(float(min_support)).alias("min_support"),
        itemsets.agg(one).scalar().alias("itemsets"),
        rules.agg(one).scalar().alias("rules"),
    )


def containing(sets: DataFrame, wanted: DataFrame, items: str) -> DataFrame:
    """Every row of ``sets`` (array column ``owned``) with every row of ``wanted`` whose ``items`` it all contains.

    Rows meet on the first of the wanted items, so no set is compared with items it has nothing of.
    """
    owned = sets.withColumn("item", F.explode("owned"))
    met = owned.join(wanted.withColumn("item", F.col(items)[0]), "item")
    return met.filter(F.size(F.array_except(items, "owned")) == 0).drop("item")


def coupon_targets(purchases: DataFrame, rules: DataFrame) -> DataFrame:
    """Categories that rules suggest to each buyer and that the buyer has not purchased yet.

    A rule applies to buyers of all its antecedents.  Each target comes with the
    number of applying rules and the one with the highest lift.  Rules are
    matched with distinct sets of purchased categories, of which there are far fewer than buyers.
    ``rules`` must carry the counts of :func:`rules_with_counts`.
    """
    buyers = purchases.groupBy("user_id").agg(F.array_sort(F.collect_set("category_code")).alias("owned"))
    strongest_first = F.struct(*[(-F.col(f"lift_key.d{i}")).alias(f"d{i}") for i in range(4)], "antecedents_str", "consequents_str")
    applying = containing(buyers.select("owned").distinct(), rules, "antecedents").select(
        "owned", F.explode(F.array_except("consequents", "owned")).alias("category_code"), strongest_first.alias("rule"), "confidence", "lift"
    )
    targets = applying.groupBy("owned", "category_code").agg(
        F.count(F.lit(1)).alias("rules"), F.min(F.struct("rule", "confidence", "lift")).alias("best")
    )
    return buyers.join(targets, "owned").select(
        "user_id", "category_code", "rules", "best.rule.antecedents_str", "best.rule.consequents_str", "best.confidence", "best.lift"
    )


def check_rules(rules: DataFrame, baskets: DataFrame) -> DataFrame:
    """Support, confidence and lift that ``rules`` reach in other ``baskets``, and whether the lift is still 1 or more.

    Measures are NULL where they would divide by 0.  ``holds`` is decided on counts.
    """
    total = baskets.count()
    whole = F.array_sort(F.array_union("antecedents", "consequents"))
    sides = rules.select(F.explode(F.array("antecedents", "consequents", whole)).alias("side")).distinct()
    sets = baskets.groupBy(F.col("items").alias("owned")).agg(F.count(F.lit(1)).alias("baskets"))
    counts = containing(sets, sides, "side").groupBy("side").agg(F.sum("baskets").alias("n"))
    found = rules.select("antecedents", "consequents", whole.alias("whole"), "support", "confidence", "lift")
    for name, side in (("later_a", "antecedents"), ("later_c", "consequents"), ("later_ac", "whole")):
        found = found.join(counts.select(F.col("side").alias(side), F.col("n").alias(name)), side, "left")
    a, c, both = (F.coalesce(F.col(name), F.lit(0)) for name in ("later_a", "later_c", "later_ac"))
    support = F.try_divide(both, F.lit(float(total)))
    confidence = F.try_divide(support, F.try_divide(a, F.lit(float(total))))
    exact = "decimal(19,0)"
    holds = (a > 0) & (c > 0) & (both.cast(exact) * F.lit(total).cast(exact) >= a.cast(exact) * c.cast(exact))
    return found.select(
        "antecedents",
        "consequents",
        "support",
        "confidence",
        "lift",
        support.alias("later_support"),
        confidence.alias("later_confidence"),
        F.try_divide(confidence, F.try_divide(c, F.lit(float(total)))).alias("later_lift"),
        holds.alias("holds"),
    )
