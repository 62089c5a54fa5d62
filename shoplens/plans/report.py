"""The analysis report's headline figures as one long table.

Every figure is a small aggregate of the cleaned events, the segmentation or
the rule tables; they are gathered as (section, metric, label, value) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import table_path
from shoplens.operators import baskets as A
from shoplens.operators import behaviour as B
from shoplens.plans.baskets import session_rules
from shoplens.plans.events import behavior_analysis, cleaned_events, event_preprocessing
from shoplens.sources.sinks import stored_table, write_table
from shoplens.plans.segments import cluster_profiles, kmeans_segments, segment_sessions

COLUMNS = ["section", "metric", "label", "value"]


def _rows(df: DataFrame, section: str, metrics: dict[str, str], label: str | None = None) -> DataFrame:
    """Long rows (section, metric, label, value) from the numeric columns of a small table."""
    lab = F.col(label).cast("string") if label else F.lit(None).cast("string")
    parts = [
        df.select(F.lit(section).alias("section"), F.lit(name).alias("metric"), lab.alias("label"), F.col(col).cast("double").alias("value"))
        for name, col in metrics.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kpi_summary(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Size, funnel, time extremes, category leaders, band extremes, clusters, itemsets, rules and the strongest rule."""
    events = cleaned_events(spark, data_dir)
    study = write_table(B.study_counts(events), table_path(spark, data_dir, "behaviour/study_counts"))
    tables = B.study_tables(study, 1)
    funnel = tables["event_funnel"]
    extremes = tables["activity_extremes"]
    bands = tables["price_band_extremes"]
    rules = session_rules(spark, data_dir)
    strongest = A.top_rules(rules, 1).select(F.concat_ws(" -> ", "antecedents_str", "consequents_str").alias("rule"), "lift", "support", "confidence")
    seg = segment_sessions(spark, data_dir, k)
    itemsets = stored_table(spark, table_path(spark, data_dir, "session_itemsets"))
    parts = [
        _rows(B.dataset_overview(events), "size", {"events": "events", "users": "users", "sessions": "sessions", "categories": "categories"}),
        _rows(funnel, "funnel", {"events": "events", "pct_of_views": "pct_of_views", "pct_of_carts": "pct_of_carts"}, "stage"),
        _rows(extremes.select(F.concat(F.col("dimension"), F.lit(" "), F.col("busiest").cast("string")).alias("l"), "busiest_events"), "busiest", {"events": "busiest_events"}, "l"),
        _rows(extremes.select(F.concat(F.col("dimension"), F.lit(" "), F.col("quietest").cast("string")).alias("l"), "quietest_events"), "quietest", {"events": "quietest_events"}, "l"),
        _rows(tables["top_viewed_categories"], "top_viewed_category", {"views": "views"}, "category_code"),
        _rows(tables["top_purchased_categories"], "top_purchased_category", {"purchases": "purchases"}, "category_code"),
        _rows(tables["top_revenue_categories"], "top_revenue_category", {"revenue": "revenue"}, "category_code"),
        _rows(bands.select(F.concat(F.col("which"), F.lit(" "), F.col("band")).alias("l"), "conversion_pct"), "price_band", {"conversion_pct": "conversion_pct"}, "l"),
        spark.createDataFrame([("clusters", "k", None, float(seg.model.k))], "section string, metric string, label string, value double"),
        _rows(itemsets.agg(F.count(F.lit(1)).alias("n")), "itemsets", {"count": "n"}),
        _rows(rules.agg(F.count(F.lit(1)).alias("n")), "rules", {"count": "n"}),
        _rows(strongest, "strongest_rule", {"lift": "lift", "support": "support", "confidence": "confidence"}, "rule"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*COLUMNS)


def analysis_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole clickstream study and list the main tables it stored, with their row counts.

    Events are cleaned once and the segmentation is fitted once; all later
    stages read the stored tables and model.
    """

    def path(name: str) -> str:
        return table_path(spark, data_dir, name)

    events = event_preprocessing(spark, data_dir)
    behavior_analysis(spark, data_dir)
    write_table(kpi_summary(spark, data_dir), path("kpi_summary"))
    cluster_profiles(spark, data_dir)
    tables = {
        "event_preprocessing": events,
        "purchase_records": stored_table(spark, path("purchase_records")),
        "session_features": stored_table(spark, path("session_features")),
        "kmeans_segments": write_table(kmeans_segments(spark, data_dir), path("kmeans_segments")),
        "session_baskets": stored_table(spark, path("session_baskets")),
        "frequent_itemsets": stored_table(spark, path("session_itemsets")),
        "basket_rule_mining": stored_table(spark, path("session_rules")),
    }
    return spark.createDataFrame([(name, table.count()) for name, table in tables.items()], "table_name string, rows long")
