"""K-Means segmentation of feature rows (sessions or customers).

Pipeline: feature matrix (NULL, NaN and infinity become 0) -> z-scores with
the population standard deviation -> K-Means (:mod:`shoplens.operators.kmeans`)
-> nearest-centroid labels -> per-cluster summaries.

Scale notes.  Only statistics (one mean and deviation per feature) and
centroids (k vectors) reach the driver.  Labels are computed with column
expressions over literal centroids, so assignment needs no shuffle and no
join, and the stored model scores new rows the same way.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.exprs import finite_or_zero, percent
from shoplens.sources.sinks import current_folder, write_version


@dataclass(frozen=True)
class Scaler:
    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]


@dataclass(frozen=True)
class SegmentModel:
    scaler: Scaler
    centroids: tuple[tuple[float, ...], ...]

    @property
    def k(self) -> int:
        return len(self.centroids)


def z_name(feature: str) -> str:
    return f"z_{feature}"


def feature_matrix(df: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """Key and the features as doubles, with NULL, NaN and infinity set to 0."""
    return df.select(key, *[finite_or_zero(f).alias(f) for f in features])


def fit_scaler(matrix: DataFrame, features: Sequence[str]) -> Scaler:
    """Mean and population standard deviation of each feature (1 where it is 0), in one pass."""
    row = matrix.agg(
        *[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(features)],
    ).first()
    means = tuple(float(row[f"m{i}"] or 0.0) for i in range(len(features)))
    stds = tuple(float(row[f"s{i}"]) if row[f"s{i}"] else 1.0 for i in range(len(features)))
    return Scaler(tuple(features), means, stds)


def standardize(matrix: DataFrame, key: str, scaler: Scaler) -> DataFrame:
    """Key and one z column per feature, scaled with the given (stored) statistics."""
    return matrix.select(
        key,
        *[
            ((finite_or_zero(f) - F.lit(m)) / F.lit(s)).alias(z_name(f))
            for f, m, s in zip(scaler.features, scaler.means, scaler.stds)
        ],
    )


def _squared_distance(zcols: Sequence[str], centre: Sequence[float]) -> Column:
    total = None
    for c, v in zip(zcols, centre):
        term = (F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
        total = term if total is None else total + term
    return total


def nearest_centroid(zcols: Sequence[str], centroids: Sequence[Sequence[float]]) -> Column:
    """struct(d2, cluster) of the nearest centroid; equal distances go to the lower number."""
    options = [F.struct(_squared_distance(zcols, c).alias("d2"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]
    return options[0] if len(options) == 1 else F.least(*options)


def assign(z: DataFrame, key: str, zcols: Sequence[str], centroids: Sequence[Sequence[float]]) -> DataFrame:
    """Key, cluster number and Euclidean distance to the nearest centroid, plus the z columns."""
    near = nearest_centroid(zcols, centroids)
    return z.select(key, near["cluster"].alias("cluster"), F.sqrt(near["d2"]).alias("distance"), *zcols)


def add_labels(df: DataFrame, model: SegmentModel) -> DataFrame:
    """Adds ``cluster`` and ``distance`` to feature rows, scaling with the model's stored statistics.

    The labels are computed on the rows themselves, so summaries of the
    unscaled features need no join back to the labelled table.
    """
    zcols = [f"__{z_name(f)}" for f in model.scaler.features]
    scaled = df.withColumns(
        {
            zc: (finite_or_zero(f) - F.lit(m)) / F.lit(s)
            for zc, f, m, s in zip(zcols, model.scaler.features, model.scaler.means, model.scaler.stds)
        }
    )
    near = nearest_centroid(zcols, model.centroids)
    return scaled.withColumn("cluster", near["cluster"]).withColumn("distance", F.sqrt(near["d2"])).drop(*zcols)


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    """Rows and share of rows per cluster (2 decimals)."""
    counts = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("sessions"))
    total = assigned.agg(F.count(F.lit(1))).scalar()
    return counts.select(F.col("cluster").cast("int"), "sessions", percent(F.col("sessions"), total).alias("pct"))


def cluster_profiles(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Mean of each unscaled feature per cluster; NULLs are skipped."""
    return labelled.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in features])


def cluster_conversion(labelled: DataFrame) -> DataFrame:
    """Events, purchases and spend per cluster; purchases as a share of all events."""
    return (
        labelled.groupBy(F.col("cluster").cast("int").alias("cluster"))
        .agg(
            F.sum("event_count").cast("long").alias("events"),
            F.sum("purchase_count").cast("long").alias("purchases"),
            F.sum(F.col("purchase_amount").cast("decimal(20,2)")).cast("double").alias("amount"),
        )
        .withColumn("conversion_pct", percent("purchases", "events"))
    )


def target_cluster(profiles: DataFrame, by: str = "purchase_amount") -> DataFrame:
    """The cluster with the highest mean of ``by``; ties go to the lower number."""
    v = F.col(by)
    return profiles.filter(v.isNotNull()).agg(
        F.min_by("cluster", F.struct(-v, F.col("cluster"))).cast("int").alias("cluster"),
        F.max(v).alias("value"),
    ).filter(F.col("cluster").isNotNull())


def segment_trend(labelled: DataFrame, model: SegmentModel) -> DataFrame:
    """Sessions, share of the day, purchases and spend per session_date and cluster, with the cluster's centre in original units."""
    scale = list(zip(model.scaler.means, model.scaler.stds))
    centres = F.array(*[F.array(*[F.lit(float(z * std + mean)) for z, (mean, std) in zip(c, scale)]) for c in model.centroids])
    daily = labelled.groupBy("session_date", F.col("cluster").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("purchase_count").cast("long").alias("purchases"),
        F.sum(F.col("purchase_amount").cast("decimal(20,2)")).cast("double").alias("amount"),
    )
    of_day = F.sum("sessions").over(Window.partitionBy("session_date"))
    return daily.select(
        "session_date", "cluster", "sessions", percent("sessions", of_day).alias("share_pct"), "purchases", "amount", centres[F.col("cluster")].alias("centre")
    )


SCALER_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
    ]
)

CENTROID_SCHEMA = T.StructType(
    [T.StructField("cluster", T.IntegerType()), T.StructField("centroid", T.ArrayType(T.DoubleType()))]
)


def scaler_table(spark: SparkSession, scaler: Scaler) -> DataFrame:
    rows = [(i, f, m, s) for i, (f, m, s) in enumerate(zip(scaler.features, scaler.means, scaler.stds))]
    return spark.createDataFrame(rows, SCALER_SCHEMA)


def centroid_table(spark: SparkSession, centroids: Sequence[Sequence[float]]) -> DataFrame:
    return spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centroids)], CENTROID_SCHEMA)


def save_model(spark: SparkSession, model: SegmentModel, path: str, version: str = "") -> None:
    """Store scaler statistics with the feature order, and the centroids, as two Parquet tables that are replaced together."""

    def write(folder: str) -> None:
        scaler_table(spark, model.scaler).coalesce(1).write.parquet(f"{folder}/scaler")
        centroid_table(spark, model.centroids).coalesce(1).write.parquet(f"{folder}/centroids")

    write_version(spark, path, write, version)


def load_model(spark: SparkSession, path: str) -> SegmentModel:
    """Read the current model; its tables hold one row per feature and per centroid."""
    folder = current_folder(spark, path)
    scaler_rows = sorted(spark.read.schema(SCALER_SCHEMA).parquet(f"{folder}/scaler").collect(), key=lambda r: r.position)
    centroid_rows = sorted(spark.read.schema(CENTROID_SCHEMA).parquet(f"{folder}/centroids").collect(), key=lambda r: r.cluster)
    scaler = Scaler(
        tuple(r.feature for r in scaler_rows), tuple(r.mean for r in scaler_rows), tuple(r.std for r in scaler_rows)
    )
    return SegmentModel(scaler, tuple(tuple(r.centroid) for r in centroid_rows))


def score(df: DataFrame, key: str, model: SegmentModel) -> DataFrame:
    """Label rows with a stored model: stored scaler, then nearest stored centroid."""
    z = standardize(df, key, model.scaler)
    zcols = [z_name(f) for f in model.scaler.features]
    return assign(z, key, zcols, model.centroids).select(key, "cluster", "distance")
