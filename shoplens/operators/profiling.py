"""Table profiles: missing-value counts and feature summaries.

Each profile is one aggregate pass over the input followed by an unpivot of
the single result row, so the cost is one scan and one tiny final task
whatever the table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.exprs import finite_or_zero
from shoplens.operators.quantiles import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)


def null_profile(df: DataFrame) -> DataFrame:
    """Row count, and per column its type name and number of missing values.

    A value is missing when NULL, or NaN in a floating-point column.  Empty
    strings are values.  Columns keep their order in the table.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    entries = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"m{i}"))
        entries.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.col("rows").alias("rows"),
                F.col(f"m{i}").alias("missing"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


DESCRIBE_SCHEMA = T.StructType(
    [T.StructField("feature", T.StringType()), T.StructField("count", T.LongType())]
    + [T.StructField(name, T.DoubleType()) for name in ("mean", "std", "min", "p25", "p50", "p75", "max")]
)


def describe_features(df: DataFrame, features: Sequence[str], approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each feature.

    NULL, NaN and infinite values count as 0.  Exact quartiles interpolate
    linearly between order statistics (position q*(n-1)), computed by
    :func:`shoplens.operators.quantiles.exact_quantiles`, which keeps every
    task's memory bounded; the feature columns are persisted for its passes
    and the few resulting numbers are returned as a small table.  With
    ``approximate`` the quartiles are values of the feature whose rank lies
    within n/``accuracy`` of q*n, from one bounded-memory aggregate.
    """
    names = [f"f{i}" for i in range(len(features))]
    clean = df.select(*[finite_or_zero(f).alias(n) for f, n in zip(features, names)])
    stats = []
    for n in names:
        x = F.col(n)
        stats += [F.count(x).alias(f"{n}_n"), F.avg(x).alias(f"{n}_mean"), F.stddev_samp(x).alias(f"{n}_std"), F.min(x).alias(f"{n}_min"), F.max(x).alias(f"{n}_max")]
    if approximate:
        aggs = stats + [F.percentile_approx(F.col(n), list(QUARTILES), accuracy).alias(f"{n}_q") for n in names]
        rows = [
            F.struct(
                F.lit(feature).alias("feature"),
                F.col(f"{n}_n").cast("long").alias("count"),
                F.col(f"{n}_mean").alias("mean"),
                F.col(f"{n}_std").alias("std"),
                F.col(f"{n}_min").alias("min"),
                *[F.col(f"{n}_q")[j].cast("double").alias(label) for j, label in enumerate(("p25", "p50", "p75"))],
                F.col(f"{n}_max").alias("max"),
            )
            for feature, n in zip(features, names)
        ]
        return clean.agg(*aggs).select(F.inline(F.array(*rows)))
    clean = clean.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        row = clean.agg(*stats).first()
        quartiles = exact_quantiles(clean, names, QUARTILES)
    finally:
        clean.unpersist()
    out = [
        (feature, row[f"{n}_n"], row[f"{n}_mean"], row[f"{n}_std"], row[f"{n}_min"], *quartiles[n], row[f"{n}_max"])
        for feature, n in zip(features, names)
    ]
    return df.sparkSession.createDataFrame(out, DESCRIBE_SCHEMA)
