"""Principal components of z-scored features.

MLlib's PCA computes the covariance matrix in one distributed pass and its
eigenvectors on the driver (a d x d problem).  Its transform does not
centre, so the projection here subtracts the feature means explicitly; each
component is signed so that its loading of largest magnitude is positive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Components:
    loadings: tuple[tuple[float, ...], ...]
    ratios: tuple[float, ...]
    means: tuple[float, ...]


def fit_components(z: DataFrame, zcols: Sequence[str], k: int = 2) -> Components:
    assembled = VectorAssembler(inputCols=list(zcols), outputCol="features").transform(z.select(*zcols))
    model = PCA(k=k, inputCol="features").fit(assembled)
    pc = model.pc.toArray()
    loadings = []
    for j in range(pc.shape[1]):
        v = pc[:, j]
        if v[int(np.argmax(np.abs(v)))] < 0:
            v = -v
        loadings.append(tuple(float(x) for x in v))
    row = z.agg(*[F.avg(c).alias(c) for c in zcols]).first()
    return Components(tuple(loadings), tuple(float(x) for x in model.explainedVariance.toArray()), tuple(float(row[c]) for c in zcols))


def project(z: DataFrame, key: str, zcols: Sequence[str], comps: Components) -> DataFrame:
    """Key and pc1, pc2, ... : dot products of the centred vector with each component."""
    outs = []
    for j, load in enumerate(comps.loadings):
        total = None
        for c, m, w in zip(zcols, comps.means, load):
            term = (F.col(c) - F.lit(m)) * F.lit(w)
            total = term if total is None else total + term
        outs.append(total.alias(f"pc{j + 1}"))
    return z.select(key, *outs)


def explained_variance(spark: SparkSession, comps: Components) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("component", T.IntegerType()),
            T.StructField("explained_variance_ratio", T.DoubleType()),
            T.StructField("loadings", T.ArrayType(T.DoubleType())),
        ]
    )
    rows = [(j + 1, comps.ratios[j], list(comps.loadings[j])) for j in range(len(comps.loadings))]
    return spark.createDataFrame(rows, schema)
