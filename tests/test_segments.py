import numpy as np
import pytest
from shoplens.operators import segments as K


def brute_silhouette(x, labels, weights=None):
    """Weighted Euclidean silhouette computed over all pairs."""
    w = np.ones(len(x)) if weights is None else weights
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    clusters = np.unique(labels)
    size = {c: w[labels == c].sum() for c in clusters}
    scores = []
    for i in range(len(x)):
        own = labels[i]
        if size[own] <= 1:
            scores.append(0.0)
            continue
        a = (d[i, labels == own] * w[labels == own]).sum() / (size[own] - 1)
        b = min((d[i, labels == c] * w[labels == c]).sum() / size[c] for c in clusters if c != own)
        scores.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float((np.array(scores) * w).sum() / w.sum())


def vectors_of(spark, rows):
    return spark.createDataFrame([([float(v) for v in r], 1.0) for r in rows], "v array<double>, w double").groupBy("v").sum("w").withColumnRenamed("sum(w)", "w")


def test_population_std_scaler(spark):
    df = spark.createDataFrame([(str(i), float(a), float(b)) for i, (a, b) in enumerate([(0, 0), (1, 0), (0, 2), (5, 5), (6, 5), (9, 9)])], "id string, a double, b double")
    scaler = K.fit_scaler(K.feature_matrix(df, "id", ["a", "b"]), ["a", "b"])
    assert scaler.stds[0] == pytest.approx(3.403430, abs=1e-6)
    assert scaler.stds[1] == pytest.approx(3.201562, abs=1e-6)


def blobs(n, seed=1):
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0, 0], [8, 8, 0], [0, 8, 8]])
    lab = rng.integers(0, 3, n)
    return centres[lab] + rng.normal(0, 1, (n, 3))
