"""Document quality from learned subword embeddings.

Words and character n-grams are hashed to rows of an embedding table.  A document is the
average of its rows, and a softmax layer turns the average into the
probability of being good.  Table and layer are learned together by stochastic gradient descent.

After training, each row's contribution to the decision is one number, because
averaging and the layer are linear.  Scoring therefore averages one
number per feature and gives the same result as the full vectors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exprs import hashed_share
from shoplens.llm.characters import MULTIPLIER, gram_hashes, text_blocks

BUCKET_BITS = 17
DIMENSIONS = 12
GRAM_LENGTHS = (1, 3)
EPOCHS = 8
RATE = 0.3
# Labelled documents a model is fitted on, about.
TRAINING_DOCUMENTS = 3000
SEED = 7
ACCEPTED = 0.3

WORD_POWERS = np.cumprod(np.full(1024, 0xD6E8FEB86659FD93, np.uint64))


def buckets(hashes: np.ndarray, kind: int) -> np.ndarray:
    mixed = (hashes ^ np.uint64(kind * 0x9E3779B1)) * MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return ((mixed * MULTIPLIER) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def features(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions and embedding rows: character n-grams, words, and words that follow themselves."""
    white = (codes == 32) | ((codes >= 9) & (codes <= 13))
    hashes = gram_hashes(codes, max(GRAM_LENGTHS))
    seen = np.flatnonzero(~white)
    found = [(seen, buckets(hashes[n][seen], n)) for n in GRAM_LENGTHS]
    if len(seen):
        opens = seen[np.concatenate(([True], np.diff(seen) > 1))]
        word = np.searchsorted(opens, seen, side="right") - 1
        letters = (codes[seen].astype(np.uint64) + np.uint64(1)) * WORD_POWERS[(seen - opens[word]) % len(WORD_POWERS)]
        words = np.add.reduceat(letters, np.searchsorted(seen, opens))
        again = np.flatnonzero(words[1:] == words[:-1]) + 1
        found += [(opens, buckets(words, 101)), (opens[again], buckets(np.zeros(len(again), np.uint64), 102))]
    return found


@dataclass
class QualityModel:
    """One number per embedding row, and the bias, of the log odds of being good."""

    weights: np.ndarray
    bias: float

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        out = np.empty(len(texts))
        for part, codes, starts in text_blocks(texts, 1):
            sums, counts = np.zeros(len(starts) - 1), np.zeros(len(starts) - 1)
            for at, rows in features(codes):
                edges = np.searchsorted(at, starts)
                running = np.concatenate(([0.0], np.cumsum(self.weights[rows], dtype=np.float64)))
                sums += np.diff(running[edges])
                counts += np.diff(edges)
            out[part] = sums / np.maximum(counts, 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(out, -500, 500)))


def fit_quality(texts: Sequence[str | None], labels: Sequence[int], epochs: int = EPOCHS, rate: float = RATE) -> QualityModel:
    """Train the embedding table and the softmax layer on labelled texts."""
    documents = []
    for _, codes, starts in text_blocks(texts, 1):
        rows = [(np.searchsorted(at, starts), r) for at, r in features(codes)]
        for i in range(len(starts) - 1):
            documents.append(np.unique(np.concatenate([r[e[i] : e[i + 1]] for e, r in rows] or [np.zeros(0, np.int32)]), return_counts=True))
    rng = np.random.default_rng(SEED)
    table = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    done, total = 0, epochs * len(documents)
    for _ in range(epochs):
        for i in rng.permutation(len(documents)).tolist():
            rows, counts = documents[i]
            share = (counts / max(1, counts.sum())).astype(np.float32)
            average = share @ table[rows]
            odds = average @ layer + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[int(labels[i])] -= 1
            error *= rate * (1 - done / total)
            step = layer @ error
            layer -= np.outer(average, error)
            bias -= 0.1 * error
            table[rows] -= np.outer(share, step) * min(len(rows), 200)
            done += 1
    return QualityModel((table @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train_quality_model(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit a model on about ``documents`` texts of ``labelled`` (text, quality 0 or 1), or on all if there are fewer.

    Rows without a label are ignored; a null text counts as empty.  Texts are chosen by a hash of their
    content, and copies with the same label count once.  Without labelled rows every score is 0.5.
    A column text_hash with the texts' xxhash64 is used for counting if there is one.
    """
    if "text_hash" not in labelled.columns:
        labelled = labelled.withColumn("text_hash", F.xxhash64("text"))
    labelled = labelled.withColumn("quality", F.col("quality").cast("int")).filter("quality in (0, 1)")
    share = min(1.0, documents / max(1, labelled.select("text_hash", "quality").distinct().count()))
    chosen = labelled.filter(hashed_share("text") < share)
    sample = chosen.select("text", "quality").distinct().toPandas().sort_values(["text", "quality"])
    return fit_quality(sample["text"].tolist(), sample["quality"].tolist())


def quality_score(docs: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """Probability that each text is good; null and empty texts get the score of having no features."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts.tolist()))

    return scored(F.col(text))


def keep_good(docs: DataFrame, model: QualityModel, accepted: float = ACCEPTED) -> DataFrame:
    """Rows of ``docs`` whose text scores at least ``accepted``."""
    return docs.filter(quality_score(docs, model) >= accepted)
