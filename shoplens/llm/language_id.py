"""Language identification with character language models.

Every language has an interpolated Kneser-Ney model over character n-grams.  All
models share sorted arrays of n-gram hashes with one column of log probabilities per
language.  A text gets the language whose model needs the fewest nats per
character (lowest length-normalised cross-entropy).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exprs import hashed_share
from shoplens.llm.characters import gram_hashes, text_blocks

ORDER = 4
DISCOUNT = 0.75
# Texts per language that a model is fitted on, about; every fifth calibrates the scores.
TEXTS_PER_LANGUAGE = 600
UNKNOWN = "und"
# Share of the calibration texts of a known language that may be rejected.
REJECTED = 0.001


def letters(codes: np.ndarray) -> np.ndarray:
    """Which code points are letters; each distinct one is looked up once."""
    known, where = np.unique(codes, return_inverse=True)
    return np.array([chr(c).isalpha() for c in known.tolist()], bool)[where]


def prepared(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points with everything but letters as spaces, and the positions to score: letters and the space after a word."""
    is_letter = letters(codes)
    scored = is_letter.copy()
    scored[1:] |= is_letter[:-1]
    return np.where(is_letter, codes, 32), np.flatnonzero(scored)


def lookup(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass
class LanguageModels:
    """Character models of several languages in shared, sorted hash arrays (item n is for n-grams)."""

    languages: list[str]
    grams: list[np.ndarray] = field(default_factory=list)
    log_prob: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    log_backoff: list[np.ndarray] = field(default_factory=list)
    sharpness: float = 1.0
    limits: np.ndarray | None = None

    def log_probs(self, hashes: list[np.ndarray], at: np.ndarray, order: int) -> np.ndarray:
        """Log probability, per language, of the character at each position after ``order - 1`` characters."""
        if order == 0:
            return np.repeat(self.log_prob[0], len(at), axis=0)
        where, found = lookup(self.grams[order], hashes[order][at])
        out = self.log_prob[order][where]
        if len(rest := np.flatnonzero(~found)):
            context, known = lookup(self.contexts[order], hashes[order - 1][at[rest] - 1] if order > 1 else hashes[0][at[rest]])
            backoff = np.where(known[:, None], self.log_backoff[order][context], 0)
            out[rest] = backoff + self.log_probs(hashes, at[rest], order - 1)
        return out

    def cross_entropy(self, texts: Sequence[str | None]) -> np.ndarray:
        """Nats per scored character for every text and language; NaN for texts without letters."""
        out = np.full((len(texts), len(self.languages)), np.nan)
        for part, codes, starts in text_blocks([t.lower() if t else "" for t in texts], ORDER):
            codes, at = prepared(codes)
            hashes = gram_hashes(codes, ORDER)
            # The space that ends a text's last word is the first before the next text.
            bounds = np.searchsorted(at, starts + 1)
            sums = np.zeros((len(starts) - 1, len(self.languages)))
            step = max(1, (1 << 21) // len(self.languages))
            for low in range(0, len(at), step):
                scores = self.log_probs(hashes, at[low : low + step], ORDER)
                running = np.concatenate((np.zeros((1, scores.shape[1])), np.cumsum(scores, axis=0, dtype=np.float64)))
                edges = np.clip(bounds - low, 0, len(scores))
                sums += running[edges[1:]] - running[edges[:-1]]
            count = np.diff(bounds)[:, None]
            np.divide(-sums, count, out=out[part], where=count > 0)
        return out

    def predict(self, texts: Sequence[str | None]) -> pd.DataFrame:
        """language, score (0 to 1) and accepted for every text."""
        if not self.languages:
            return pd.DataFrame({"language": [UNKNOWN] * len(texts), "score": 0.0, "accepted": False})
        entropy = self.cross_entropy(texts)
        blank = np.isnan(entropy[:, 0])
        entropy[blank] = 0
        best = entropy.argmin(axis=1)
        odds = np.exp(-self.sharpness * (entropy - entropy.min(axis=1, keepdims=True)))
        language = np.where(blank, UNKNOWN, np.array(self.languages, object)[best])
        accepted = ~blank & (entropy.min(axis=1) <= self.limits[best])
        return pd.DataFrame({"language": language, "score": np.where(blank, 0.0, 1 / odds.sum(axis=1)), "accepted": accepted})


def fit_models(texts: Sequence[str], languages: Sequence[str]) -> LanguageModels:
    """Fit one model per language and calibrate scores on every fifth text of each language."""
    by_language = {name: [t for t, l in zip(texts, languages) if l == name] for name in sorted(set(languages))}
    models = LanguageModels(list(by_language))
    if not by_language:
        return models
    fitted = {name: [t for i, t in enumerate(own) if i % 5 or len(own) < 5] for name, own in by_language.items()}

    corpora = []
    for own in fitted.values():
        joined = (" " * ORDER).join(["", *[t.lower() for t in own]])
        codes, at = prepared(np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4"))
        corpora.append((gram_hashes(codes, ORDER), at))
    symbols = len(np.unique(np.concatenate([hashes[1][at] for hashes, at in corpora]))) + 1
    models.grams, models.contexts, models.log_backoff = [np.zeros(1, np.uint64)], [np.zeros(1, np.uint64)], [np.zeros((1, len(corpora)))]
    models.log_prob = [np.full((1, len(corpora)), -np.log(symbols), np.float32)]
    for order in range(1, ORDER + 1):
        fit_order(models, corpora, order)

    check = [(t, models.languages.index(name)) for name, own in by_language.items() for i, t in enumerate(own) if i % 5 == 0]
    entropy, truth = models.cross_entropy([t for t, _ in check]), np.array([l for _, l in check])
    lettered = ~np.isnan(entropy[:, 0])
    entropy, truth = entropy[lettered], truth[lettered]
    models.limits = np.full(len(models.languages), np.inf)
    if len(truth):
        own = entropy[np.arange(len(truth)), truth]
        gaps = entropy - own[:, None]
        losses = {s: np.log(np.exp(np.minimum(-s * gaps, 500)).sum(axis=1)).mean() + 1e-3 * np.log(s) for s in np.geomspace(1, 256, 33)}
        models.sharpness = float(min(losses, key=losses.get))
        for i in range(len(models.languages)):
            if (truth == i).any():
                models.limits[i] = np.quantile(own[truth == i], 1 - REJECTED) * 1.05
    return models


def fit_order(models: LanguageModels, corpora: list, order: int) -> None:
    """Add the n-grams of one length, given the shorter ones."""
    grams, places = [], []
    for hashes, at in corpora:
        own, first, counts = np.unique(hashes[order][at], return_index=True, return_counts=True)
        if order < ORDER:
            # Shorter n-grams count by how many characters they follow, not by how often they occur.
            longer, where = np.unique(hashes[order + 1][at], return_index=True)
            own, counts = np.unique(hashes[order][at[where]], return_counts=True)
        grams.append((own, at[first], counts))
    everything = np.unique(np.concatenate([own for own, _, _ in grams]))
    probs = np.zeros((len(everything), len(corpora)))
    lower, context_of = np.zeros((len(everything), len(corpora))), np.zeros(len(everything), np.uint64)
    for (own, place, _), (hashes, _) in zip(grams, corpora):
        where = np.searchsorted(everything, own)
        lower[where] = models.log_probs(hashes, place, order - 1)
        context_of[where] = hashes[order - 1][place - 1] if order > 1 else 0
    contexts = np.unique(context_of)
    backoff = np.ones((len(contexts), len(corpora)))
    group = np.searchsorted(contexts, context_of)
    for i, (own, _, counts) in enumerate(grams):
        where = np.searchsorted(everything, own)
        total = np.bincount(group[where], counts, len(contexts))
        kinds = np.bincount(group[where], minlength=len(contexts))
        seen = total > 0
        backoff[seen, i] = DISCOUNT * kinds[seen] / total[seen]
        probs[where, i] = (counts - DISCOUNT) / total[group[where]]
    probs += backoff[group] * np.exp(lower)
    models.grams.append(everything)
    models.log_prob.append(np.log(probs).astype(np.float32))
    models.contexts.append(contexts)
    models.log_backoff.append(np.log(backoff))


def train_language_models(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModels:
    """Fit models on about ``texts_per_language`` texts of each language, or on all where there are fewer.

    ``labelled`` has text and lang; rows in which either is null are ignored.  Texts are chosen by a
    hash of their content, so the choice does not depend on how the table is stored.  A text with
    many copies counts once, so copies neither swell what reaches the driver nor crowd out other texts.
    """
    labelled = labelled.select("text", "lang").dropna()
    hashes = labelled.select("lang", F.xxhash64("text")).distinct()
    counts = {r["lang"]: r["count"] for r in hashes.groupBy("lang").count().collect()}
    if not counts:
        return fit_models([], [])
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts_per_language / n))])
    chosen = labelled.filter(hashed_share("text") < share[F.col("lang")])
    sample = chosen.distinct().toPandas().sort_values(["lang", "text"])
    return fit_models(sample["text"].tolist(), sample["lang"].tolist())


def identify_language(docs: DataFrame, models: LanguageModels, text: str = "text") -> Column:
    """Struct column of language, score and accepted for each text.

    Null texts and texts without letters get the language ``und`` and score 0, as does
    everything if no labelled text was given.  ``accepted`` is false where
    even the best model fits worse than nearly all calibration texts of its language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("language string, score double, accepted boolean")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield shared.value.predict(texts.tolist())

    return predicted(F.col(text))
