"""Document quality learnt from preference pairs.

A Bradley-Terry model gives every document a score so that the odds of one document being preferred to another
are the exponential of their scores' difference.  Every good document of a labelled sample is preferred to every
bad one; the model is fitted by logistic loss on the feature differences of random such pairs.  The score
quantile that separates the labels best becomes the threshold.

Only the text counts: how much of it is capitals, digits, symbols or exclamation marks, how often words and lines
repeat, and how long words, lines and the text are.
"""

import math
import operator
import sys
import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The score at which a document counts as good.
GOOD_SCORE = 0.7


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """Per code point: 0 letter, 1 capital, 2 digit, 3 space, 4 full stop or comma, 5 exclamation or question mark,
    6 other ASCII sign, 7 anything else."""
    classes = np.full(sys.maxunicode + 1, 7, np.uint8)
    for point in range(0x3000):
        kind = unicodedata.category(chr(point))
        classes[point] = (1 if kind in ("Lu", "Lt") else 0 if kind[0] in "LM" else 2 if kind[0] == "N"
                          else 3 if chr(point).isspace() else 4 if chr(point) in ".," else 5 if chr(point) in "!?"
                          else 6 if point < 128 else 7)
    classes[0x3000:0x30000] = 0  # mostly letters of East Asian scripts
    return classes


def text_features(text: str | None) -> list[float]:
    """The features of one text; a null text counts as empty."""
    text = text or ""
    counts = np.bincount(_character_classes()[np.frombuffer(text.encode("utf-32-le"), "<u4")], minlength=8)
    words, lines = text.split(), [x for x in text.split("\n") if x]
    n_chars, n_words = max(len(text), 1), max(len(words), 1)
    shares = [counts[1] / max(counts[0] + counts[1], 1), *(counts[[2, 4, 5, 6, 7]] / n_chars)]
    repeats = [sum(map(operator.eq, words, words[1:])) / n_words, 1 - len(set(lines)) / max(len(lines), 1)]
    return [*map(math.sqrt, shares), *map(math.sqrt, repeats), math.log1p(len(text) / n_words),
            math.log1p(len(words)), math.log1p(n_words / max(len(lines), 1))]


@dataclass(frozen=True)
class QualityModel:
    """``weights`` apply to the features less their ``means``; ``cut`` is the threshold on that sum."""

    means: np.ndarray
    weights: np.ndarray
    cut: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1, with GOOD_SCORE at the threshold."""
        rank = (features - self.means) @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(rank + math.log(GOOD_SCORE / (1 - GOOD_SCORE)), -500, 500)))


def fit_preferences(features: np.ndarray, good: np.ndarray, n_pairs: int = 100_000, penalty: float = 1e-3,
                    seed: int = 7) -> QualityModel:
    """Fit the model to labelled features.  With labels of one kind only there is nothing to prefer, and every
    document gets the score of that kind."""
    means = features.mean(axis=0) if len(features) else np.zeros(0)
    if good.all() or not good.any():
        return QualityModel(means, np.zeros(features.shape[1]), -1.0 if good.all() else 1.0)
    spread = features.std(axis=0) + 1e-9
    scaled, random = (features - means) / spread, np.random.default_rng(seed)
    pairs = scaled[random.choice(np.flatnonzero(good), n_pairs)] - scaled[random.choice(np.flatnonzero(~good), n_pairs)]
    weights = np.zeros(features.shape[1])
    for _ in range(30):  # Newton steps on the mean logistic loss
        doubt = 1 / (1 + np.exp(np.clip(pairs @ weights, -500, 500)))
        slope = penalty * weights - pairs.T @ doubt / n_pairs
        curve = (pairs * (doubt * (1 - doubt))[:, None]).T @ pairs / n_pairs + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    order = np.argsort(scaled @ weights)
    ranks, right = (scaled @ weights)[order], good[order]
    # Documents below each place that are bad, and from it on that are good.
    agreed = np.r_[0, np.cumsum(~right)] + np.r_[np.cumsum(right[::-1])[::-1], 0]
    place = int(np.median(np.flatnonzero(agreed == agreed.max())))
    cut = ranks[:place][-1:].sum() / 2 + ranks[place:][:1].sum() / 2 if 0 < place < len(ranks) else ranks[0] - 1 if place == 0 else ranks[-1] + 1
    return QualityModel(means, weights / spread, float(cut))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept back for measuring; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> QualityModel:
    """Fit a model on at most ``most`` labelled documents, those whose ids have the smallest hashes.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id, quality`` (1 good, 0 bad, null unknown).  Held-out labels
    aren't read.  Without any labelled documents every text gets GOOD_SCORE.  The sample's features, some numbers for each
    row, are fitted on the driver.
    """
    sample = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most))
    features = F.udf(text_features, "array<double>", useArrow=True)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", features("text").alias("x")).collect()
    if not rows:
        nothing = np.zeros(len(text_features("")))
        return QualityModel(nothing, nothing, 0.0)
    rows.sort(key=lambda r: (r["quality"], r["x"]))  # the same model however the rows arrive
    return fit_preferences(np.array([r["x"] for r in rows]), np.array([r["quality"] == 1 for r in rows]))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """``docs`` with the score of each whole text in ``score_col``, from 0 to 1; a null text counts as empty.

    A column of that name is replaced.  One pass over the rows, without a shuffle.
    """
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        features = np.array([text_features(x) for x in texts]).reshape(len(texts), -1)
        return pd.Series(model.score(features) if len(texts) else [], dtype="float64")

    return docs.withColumn(score_col, scored(text_col))
