"""A quality classifier learned from trusted good texts and unlabelled ones.

Positive-unlabelled learning: no text need be marked bad, and none so marked is used. The model minimises
the non-negative unbiased risk, in which unlabelled texts stand for bad ones after the share of
good texts among them, the class prior, has been taken out. The prior is estimated from how
a first model scores trusted and unlabelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import configure, table_path
from .words import SPACED, hash_words, portions

#: Texts that the model is fitted on: at most so many trusted ones and as many unlabelled ones.
SAMPLE = 10_000
STEPS = 1500
HIDDEN = 12

#: Kind of each UTF-8 byte: lower case and beyond ASCII, upper case, digit, white space, common mark, other sign.
_KINDS = np.array(
    [3 if b in b" \t\r\n\v\f" else 2 if 48 <= b < 58 else 1 if 65 <= b < 91 else 0 if b >= 128 or 97 <= b < 123 else 4 if b in b".,;:?'\"()-" else 5 for b in range(256)],
    np.uint8,
)


def features(texts: list[str | None]) -> np.ndarray:
    """What the model sees of each whole text: shares of kinds of characters, and how words repeat."""
    rows = []
    for portion in portions(texts):
        words, first = hash_words(texts[portion], SPACED)
        for text, a, b in zip(texts[portion], first[:-1], first[1:]):
            kinds = np.bincount(_KINDS[np.frombuffer((text or "").encode(), np.uint8)], minlength=6)
            size, n = max(1, int(kinds.sum())), int(b - a)
            counts = np.unique(words[a:b], return_counts=True)[1]
            distinct, top = len(counts), int(counts.max(initial=0))
            rows.append(
                [
                    *(kinds[1:] / size),
                    kinds[5] / (kinds[5] + n + 1),
                    np.log1p(n) / 10,
                    np.log1p(distinct) / np.log1p(max(n, 1)),
                    distinct / max(n, 1),
                    top / max(n, 1),
                    size / (n + 1) / 10,
                ]
            )
    return np.array(rows, float).reshape(len(texts), -1)


@dataclass
class Model:
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def logits(self, x: np.ndarray) -> np.ndarray:
        w, b, v, c = self.weights
        return np.tanh(((x - self.mean) / self.scale).clip(-8, 8) @ w + b) @ v + c[0]

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logits(x).clip(-50, 50)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS) -> Model:
    """Minimise the non-negative unbiased risk with the logistic loss by Adam.

    risk = prior * E_positive[loss(+)] + max(0, E_unlabelled[loss(-)] - prior * E_positive[loss(-)])
    Where the second term falls below zero, the step climbs it again instead, so that the model
    can't profit from overfitting the trusted texts.
    """
    rng = np.random.default_rng(0)
    both = np.concatenate([positive, unlabelled])
    model = Model(both.mean(0), both.std(0) + 1e-6, [])
    d = both.shape[1]
    model.weights = [rng.normal(0, d**-0.5, (d, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights]
    x = ((both - model.mean) / model.scale).clip(-8, 8)
    is_positive = np.arange(len(x)) < len(positive)
    share = np.where(is_positive, prior / len(positive), 1 / len(unlabelled))
    for step in range(1, steps + 1):
        w, b, v, c = model.weights
        hidden = np.tanh(x @ w + b)
        z = (hidden @ v + c[0]).clip(-50, 50)
        p = 1 / (1 + np.exp(-z))
        bad_risk = (np.where(is_positive, -share, share) * np.logaddexp(0, z)).sum()
        if bad_risk >= 0:
            slope = np.where(is_positive, share * (p - 1) - share * p, share * p)
        else:
            slope = np.where(is_positive, share * p, -share * p)
        back = np.outer(slope, v) * (1 - hidden**2)
        gradients = [x.T @ back + 1e-5 * w, back.sum(0), hidden.T @ slope + 1e-5 * v, np.array([slope.sum()])]
        for i, g in enumerate(gradients):
            first[i], second[i] = 0.9 * first[i] + 0.1 * g, 0.999 * second[i] + 0.001 * g * g
            model.weights[i] = model.weights[i] - 0.01 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return model


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled ones, from scores of both.

    Above any score, the unlabelled texts hold at least that share of what the trusted ones hold, and no more where
    only good texts score so high. So the least ratio is the share; the margin keeps scores that few texts reach out of it.
    """
    at = np.unique(positive)
    above = [1 - np.searchsorted(np.sort(x), at) / len(x) for x in (unlabelled, positive)]
    margin = sum(np.sqrt(np.log(40) / 2 / len(x)) for x in (unlabelled, positive))
    best = np.argmin((above[0] + margin) / above[1])
    return float(np.clip(above[0][best] / above[1][best], 0.01, 0.99))


def fit_without_prior(positive: np.ndarray, unlabelled: np.ndarray) -> Model:
    """A model whose class prior comes from two others, each fitted on one half of the texts and asked about the other half."""
    if min(len(positive), len(unlabelled)) < 2:
        return fit(positive, unlabelled, 0.5)
    priors = []
    for half in (0, 1):
        model = fit(positive[half::2], unlabelled[half::2], 0.5)
        priors.append(class_prior(model.logits(positive[1 - half :: 2]), model.logits(unlabelled[1 - half :: 2])))
    return fit(positive, unlabelled, float(np.mean(priors)))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of them, by their id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model | None:
    """A model from labels (doc_id, quality) outside the held-out part; None if no text there is marked good.

    At most ``sample`` texts marked good and ``sample`` of all texts, chosen by a hash of their id, are used.
    """
    by_hash = F.xxhash64("doc_id")
    good = labels.where(~held_out(F.col("doc_id")) & (F.col("quality") == 1)).select("doc_id").distinct().orderBy(by_hash).limit(sample).withColumn("good", F.lit(True))
    others = docs.where(~held_out(F.col("doc_id"))).select("doc_id").distinct().orderBy(by_hash).limit(sample).withColumn("good", F.lit(False))

    @F.pandas_udf("array<double>")
    def describe(texts: pd.Series) -> pd.Series:
        return pd.Series(list(features(texts.tolist())))

    chosen = F.broadcast(good.unionByName(others))  # at most two samples of ids
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("good", describe("text").alias("x")).collect()
    x, is_good = np.array([r.x for r in rows], float), np.array([r.good for r in rows], bool)
    if not is_good.any() or is_good.all():
        return None
    order = np.lexsort((*x.T, is_good))  # the fit doesn't depend on the order of rows
    x, is_good = x[order], is_good[order]
    return fit_without_prior(x[is_good], x[~is_good])


def scored(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, higher for better texts. Without a model every score is 0.5.

    Only the text counts; null is scored as an empty text. Rows may repeat.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.5))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(features(texts.tolist())))

    return docs.withColumn("score", score("text"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    configure(spark)
    docs, labels = (spark.read.parquet(table_path(base_dir, t)) for t in ("documents", "labels"))
    rows = scored(docs.select("doc_id", "text"), train(docs, labels))
    return rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
