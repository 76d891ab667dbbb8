"""Text quality by positive-unlabelled learning.

Trusted good texts and unlabelled web text train a logistic model on what a text
looks like: its kinds of characters, word lengths and repetition. The class
prior is estimated from the same two samples, and training minimises the
non-negative unbiased risk, which needs no bad examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktab.llm.samples import bounded_sample
from sparktab.llm.textbytes import GROUP_BYTES, WHITE_SPACE, byte_codes, text_groups, word_hashes

CODES = byte_codes(WHITE_SPACE)
#: Kinds of bytes: lower case, upper case, digits, sentence marks, other marks, non-ASCII, line ends.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"()-?", "!@#$%^&*_=+[]{}|\\/<>~`",
         "".join(map(chr, range(128, 256))), "\n"]
N_FEATURES = len(KINDS) + 5


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float


def text_features(column: pa.Array) -> np.ndarray:
    """One row of ``N_FEATURES`` per text; texts without a word are all zero."""
    out = np.zeros((len(column), N_FEATURES))
    for lo, hi, data, starts, ends in text_groups(column):
        size = np.maximum(ends - starts, 1)
        for k, kind in enumerate(KINDS):
            table = np.zeros(256, np.int64)
            table[[ord(c) for c in kind]] = 1
            for a in range(0, len(data), GROUP_BYTES):
                # Running sums, read at the texts' ends, also serve texts that span pieces.
                sums = np.concatenate([[0], np.cumsum(table[data[a:a + GROUP_BYTES]])])
                out[lo:hi, k] += sums[np.clip(ends - a, 0, len(sums) - 1)] - sums[np.clip(starts - a, 0, len(sums) - 1)]
        out[lo:hi, :len(KINDS)] /= size[:, None]
        hashes, at = word_hashes(data, starts, CODES)
        words = np.diff(at)
        text = np.repeat(np.arange(hi - lo, dtype=np.uint64), words)
        same = np.zeros(len(hashes), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
        distinct = np.unique(text << np.uint64(40) | hashes >> np.uint64(24)) >> np.uint64(40)
        n = np.maximum(words, 1)
        share = np.bincount(distinct.astype(np.int64), minlength=hi - lo) / n
        out[lo:hi, len(KINDS):] = np.column_stack([
            np.bincount(text.astype(np.int64), same, hi - lo) / n, share, share * np.log(n), np.log(n),
            np.minimum(size / n, 50) / 10])
        out[lo:hi][words == 0] = 0
    return out


def expand(features: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Standardised features, their squares and a constant."""
    x = np.clip((features - mean) / scale, -8, 8)
    return np.column_stack([x, x * x, np.ones(len(x))])


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def descend(gradient, size: int, steps: int = 800, rate: float = 0.03) -> np.ndarray:
    """Adam on a full-batch gradient."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w) + 1e-4 * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return w


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among the unlabelled, from scores that tell the two samples apart.

    Above any cut the unlabelled hold at least the prior times the share of the
    positives; the smallest ratio over cuts that keep enough positives comes closest.
    """
    cuts = np.quantile(positive, np.linspace(0, 0.8, 41))
    above = [((unlabelled >= c).mean() / max((positive >= c).mean(), 1e-9)) for c in cuts]
    return float(np.clip(min(above), 0.01, 0.99))


def train(positive: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Fit features of positive and unlabelled texts."""
    both = np.vstack([positive, unlabelled])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-6
    p, u = expand(positive, mean, scale), expand(unlabelled, mean, scale)
    apart = descend(lambda w: p.T @ (sigmoid(p @ w) - 1) / len(p) + u.T @ sigmoid(u @ w) / len(u), p.shape[1])
    prior = estimate_prior(p @ apart, u @ apart)

    def gradient(w: np.ndarray) -> np.ndarray:
        """Of the logistic risk; where the part of the negatives falls below 0, step back from it instead."""
        zp, zu = p @ w, u @ w
        negative = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        of_negative = u.T @ sigmoid(zu) / len(u) - prior * (p.T @ sigmoid(zp)) / len(p)
        return -of_negative if negative < 0 else prior * (p.T @ (sigmoid(zp) - 1)) / len(p) + of_negative

    return QualityModel(mean, scale, descend(gradient, p.shape[1]), prior)


def featured(rows: DataFrame, finish, keep: list[str], result: str) -> DataFrame:
    """``keep`` columns of ``rows`` and what ``finish`` makes of the text's features."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), finish(text_features(batch.column("text")))],
                                             [*keep, result.split(" ")[0]])

    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.select("text", *keep).mapInArrow(run, f"{kinds}, {result}")


def fit_quality_model(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      max_trusted: int = 10_000, max_unlabelled: int = 10_000) -> QualityModel:
    """Learn from at most so many texts of ``docs`` whose id is in ``trusted``, and so many of any."""
    good = bounded_sample(trusted.select(F.col(id_col).alias("id")).distinct(), "id", max_trusted)
    some = bounded_sample(docs.select(F.col(id_col).alias("id")), "id", max_unlabelled, seed=12).distinct()
    picked = good.withColumn("good", F.lit(1)).unionByName(some.withColumn("good", F.lit(0)))
    rows = featured(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "id"),
                    lambda x: pa.array(list(x), pa.list_(pa.float64())), ["good"], "features array<double>").toArrow()
    features = rows["features"].combine_chunks().values.to_numpy().reshape(-1, N_FEATURES)
    good = rows["good"].to_numpy() == 1
    if not good.any() or good.all():
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(2 * N_FEATURES + 1), 0.5)
    return train(features[good], features[~good])


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id and probability that the text is as good as the trusted ones.

    Texts without a word, null among them, score 0. Repeated rows get equal
    scores; other columns are ignored.
    """
    def score(features: np.ndarray) -> pa.Array:
        good = sigmoid(expand(features, model.mean, model.scale) @ model.weights)
        return pa.array(np.where(features.any(axis=1), good, 0.0))

    return featured(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), score, ["id"],
                    "score double").withColumnRenamed("id", id_col)
