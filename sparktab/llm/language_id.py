"""Language identification: averaged hashed subword embeddings and a linear softmax.

A text is the mean of the embeddings of its hashed byte n-grams. Embeddings and
softmax are trained together by stochastic gradient descent on a bounded sample.
A part of the sample held back from training sets the temperature that makes
the scores probabilities, and the score below which an answer is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktab.llm.samples import bounded_sample
from sparktab.llm.textbytes import GROUP_BYTES, PAD, text_groups

ORDERS = (2, 3, 4)
BUCKET_BITS = 16
UNKNOWN = "und"
#: One small code per byte: case folded, all white space alike, digits alike.
FOLDED = np.arange(256, dtype=np.uint32)
FOLDED[ord("A"):ord("Z") + 1] += 32
FOLDED[ord("0"):ord("9") + 1] = ord("0")
FOLDED[:33] = ord(" ")


@dataclass
class LanguageModel:
    """Per bucket what its embedding adds to each language's logit, and the calibration."""

    languages: list[str]
    gains: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0


def subwords(data: np.ndarray) -> Iterator[np.ndarray]:
    """Buckets of the n-grams that start at each byte, one array per order."""
    codes = FOLDED[np.append(data, np.full(PAD, 32, np.uint8))]
    n = len(data)
    h = codes[:n].copy()
    for k in range(1, max(ORDERS)):
        h = h * np.uint32(0x01000193) + codes[k:n + k]
        if k + 1 in ORDERS:
            yield (h * np.uint32(0x9E3779B1) + np.uint32(k)) * np.uint32(0x85EBCA6B) >> np.uint32(32 - BUCKET_BITS)


def text_logits(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Mean gain over each text's n-grams plus the bias."""
    total = np.zeros((len(starts), len(model.languages)))
    for a in range(0, len(data), GROUP_BYTES):
        b = min(a + GROUP_BYTES, len(data))
        i, j = np.searchsorted(ends, a, "right"), np.searchsorted(starts, b)
        bounds = np.column_stack([np.clip(starts[i:j], a, b), np.clip(ends[i:j], a, b)]).ravel() - a
        for buckets in subwords(data[a:min(b + PAD, len(data))]):
            gains = np.zeros((b - a + 1, len(model.languages)), np.float32)
            np.take(model.gains, buckets[:b - a], axis=0, out=gains[:-1], mode="clip")
            if len(bounds):
                sums = np.add.reduceat(gains, bounds, axis=0)[::2]
                total[i:j] += np.where((bounds[1::2] > bounds[::2])[:, None], sums, 0)
    return total / np.maximum(1, (ends - starts) * len(ORDERS))[:, None] + model.bias


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, text) rows as (lang, buckets, counts): at most one entry per bucket, however long the text."""
    for batch in batches:
        for lo, _, data, starts, ends in text_groups(batch.column("text")):
            for k, (s, e) in enumerate(zip(starts, ends)):
                counts = np.zeros(1 << BUCKET_BITS, np.int64)
                for a in range(s, e, GROUP_BYTES):
                    stop = min(a + GROUP_BYTES, e)
                    for buckets in subwords(data[a:min(stop + PAD, len(data))]):
                        counts += np.bincount(buckets[:stop - a], minlength=len(counts))
                used = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(lo + k, 1),
                     pa.array([used.astype(np.int32)]), pa.array([counts[used].astype(np.float32)])],
                    ["lang", "buckets", "counts"])


def train(examples: list[tuple[str, np.ndarray, np.ndarray]], dimensions: int = 16, epochs: int = 8,
          rate: float = 0.5, accepted_precision: float = 0.99, seed: int = 5) -> LanguageModel:
    """Fit on (language, buckets, counts); every fifth example only calibrates."""
    rng = np.random.default_rng(seed)
    languages = sorted({lang for lang, _, _ in examples})
    target = {lang: i for i, lang in enumerate(languages)}
    order = rng.permutation(len(examples))
    held, used = order[::5], np.setdiff1d(order, order[::5] if len(order) >= 20 else [])
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    weights, bias = np.zeros((dimensions, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(used):
            lang, buckets, counts = examples[i]
            share = counts / counts.sum()
            hidden = share @ embeddings[buckets]
            error = softmax(hidden @ weights + bias)
            error[target[lang]] -= 1
            back = weights @ error
            weights -= step * np.outer(hidden, error)
            bias -= 0.1 * step * error
            # The mean spreads a gradient over all buckets of a text; give it back in full to each.
            embeddings[buckets] -= step * np.minimum(1, share * 100)[:, None] * back
    model = LanguageModel(languages, (embeddings @ weights).astype(np.float32), bias)
    held = held if len(held) else order
    logits = np.array([(examples[i][2] / examples[i][2].sum()) @ model.gains[examples[i][1]] + bias for i in held])
    truth = np.array([target[examples[i][0]] for i in held])

    def loss(t: float) -> float:
        return -np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()

    model.temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
    scores = softmax(logits / model.temperature)
    best = np.argsort(-scores.max(axis=1))
    precision = np.cumsum(scores.argmax(axis=1)[best] == truth[best]) / np.arange(1, len(best) + 1)
    enough = np.flatnonzero(precision >= accepted_precision)
    if len(enough) and enough[-1] + 1 < len(best):
        model.reject_below = float(scores.max(axis=1)[best[enough[-1]]])
    return model


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       trainable: Column | None = None, max_examples: int = 6000) -> LanguageModel:
    """Learn from at most ``max_examples`` rows with text, language and ``trainable`` true."""
    usable = F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")
    labelled = docs.where(usable if trainable is None else usable & trainable)
    picked = bounded_sample(labelled.select(id_col), id_col, max_examples)
    rows = (labelled.select(id_col, F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
            .join(F.broadcast(picked.distinct()), id_col).select("lang", "text")
            .mapInArrow(bucket_counts, "lang string, buckets array<int>, counts array<float>").toArrow())
    examples = sorted(zip(rows["lang"].to_pylist(), (x.values.to_numpy() for x in rows["buckets"]),
                          (x.values.to_numpy() for x in rows["counts"])), key=lambda x: (x[0], len(x[1]), x[1].tobytes()))
    if not examples:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0, np.float32))
    return train(examples)


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Per row: id, most likely language, its calibrated probability, and whether it is sure enough.

    Null texts, texts without a letter, and all texts if the model has learned
    no language, are ``und`` with score 0 and not accepted. Repeated rows get equal answers; other columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            best, score = np.full(len(batch), -1), np.zeros(len(batch))
            for lo, hi, data, starts, ends in text_groups(batch.column("text")):
                if model.languages:
                    p = softmax(text_logits(data, starts, ends, model) / model.temperature)
                    best[lo:hi], score[lo:hi] = p.argmax(axis=1), p.max(axis=1)
            known = batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool) & (best >= 0)
            score = np.where(known, score, 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(names[np.where(known, best, -1)], pa.string()), pa.array(score),
                 pa.array(known & (score >= model.reject_below))], ["id", "lang_pred", "score", "accepted"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {id_type}, lang_pred string, score double, accepted boolean"
                           ).withColumnRenamed("id", id_col)
