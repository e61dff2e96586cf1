"""Score text quality by positive-unlabelled learning.

Good documents are known; web text at large is a mixture of good and bad whose share of
good, the class prior, is estimated. The risk of calling bad text good can then be written
without any bad example: the risk over all web text less the good part's. That estimate
must not fall below zero, or the network would merely learn the sample by heart, so steps
that push it below are undone (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative
Risk Estimator", 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.words import distinct_per_text, shingle_hashes, text_blocks, text_buffers, word_hashes

#: Good documents, and documents of any quality, that the model is trained on, at most.
SAMPLE_ROWS = 10_000
HIDDEN = 24

#: Byte classes whose shares describe a text.
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", *[bytes([c]) for c in b"#*$%&|<>!?.,\n "]]
_CLASS_OF = np.full(256, len(_CLASSES), np.intp)
for _i, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members)] = _i
_CLASS_OF[128:] = len(_CLASSES) + 1
N_CLASSES = len(_CLASSES) + 2
N_FEATURES = N_CLASSES + 4


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of N_FEATURES numbers for each whole text; null and empty texts get zeros."""
    data, begins = text_buffers(texts)
    words, word_begins = word_hashes(texts)
    n_words = np.diff(word_begins)
    out = np.zeros((len(texts), N_FEATURES))
    for k in (1, 3):
        runs, run_begins = shingle_hashes(words, word_begins, k)
        _, distinct = distinct_per_text(runs, run_begins)
        # Repetition within a text; long texts repeat some words anyway, so it's taken per root of the length.
        repeated = np.diff(run_begins) - np.diff(distinct)
        out[:, N_CLASSES + k // 2] = repeated / np.maximum(n_words, 1) / (np.maximum(n_words, 1) ** (0.25 if k == 1 else 0))
    for i, (begin, end) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist())):
        if end > begin:
            out[i, :N_CLASSES] = np.bincount(_CLASS_OF[data[begin:end]], minlength=N_CLASSES) / (end - begin)
    out[:, :N_CLASSES] = np.sqrt(out[:, :N_CLASSES])
    out[:, -2] = np.diff(begins) / np.maximum(n_words, 1) / 10
    out[:, -1] = 1 / (1 + n_words)
    return out


@dataclass
class QualityModel:
    """A network with one hidden layer over standardized features."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality."""
        w, b, v, c = self.layers
        hidden = np.maximum(np.clip((features - self.mean) / self.scale, -8, 8) @ w + b, 0)
        return 1 / (1 + np.exp(-np.clip(hidden @ v + c, -30, 30)))


def undecided() -> QualityModel:
    """A model that scores every text 1."""
    return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), [np.zeros((N_FEATURES, 1)), np.zeros(1), np.zeros(1), np.full(1, 40.0)])


def train(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 4000, seed: int = 0) -> QualityModel:
    """Minimise the non-negative unbiased risk with Adam."""
    random = np.random.default_rng(seed)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    layers = [random.normal(0, 0.3, (good.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, 0.3, HIDDEN), np.zeros(1)]
    model = QualityModel(mean, scale, layers)
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in layers]
    n = 256
    for step in range(1, steps + 1):
        rows = np.concatenate([good[random.integers(0, len(good), n)], unlabelled[random.integers(0, len(unlabelled), n)]])
        x = np.clip((rows - mean) / scale, -8, 8)
        before = x @ layers[0] + layers[1]
        hidden = np.maximum(before, 0)
        margin = np.clip(hidden @ layers[2] + layers[3], -30, 30)
        p = 1 / (1 + np.exp(-margin))
        # Logistic loss of calling a text bad, over web text less its good part.
        as_bad = np.logaddexp(0, margin)
        bad_risk = as_bad[n:].mean() - prior * as_bad[:n].mean()
        slope = np.zeros(2 * n)
        bad_slope = np.concatenate([-prior * p[:n], p[n:]]) / n
        if bad_risk >= 0:
            slope[:n] = prior * (p[:n] - 1) / n
            slope += bad_slope
        else:
            slope = -bad_slope
        back = slope[:, None] * layers[2] * (before > 0)
        gradients = [x.T @ back, back.sum(0), hidden.T @ slope, slope.sum(keepdims=True)]
        for layer, gradient, (first, second) in zip(layers, gradients, moments):
            first += 0.1 * (gradient - first)
            second += 0.001 * (gradient**2 - second)
            layer -= 0.003 * (1 - step / steps) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            layer *= 1 - 1e-5
    return model


def _features_of(docs: DataFrame, extra: str) -> DataFrame:
    """`extra` columns beside the features of `text`."""
    names = [field.split()[0] for field in extra.split(", ")]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            rows = pa.array(list(text_features(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], rows], [*names, "features"])

    return docs.select(*names, F.col("text").cast("string").alias("text")).mapInArrow(features, f"{extra}, features array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame, most_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from good documents (`quality` 1 in `labels`) and from documents of unknown quality.

    At most `most_rows` labelled and as many other documents are used, chosen by a hash of
    their id. The class prior is the share of good among the labelled. Labels that are null,
    or neither 0 nor 1, are left out. If no document of the table is known to be good, the model
    gives every text the score 1, so that none is rejected.
    """
    docs = docs.select("doc_id", "text")
    order = F.xxhash64("doc_id")
    labelled = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("label"))
    prior = labelled.agg(F.avg("label")).first()[0]
    if not prior:
        return undecided()
    good = labelled.where("label = 1").orderBy(order, "doc_id").limit(most_rows)
    any_quality = docs.select("doc_id", F.lit(0).alias("label")).orderBy(order, "doc_id").limit(most_rows)
    # Holds twice most_rows ids at most.
    chosen = good.union(any_quality).withColumnRenamed("doc_id", "_id")
    sample = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "label")
    rows = _features_of(sample, "doc_id long, label int").collect()
    rows.sort(key=lambda row: (row["doc_id"], row["features"]))
    good, unlabelled = (np.array([row["features"] for row in rows if row["label"] == label]) for label in (1, 0))
    if not len(good):
        return undecided()
    return train(good, unlabelled, min(float(prior), 0.99))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """Per row `doc_id`, `score` (0 to 1, higher is better) and `predicted` (1 from `threshold` on).

    Nothing but the whole text is looked at; null and empty texts are scored like any other.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            scores = model.score(text_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double, predicted int")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of `docs`, unchanged, whose text scores `threshold` or more; texts are read once and not shuffled."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            yield batch.filter(pa.array(model.score(text_features(batch.column("text"))) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
