"""Identify the language of texts from averaged subword embeddings.

A text is the average of the embeddings of its hashed runs of 3 and 4 bytes; a linear
softmax over that average gives the languages' probabilities. Both are trained together by
stochastic gradient descent. As the model is linear, each subword's share in the scores is
worked out once, and a text of any length is scored by looking up and adding.

Documents set aside from training calibrate the probabilities and the score below which a
prediction should be rejected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
DIMENSIONS = 16
#: Labelled documents that the model is trained on, at most, shared out evenly among the languages.
LABELLED_ROWS = 6_000
#: Languages that are learned, those with the most labelled documents.
MOST_LANGUAGES = 300
SEGMENT_BYTES = 1 << 18
UNKNOWN = "und"

_LETTERS = np.full(256, 32, np.uint32)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)


def subwords(text: bytes) -> np.ndarray:
    """Buckets of all runs of 3 and 4 bytes that begin within or just before a word."""
    b = np.concatenate([[32], _LETTERS[np.frombuffer(text, np.uint8)], [32, 32]]).astype(np.uint32)
    three = b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16)
    keep = b[1:-2] != 32
    three, fourth = three[keep], b[3:][keep]
    four = three | fourth << np.uint32(24)
    return np.concatenate([three * np.uint32(2654435761), four * np.uint32(2246822519)]) >> np.uint32(16)


@dataclass
class LanguageModel:
    languages: list[str]
    #: Each subword's share in the score of each language, and what every text starts with.
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    #: Predictions that score less are better rejected.
    accept_from: float = 0.0

    def logits(self, text: bytes) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for begin in range(0, len(text), SEGMENT_BYTES):
            ids = subwords(text[begin : begin + SEGMENT_BYTES])
            total += self.table[ids].sum(0, dtype=np.float64)
            n += len(ids)
        return total / max(n, 1) + self.bias

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """Language and probability; `und` and 0 for a text without a letter, or if no language was learned."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        p = _softmax(self.logits(text) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def has_letter(text: bytes | None) -> bool:
    if not text:
        return False
    codes = _LETTERS[np.frombuffer(text, np.uint8)]
    return bool(((codes > 32) & (codes < 128)).any()) or any(ch.isalpha() for ch in text.decode())


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def _spans(text: bytes, random: np.random.Generator) -> list[bytes]:
    """The text's middle-sized and short spans: predictions are wanted for texts of any length."""
    words = text.split()
    out = []
    for size in (200, 30, 6, 2):
        begin = int(random.integers(0, max(len(words) - size, 0) + 1))
        out.append(b" ".join(words[begin : begin + size]))
    return out


def train(rows: list[tuple[list[bytes], str]], epochs: int = 4, rate: float = 2.0, seed: int = 0) -> LanguageModel:
    """Train on pairs of a text's spans and its language; every fifth one calibrates instead."""
    random = np.random.default_rng(seed)
    languages = sorted({language for _, language in rows})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    examples = [
        (*np.unique(subwords(span), return_counts=True), languages.index(language))
        for i, (spans, language) in enumerate(rows)
        if i % 5 or len(rows) < 10
        for span in spans
        if has_letter(span)
    ]
    embedding = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    steps = epochs * len(examples)
    for step in range(steps):
        if step % len(examples) == 0:
            order = random.permutation(len(examples))
        ids, counts, label = examples[order[step % len(examples)]]
        share = (counts / counts.sum()).astype(np.float32)[:, None]
        vectors = embedding[ids]
        average = (share * vectors).sum(0)
        error = _softmax(average @ weights + bias)
        error[label] -= 1
        now = rate * (1 - step / steps)
        embedding[ids] = vectors - now * share * (weights @ error)
        weights -= np.float32(now * 0.1) * np.outer(average, error)
        bias -= np.float32(now * 0.01) * error
    model = LanguageModel(languages, embedding @ weights, bias.astype(np.float64))
    held = [(span, language) for spans, language in rows[::5] for span in spans if has_letter(span)]
    return _calibrated(model, held) if held else model


def _calibrated(model: LanguageModel, rows: list[tuple[bytes, str]], precision: float = 0.99) -> LanguageModel:
    """Set the temperature that makes held-out labels likeliest, and the score from which `precision` is reached."""
    logits = np.array([model.logits(text) for text, _ in rows])
    labels = np.array([model.languages.index(language) for _, language in rows])

    def probabilities(temperature: float) -> np.ndarray:
        e = np.exp((logits - logits.max(1, keepdims=True)) / temperature)
        return e / e.sum(1, keepdims=True)

    loss = lambda t: -np.log(probabilities(t)[np.arange(len(labels)), labels] + 1e-9).mean()
    model.temperature = float(min(np.geomspace(0.1, 10, 41), key=loss))
    p = probabilities(model.temperature)
    order = np.argsort(-p.max(1), kind="stable")
    right = np.cumsum(p.argmax(1)[order] == labels[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= precision)
    model.accept_from = float(p.max(1)[order[good[-1]]]) if len(good) else 1.0
    return model


def fit_languages(labelled: DataFrame, most_rows: int = LABELLED_ROWS) -> LanguageModel:
    """Train on `text` and `lang` of at most `most_rows` rows; rows with a null are left out.

    Every language gets the same number of rows, or all it has, chosen by a hash of `doc_id`, so
    that a rare one is learned from a large table too. Spans are drawn from the whole text.
    """
    rows = labelled.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    counts = rows.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(MOST_LANGUAGES).collect()
    if not counts:
        return train([])
    each = max(most_rows // len(counts), 1)
    # A little more than needed is drawn by the hash, as its shares are never exact.
    bound = {row["lang"]: min((each + 4 * each**0.5) / row["n"], 1.0) for row in counts}
    share = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), "text"), F.lit(1 << 32)) / float(1 << 32)
    limit = F.create_map(*[F.lit(x) for pair in bound.items() for x in pair])[F.col("lang")]

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            drawn = [_spans(text, np.random.default_rng(zlib.crc32(text))) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("share"), batch.column("lang"), pa.array(drawn, pa.list_(pa.binary()))], ["share", "lang", "spans"])

    chosen = rows.withColumn("share", share).where(F.col("share") <= limit).select("share", "lang", "text")
    found = chosen.mapInArrow(spans, "share double, lang string, spans array<binary>").collect()
    left, examples = dict.fromkeys(bound, each), []
    for row in sorted(found, key=lambda row: (row["share"], row["lang"], row["spans"])):
        if left[row["lang"]]:
            left[row["lang"]] -= 1
            examples.append(([bytes(span) for span in row["spans"]], row["lang"]))
    return train(examples)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row `doc_id`, `lang_pred`, `score` and `accepted` (whether the score reaches the calibrated bound).

    Nothing but the whole text is looked at. A null text, or one without a letter, gives
    `und`, 0 and false.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_buffer().to_pybytes() if text.is_valid else None) for text in batch.column("text").cast(pa.binary())]
            names, scores = [x[0] for x in found], [x[1] for x in found]
            accepted = [name != UNKNOWN and score >= model.accept_from for name, score in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                ["doc_id", "lang_pred", "score", "accepted"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, accepted boolean")
