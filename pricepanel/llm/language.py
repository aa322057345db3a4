"""Language identification with a sparse linear model on character n-grams.

Letters are hashed as runs of one to three characters and weighted by TF-IDF.
A multinomial logistic regression learns from them with the
follow-the-regularised-leader update under L1 and L2 penalties, which leaves
most weights at exactly zero. A temperature, fitted on rows the weights have
not seen, then turns its scores into honest probabilities.

Document frequencies cover every training row. The weights are fitted on at
most ``rows_per_language`` rows of each language and ``most_rows`` in all, chosen
by a hash of their id, so Spark's driver holds a bounded number of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


BUCKETS = 1 << 14
UNKNOWN = "und"
_BATCH = 64
_SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each Unicode code point, itself if it is a letter, else a space."""
    return np.fromiter((c if chr(c).isalpha() else _SPACE for c in range(0x110000)), dtype=np.uint32, count=0x110000)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """How often each hashed run of one to three letters occurs; None for a text without letters."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = _letters()[points]
    if not (letters != _SPACE).any():
        return None
    runs, total = letters.astype(np.uint32), np.zeros(BUCKETS)
    for _ in range(3):
        total += np.bincount((runs * np.uint32(0x9E3779B1)) >> np.uint32(18), minlength=BUCKETS)
        if len(runs) < 2:
            break
        runs = runs[:-1] * np.uint32(0x01000193) + letters[len(letters) - len(runs) + 1 :]
    return total


@dataclass
class LanguageModel:
    """Weights per n-gram bucket and language, with the temperature of their probabilities."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, counts: np.ndarray) -> np.ndarray:
        values = np.log1p(counts) * self.idf
        return values / np.maximum(np.linalg.norm(values, axis=-1, keepdims=True), 1e-12)

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return softmax(self.features(counts) @ self.weights / self.temperature)

    def fit(self, counts: np.ndarray, labels: np.ndarray, epochs: int = 4, alpha: float = 2.0, beta: float = 1.0,
            l1: float = 1e-3, l2: float = 1e-3) -> None:
        """Fit the weights on four fifths of the rows, in the order given, and the temperature on the rest."""
        held = np.arange(len(labels)) % 5 == 4
        z, n = np.zeros_like(self.weights), np.zeros_like(self.weights)
        train = np.flatnonzero(~held)
        for _ in range(epochs):
            for at in range(0, len(train), _BATCH):
                rows = train[at : at + _BATCH]
                x = self.features(counts[rows].astype(np.float64))
                error = softmax(x @ self.weights)
                error[np.arange(len(rows)), labels[rows]] -= 1
                gradient = x.T @ error
                z += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / alpha * self.weights
                n += gradient**2
                shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
                self.weights = -shrunk / ((beta + np.sqrt(n)) / alpha + l2)
        rows = np.flatnonzero(held)
        if len(rows):
            scores = np.concatenate([self.features(counts[r : r + 1].astype(np.float64)) @ self.weights for r in rows])
            steps = np.exp(np.linspace(-4, 4, 161))
            doubt = 1 / (len(rows) + 2)  # smoothed targets: a faultless hold-out is no proof of certainty
            target = np.full(scores.shape, doubt / max(1, scores.shape[1] - 1))
            target[np.arange(len(rows)), labels[rows]] = 1 - doubt
            loss = [-(target * np.log(softmax(scores / t) + 1e-12)).sum() for t in steps]
            self.temperature = float(steps[int(np.argmin(loss))])


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each bucket occurs; bucket -1 counts the texts."""
    seen, texts = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for text in batch.column("text"):
            if (counts := ngram_counts(text.as_py())) is not None:
                seen += counts > 0
                texts += 1
    yield pa.record_batch([pa.array(np.arange(-1, BUCKETS, dtype=np.int32)), pa.array(np.concatenate([[texts], seen]))], ["bucket", "n"])


def _sparse_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, buckets, values = [], [], []
        for row, text in enumerate(batch.column("text")):
            if (counts := ngram_counts(text.as_py())) is not None:
                at = np.flatnonzero(counts).astype(np.int16)
                rows.append(row)
                buckets.append(at.tobytes())
                values.append(counts[at].astype("<f4").tobytes())
        some = pa.array(rows, pa.int64())
        yield pa.record_batch(
            [batch.column("id").take(some).cast(pa.string()), batch.column("lang").take(some), pa.array(buckets, pa.binary()), pa.array(values, pa.binary())],
            ["id", "lang", "buckets", "counts"],
        )


def train_language_model(
    labelled: DataFrame, rows_per_language: int = 1500, most_rows: int = 12_000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """A model of the languages in ``labelled``; rows without a language or without a letter are ignored.

    Without any usable row the model knows no language and predicts ``und``.
    """
    rows = labelled.select(
        F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")
    ).where("lang is not null and text is not null")
    frequency = rows.select("text").mapInArrow(_frequencies, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    seen = dict(frequency.toPandas().itertuples(index=False))
    total = int(seen.get(-1, 0))
    idf = np.log((1 + total) / (1 + np.array([seen.get(b, 0) for b in range(BUCKETS)], dtype=np.float64))) + 1
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not total or not sizes:
        return LanguageModel([], idf, np.zeros((BUCKETS, 0)))
    rows_per_language = min(rows_per_language, max(1, most_rows // len(sizes)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, rows_per_language / n))])[F.col("lang")]
    draw = F.xxhash64("id") / float(1 << 64) + 0.5  # from 0 to 1
    sample = rows.where(draw < share).mapInArrow(_sparse_counts, "id string, lang string, buckets binary, counts binary").toPandas()
    sample = sample.sort_values("id", key=lambda ids: ids.map(lambda i: hash_order(i))).reset_index(drop=True)
    languages = sorted(set(sample["lang"]))
    counts = np.zeros((len(sample), BUCKETS), dtype=np.float16)
    for r, (at, n) in enumerate(zip(sample["buckets"], sample["counts"])):
        counts[r, np.frombuffer(at, np.int16)] = np.minimum(np.frombuffer(n, "<f4"), 60000)
    model = LanguageModel(languages, idf, np.zeros((BUCKETS, len(languages))))
    if languages:
        model.fit(counts, np.searchsorted(languages, sample["lang"]))
    return model


def hash_order(name: str) -> int:
    """A fixed shuffled order of names."""
    value = 0
    for c in name.encode():
        value = (value * 0x01000193 + c + 1) & 0xFFFFFFFF
    return (value * 0x9E3779B1) & 0xFFFFFFFF


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, lang_pred, score)`` for every row: the most probable language and its probability.

    A null text, or one without a letter, is ``und`` with score 0. Ties go to
    the language that sorts first. Repeated rows are each judged alike, and
    other columns are not read. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            texts = batch.column("text")
            for at in range(0, len(texts), _BATCH):
                counts = [ngram_counts(t.as_py()) if model.languages else None for t in texts.slice(at, _BATCH)]
                known = [c for c in counts if c is not None]
                chances = iter(model.probabilities(np.stack(known)) if known else [])
                for c in counts:
                    p = None if c is None else next(chances)
                    names.append(UNKNOWN if p is None else model.languages[int(p.argmax())])
                    scores.append(0.0 if p is None else float(min(p.max(), 1.0)))
            yield pa.record_batch([batch.column("id"), pa.array(names, pa.string()), pa.array(scores)], ["id", "lang_pred", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
