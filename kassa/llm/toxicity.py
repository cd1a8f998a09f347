"""Toxicity by logistic regression over hashed word n-grams and skip-grams.

The weights are learned by FTRL-proximal: every coordinate has its own learning rate, and the
L1 penalty leaves only the few n-grams that tell, so the weights are small enough to go to
every task. Features keep their full 64-bit hashes; a long text does not hit a weight by
chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.llm.storage import store
from kassa.llm.words import hash_words, mix, slices

# Punctuation and digits separate words.
_SEPARATORS = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in range(256))
# Bytes of a word that make its stem.
STEM = 4


@dataclass(frozen=True)
class Training:
    """``most_examples``: labelled texts used, those whose ids have the smallest hashes.
    ``least_texts``: toxic texts that a feature must occur in. The rest are the rates and
    penalties of FTRL-proximal."""

    most_examples: int = 24_000
    least_texts: int = 4
    epochs: int = 4
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.5


@dataclass(frozen=True)
class Weights:
    """Sorted feature hashes, their weights, and the bias."""

    codes: np.ndarray
    values: np.ndarray
    bias: float


def features(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice of ``texts``: its first text, its number of texts, and the hash and text
    of every word, stem, pair of neighbours and pair with one word between."""
    for first, raw in slices([(text or "").lower() for text in texts]):
        plain = [r.translate(_SEPARATORS) for r in raw]
        words, stems = hash_words(plain), hash_words(plain, head=STEM)
        codes, of = [words.hashes, stems.hashes ^ np.uint64(STEM)], [words.text, words.text]
        for gap in (1, 2):
            inside = words.text[gap:] == words.text[:-gap]
            pair = mix(words.hashes[:-gap] * np.uint64(0x9E3779B97F4A7C15) + words.hashes[gap:] + np.uint64(gap))
            codes.append(pair[inside])
            of.append(words.text[gap:][inside])
        yield first, len(raw), np.concatenate(codes), np.concatenate(of)


def _known(codes: np.ndarray, of: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place in ``known`` and text of each distinct known feature of each text."""
    if not len(known) or not len(codes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    place = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    hit = known[place] == codes
    both = np.unique(of[hit].astype(np.int64) * len(known) + place[hit])
    return both % len(known), both // len(known)


def fit(texts: list[np.ndarray], labels: np.ndarray, codes: np.ndarray, training: Training) -> Weights:
    """FTRL-proximal over ``texts``, each the places in ``codes`` of its features."""
    z, n = np.zeros(len(codes) + 1), np.zeros(len(codes) + 1)
    l1 = np.full(len(codes) + 1, training.l1)
    l1[-1] = 0.0  # the bias

    def weight(at: np.ndarray) -> np.ndarray:
        rate = (training.beta + np.sqrt(n[at])) / training.alpha + training.l2
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1[at], 0) / rate

    order = np.random.default_rng(7)
    for _ in range(training.epochs):
        for k in order.permutation(len(texts)):
            at = np.append(texts[k], len(codes))
            w = weight(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[k]
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / training.alpha * w
            n[at] += slope**2
    w = weight(np.arange(len(codes) + 1))
    used = w[:-1] != 0
    return Weights(codes[used], w[:-1][used], float(w[-1]))


def learn_toxicity(labelled: DataFrame, training: Training = Training()) -> Weights:
    """Weights from ``labelled`` (``doc_id``, ``text``, ``toxic`` 0 or 1); rows without a label
    are left out. Without any rows every text scores one half."""
    rows = labelled.where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"), "text")
    chosen = rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(training.most_examples)
    sample = store(rows.join(chosen, "doc_id", "left_semi"), "toxicity-sample")

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, codes, of in features(batch.column(0).to_pylist()):
                order = np.lexsort((codes, of))
                codes, of = codes[order], of[order]
                new = np.append(True, (codes[1:] != codes[:-1]) | (of[1:] != of[:-1])) if len(codes) else []
                yield pa.RecordBatch.from_arrays([pa.array(codes[new].view(np.int64))], names=["code"])

    toxic = sample.where("toxic = 1").select("text").mapInArrow(seen, "code bigint")
    often = toxic.groupBy("code").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= training.least_texts)
    known = np.sort(np.array([row.code for row in often.select("code").collect()], np.int64).view(np.uint64))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, count, codes, of in features(batch.column(1).to_pylist()):
                place, text = _known(codes, of, known)
                offsets = np.searchsorted(text, np.arange(count + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(place.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, count), lists], names=["toxic", "features"])

    examples = sample.select("toxic", "text").mapInArrow(placed, "toxic int, features array<int>").toArrow()
    texts = [np.asarray(x, np.int64) for x in examples["features"].to_pandas()]
    return fit(texts, examples["toxic"].to_numpy(), known, training)


def score_toxicity(docs: DataFrame, weights: Weights, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of each row of ``docs`` with ``score``: the chance, 0 to 1, that its whole text is
    toxic. Null and empty texts get the score of a text without any telling word."""
    source = docs.select(id_col, text_col)
    schema = T.StructType([source.schema[0], T.StructField("score", T.DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, count, codes, of in features(batch.column(1).to_pylist()):
                place, text = _known(codes, of, weights.codes)
                total = weights.bias + np.bincount(text, weights.values[place], count)
                score = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, count), pa.array(score)], names=schema.names)

    return source.mapInArrow(scored, schema)
