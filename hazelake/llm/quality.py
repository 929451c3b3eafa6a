"""A text quality classifier: a factorisation machine over whole texts.

A text's features are its hashed words, bands of structure statistics (how long
its words are, how much it shouts, repeats itself or strings symbols together)
and its length. Besides a weight, every feature has a short vector; each pair of
features adds the product of their vectors. Half the squared sum less the sum of
squares gives all pairs together, so scoring takes linear time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazelake.llm.words import Words, slices, split_words, text_bytes

WORD_FEATURES = 1 << 14
BANDS = 16
RANK = 4
# Labelled texts that the classifier is fitted on at most.
SAMPLE_TEXTS = 8_000
ACCEPTED = 0.7

STATISTICS = (
    "words", "word_length", "upper", "digits", "symbols", "sentence_marks", "blanks", "lines",
    "distinct_words", "repeats_next", "symbol_words", "non_ascii",
)
N_FEATURES = WORD_FEATURES + BANDS * len(STATISTICS)


def _statistics(words: Words, offsets: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """The structure statistics of each text, shares as such and sizes as logarithms, from 0 to 1."""
    data, n = words.data, np.maximum(np.diff(offsets), 1)

    def share(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind[data])])
        return (total[offsets[1:]] - total[offsets[:-1]]) / n

    def of(characters: str) -> np.ndarray:
        kind = np.zeros(256, bool)
        kind[list(characters.encode())] = True
        return kind

    count = np.maximum(words.counts, 1)
    doc = words.doc_index()

    def per_word(kind: np.ndarray) -> np.ndarray:
        return np.bincount(doc, kind, len(n)) / count

    same = np.zeros(len(doc), bool)
    same[1:] = (words.hash[1:] == words.hash[:-1]) & (doc[1:] == doc[:-1])
    symbols = of("#$%&*+<=>@[]^_`{|}~!\\")
    letters = symbols[data[words.start + words.length - 1]] if len(doc) else np.zeros(0, bool)
    high = np.arange(256) >= 128
    return np.stack(
        [
            np.log10(1 + words.counts) / 5,
            per_word(words.length) / 20,
            share(of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
            share(of("0123456789")) * 4,
            share(symbols) * 2,
            share(of(".,;:?")) * 8,
            share(of(" \t")) * 3,
            share(of("\n")) * 20,
            distinct / count,
            per_word(same),
            per_word(letters),
            share(high) * 2,
        ],
        axis=1,
    )


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, values and bounds of each text; words weigh 1 together, and so do statistics."""
    words = split_words(column)
    doc, n = words.doc_index(), len(column)
    key = np.unique(doc * WORD_FEATURES + (words.hash % np.uint64(WORD_FEATURES)).astype(np.int64))
    owner, word = np.divmod(key, WORD_FEATURES)
    distinct = np.bincount(owner, minlength=n)
    band = np.minimum(_statistics(words, text_bytes(column)[1], distinct) * BANDS, BANDS - 1).astype(np.int64)
    band += WORD_FEATURES + np.arange(len(STATISTICS)) * BANDS
    owner = np.concatenate([owner, np.repeat(np.arange(n), len(STATISTICS))])
    number = np.concatenate([word, band.ravel()])
    value = np.concatenate(
        [1 / np.sqrt(distinct[owner[: len(word)]]), np.full(band.size, 1 / np.sqrt(len(STATISTICS)))]
    )
    order = np.argsort(owner, kind="stable")
    return number[order], value[order], np.searchsorted(owner[order], np.arange(n + 1))


class FactorisationMachine:
    """Logistic regression with pairwise interactions of low rank."""

    def __init__(self, seed: int = 7):
        self.bias = np.zeros(1)
        self.weights = np.zeros(N_FEATURES)
        self.vectors = np.random.default_rng(seed).normal(0, 0.05, (N_FEATURES, RANK))

    def _parts(self, number, value, ptr):
        owner = np.repeat(np.arange(len(ptr) - 1), np.diff(ptr))
        scaled = self.vectors[number] * value[:, None]
        sums = np.stack([np.bincount(owner, scaled[:, k], len(ptr) - 1) for k in range(RANK)], axis=1)
        squares = np.bincount(owner, (scaled**2).sum(axis=1), len(ptr) - 1)
        linear = np.bincount(owner, self.weights[number] * value, len(ptr) - 1)
        return owner, sums, self.bias[0] + linear + ((sums**2).sum(axis=1) - squares) / 2

    def score(self, number: np.ndarray, value: np.ndarray, ptr: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._parts(number, value, ptr)[2], -30, 30)))

    def fit(self, number, value, ptr, label, rounds: int = 12, batch: int = 128, rate: float = 0.1, shrink: float = 1e-5):
        """Stochastic gradient steps, each scaled by the feature's gradients so far (AdaGrad)."""
        seen = [np.full_like(x, 1e-6) for x in (self.bias, self.weights, self.vectors)]
        order = np.random.default_rng(11)
        for _ in range(rounds if len(label) else 0):
            shuffled = order.permutation(len(label))
            for rows in np.array_split(shuffled, -(-len(label) // batch)):
                length = (ptr[1:] - ptr[:-1])[rows]
                own = np.concatenate([[0], np.cumsum(length)])
                at = np.arange(own[-1]) + np.repeat(ptr[rows] - own[:-1], length)
                n, x = number[at], value[at]
                owner, sums, raw = self._parts(n, x, own)
                error = ((1 / (1 + np.exp(-np.clip(raw, -30, 30)))) - label[rows])[owner] / len(rows)
                used, where = np.unique(n, return_inverse=True)
                slope = np.bincount(where, error * x) + shrink * self.weights[used]
                pairs = (error * x)[:, None] * (sums[owner] - self.vectors[n] * x[:, None])
                pairs = np.stack([np.bincount(where, pairs[:, k]) for k in range(RANK)], axis=1)
                pairs += shrink * self.vectors[used]
                steps = ((self.bias, [0], error[own[:-1]].sum(keepdims=True)), (self.weights, used, slope), (self.vectors, used, pairs))
                for (parameter, place, gradient), past in zip(steps, seen):
                    past[place] += gradient**2
                    parameter[place] -= rate * gradient / np.sqrt(past[place])
        return self


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample: int = SAMPLE_TEXTS) -> FactorisationMachine:
    """A classifier learnt from at most `sample` whole labelled texts, picked by a hash of their id.

    Rows without a label teach nothing. Without any labelled text all scores are 0.5.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("__id"), F.col(label_col).cast("double").alias("label"))
    chosen = docs.select(F.col(id_col).alias("__id")).join(known, "__id").orderBy(F.xxhash64("__id")).limit(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            number, value, ptr = features(batch.column(0))
            rows = [(number[a:b].astype("<i4").tobytes(), value[a:b].astype("<f4").tobytes()) for a, b in zip(ptr[:-1], ptr[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), *(pa.array(x, pa.binary()) for x in zip(*rows))], names=["label", "number", "value"]
            )

    rows = (
        docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "__id")
        .select("text", "label")
        .mapInArrow(run, "label double, number binary, value binary")
        .collect()
    )
    number = np.frombuffer(b"".join(bytes(r["number"]) for r in rows), "<i4").astype(np.int64)
    value = np.frombuffer(b"".join(bytes(r["value"]) for r in rows), "<f4").astype(float)
    ptr = np.concatenate([[0], np.cumsum([len(r["number"]) // 4 for r in rows], dtype=np.int64)])
    return FactorisationMachine().fit(number, value, ptr, np.array([r["label"] for r in rows]))


def scored(docs: DataFrame, model: FactorisationMachine, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """`docs` with `score_col`: 0 to 1, higher for better texts; replaces a column of that name.

    Null and empty texts are scored as texts without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = docs.drop(score_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            score = shared.value.score(*features(batch.column(batch.schema.get_field_index(text_col))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], names=[*batch.schema.names, score_col])

    return rest.mapInArrow(run, rest.select("*", F.lit(0.0).alias(score_col)).schema)
