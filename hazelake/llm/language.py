"""The language of a text, from known words first and then from pieces of words.

A word seen in training adds its logarithmic frequency in each language. For any
other word its longest character n-grams that training knows speak in its place:
if none of 5 characters is known, those of 4, and so on down to single letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazelake.llm.words import Words, slices, span_hashes, split_words

UNKNOWN = "und"
LONGEST = 5
# Labelled texts that the model is fitted on, and how often a word or piece must stand there.
SAMPLE_TEXTS = 10_000
LEAST_COUNT = 3

NOT_A_LETTER = bytes(b for b in range(128) if not chr(b).isalpha())


def _grams(words: Words, chosen: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and word of every run of `size` characters in the chosen words."""
    start, length = words.start[chosen], words.length[chosen]
    owner = np.repeat(np.arange(len(chosen)), length)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(length) - length, length) + np.repeat(start, length)
    begins = (words.data[place] & 0xC0) != 0x80  # continuation bytes are no characters of their own
    place, owner = place[begins], owner[begins]
    first = np.flatnonzero(owner[size - 1 :] == owner[: len(owner) - size + 1]) if len(owner) >= size else owner[:0]
    after = np.append(place, 0)[first + size]
    inside = np.append(owner, -1)[first + size] == owner[first]
    end = np.where(inside, after, (start + length)[owner[first]])
    return span_hashes(words.data, place[first], end - place[first]), owner[first]


def _count(text: str, lang: str):
    """Counts of words (size 0) and n-grams per language, summed up within each slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            words = split_words(batch.column(batch.schema.get_field_index(text)), NOT_A_LETTER)
            names, code = np.unique(batch.column(batch.schema.get_field_index(lang)).to_pylist(), return_inverse=True)
            code = code[words.doc_index()]
            for size in range(LONGEST + 1):
                found, owner = (words.hash, code) if not size else _grams(words, np.arange(len(code)), size)
                owner = owner if not size else code[owner]
                order = np.lexsort((owner, found))
                found, owner = found[order], owner[order]
                new = np.ones(len(found), bool)
                new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
                new = np.flatnonzero(new)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(new), size, np.int32)),
                        pa.array(found[new].view(np.int64)),
                        pa.array(names[owner[new]].tolist(), pa.string()),
                        pa.array(np.diff(np.append(new, len(found)))),
                    ],
                    names=["size", "hash", "lang", "count"],
                )

    return run


class LanguageModel:
    """Logarithmic frequencies per language of words and n-grams, found by their hash."""

    def __init__(self, size: np.ndarray, hashes: np.ndarray, lang: np.ndarray, count: np.ndarray):
        self.languages, lang = np.unique(lang.astype(str), return_inverse=True)
        self.tables = []
        for n in range(LONGEST + 1):
            own = size == n
            keys, at = np.unique(hashes[own].view(np.uint64), return_inverse=True)
            counts = np.full((len(keys), len(self.languages)), 0.5)
            np.add.at(counts, (at, lang[own]), count[own])
            self.tables.append((keys, np.log(counts / counts.sum(axis=0)) if len(keys) else counts))

    def _look_up(self, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, values = self.tables[size]
        if not len(keys):
            return np.zeros(len(hashes), bool), np.zeros(len(hashes), int)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return keys[at] == hashes, at

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and its share of the probability, for each text."""
        n, k = len(column), len(self.languages)
        words = split_words(column, NOT_A_LETTER)
        has_letter = [bool(t) and any(map(str.isalpha, t)) for t in column.to_pylist()]
        if not k:
            return [UNKNOWN] * n, np.zeros(n)
        _, some, each = np.unique(words.hash, return_index=True, return_inverse=True)
        values = np.zeros((len(some), k))
        known, at = self._look_up(0, words.hash[some])
        values[known] = self.tables[0][1][at[known]]
        rest = np.flatnonzero(~known)
        for size in range(LONGEST, 0, -1):
            if not len(rest):
                break
            grams, owner = _grams(words, some[rest], size)
            known, at = self._look_up(size, grams)
            owner, at = owner[known], at[known]
            hits = np.bincount(owner, minlength=len(rest))
            for j in range(k):
                total = np.bincount(owner, self.tables[size][1][at, j], len(rest))
                values[rest, j] = np.divide(total, hits, out=np.zeros(len(rest)), where=hits > 0)
            rest = rest[hits == 0]
        doc = words.doc_index()
        totals = np.stack([np.bincount(doc, values[each, j], n) for j in range(k)], axis=1)
        best = totals.argmax(axis=1)
        share = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        named = [str(self.languages[b]) if ok else UNKNOWN for b, ok in zip(best, has_letter)]
        return named, np.where(has_letter, share, 0.0)


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE_TEXTS) -> LanguageModel:
    """A model of at most `sample` different whole texts with a language, picked by a hash of the text.

    Copies count once, so a text that many rows repeat neither fills the sample nor outweighs
    others; where copies name different languages, the first by name counts.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.xxhash64(text_col).alias("h"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")
    )
    bound = rows.select("h").distinct().orderBy("h").limit(sample).agg(F.max("h")).first()[0]
    counts = (
        rows.where(F.col("h") <= F.lit(bound))
        .groupBy("h")
        .agg(F.first("text").alias("text"), F.min("lang").alias("lang"))
        .select("text", "lang")
        .mapInArrow(_count("text", "lang"), "size int, hash long, lang string, count long")
        .groupBy("size", "hash", "lang")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= LEAST_COUNT)
        .toPandas()
    )
    return LanguageModel(*(counts[c].to_numpy() for c in ("size", "hash", "lang", "count")))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """`docs` with `lang_pred` and `score` (replacing columns of these names).

    A text without any letter, null and empty ones included, is `und` with score 0;
    so is every text if the model knows no language. Letters of scripts that
    training never saw give equal scores; the first language by name is then named.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            named, share = shared.value.predict(batch.column(batch.schema.get_field_index(text_col)))
            columns = [*batch.columns, pa.array(named, pa.string()), pa.array(share)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "lang_pred", "score"])

    schema = rest.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rest.mapInArrow(run, schema)

