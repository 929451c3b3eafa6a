"""Passages of benchmark items in training texts, found with an FM-index.

Each shard of the corpus (some megabytes of text) gets an index of its own: the
Burrows-Wheeler transform of its words in a wavelet tree, and every eighth
suffix position. All test phrases are searched backwards through it together.
Words that no phrase holds can't be part of a match; they split the shard's text
into stretches, and only those as long as the shortest phrase are indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazelake.llm.words import ASCII_NON_WORD, cut_words, slices, split_words

PHRASE_WORDS = 10
# Phrases that one pass over the texts looks for; they are sent to every task.
PHRASES_PER_PASS = 200_000
SAMPLE_EVERY = 8


class WaveletTree:
    """How often a symbol stands before a position, for many questions at once."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.bits = max(1, int(n_symbols - 1).bit_length())
        self.ones = np.zeros((self.bits, len(symbols) + 1), np.int64)
        for level in range(self.bits):  # stable by the leading bits: nodes lie side by side
            bit = (symbols >> (self.bits - 1 - level)) & 1
            np.cumsum(bit, out=self.ones[level, 1:])
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        start, end = np.zeros_like(before), before
        for level in range(self.bits):
            ones = self.ones[level]
            bit = (symbol >> (self.bits - 1 - level)) & 1
            zeros = len(ones) - 1 - ones[-1]
            start = np.where(bit, zeros + ones[start], start - ones[start])
            end = np.where(bit, zeros + ones[end], end - ones[end])
        return end - start

    def access(self, at: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(at)
        for level in range(self.bits):
            ones = self.ones[level]
            bit = ones[at + 1] - ones[at]
            at = np.where(bit, len(ones) - 1 - ones[-1] + ones[at], at - ones[at])
            symbol = symbol * 2 + bit
        return symbol


class FMIndex:
    """Index of a sequence of symbols from 1 up; `n_symbols` counts the end mark 0 too."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        symbols = np.append(symbols, 0)
        suffixes = self._suffix_array(symbols)
        before = symbols[suffixes - 1]
        self.less = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=n_symbols))])
        self.tree = WaveletTree(before, n_symbols)
        self.sampled = suffixes % SAMPLE_EVERY == 0
        self.samples = suffixes[self.sampled]
        self.sample_number = np.cumsum(self.sampled) - 1
        self.n = len(symbols)

    @staticmethod
    def _suffix_array(symbols: np.ndarray) -> np.ndarray:
        rank, step, n = symbols.astype(np.int64), 1, len(symbols)
        while True:  # the end mark is unique and least, so ranks become distinct
            after = np.zeros(n, np.int64)
            after[: max(n - step, 0)] = rank[step:] + 1
            key = rank * (int(rank.max()) + 2) + after
            order = np.argsort(key, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
            if rank[order[-1]] == n - 1:
                return order
            step *= 2

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each phrase; phrases end in the last column."""
        first, last = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n, np.int64)
        for back in range(phrases.shape[1]):
            on = np.flatnonzero((lengths > back) & (first < last))
            symbol = phrases[on, phrases.shape[1] - 1 - back]
            first[on] = self.less[symbol] + self.tree.rank(symbol, first[on])
            last[on] = self.less[symbol] + self.tree.rank(symbol, last[on])
        return first, last

    def locate(self, at: np.ndarray) -> np.ndarray:
        """Positions of suffixes, by steps back to the nearest sampled one."""
        at, steps = at.copy(), np.zeros(len(at), np.int64)
        while len(on := np.flatnonzero(~self.sampled[at])):
            symbol = self.tree.access(at[on])
            at[on] = self.less[symbol] + self.tree.rank(symbol, at[on])
            steps[on] += 1
        return self.samples[self.sample_number[at]] + steps


def _phrases(text: str, size: int):
    """Distinct runs of `size` words of each item; a shorter item is one phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            words = split_words(batch.column(1), ASCII_NON_WORD)
            items, found = [], []
            for item, a, b in zip(batch.column(0).to_pylist(), words.ptr[:-1].tolist(), words.ptr[1:].tolist()):
                own = {words.hash[i : min(i + size, b)].tobytes() for i in range(a, max(b - size, a) + 1) if b > a}
                items += [item] * len(own)
                found += own
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(found, pa.binary())], names=["item", "phrase"])

    return run


def _stretches(symbols: np.ndarray, ptr: np.ndarray, shortest: int) -> np.ndarray:
    """Positions of known words (over 0) in stretches of `shortest` or more within a text."""
    known = symbols > 0
    new = np.ones(len(symbols), bool)
    new[1:] = known[1:] != known[:-1]
    new[ptr[(ptr > 0) & (ptr < len(symbols))]] = True
    new = np.flatnonzero(new)
    length = np.diff(np.append(new, len(symbols)))
    return np.flatnonzero(np.repeat(known[new] & (length >= shortest), length))


def _find(text: str, phrases: list[bytes], items: list[list[str]]):
    """Add to each row what these phrases hit: word spans and item ids."""
    lengths = np.array([len(p) // 8 for p in phrases])
    width = int(lengths.max())
    table = np.zeros((len(phrases), width), np.uint64)
    for i, p in enumerate(phrases):
        table[i, width - lengths[i] :] = np.frombuffer(p, np.uint64)
    vocabulary = np.unique(table[np.arange(width) >= width - lengths[:, None]])
    coded = np.searchsorted(vocabulary, table) + 2  # 0 ends the shard, 1 parts stretches
    shortest = int(lengths.min())

    def hits(words) -> tuple[np.ndarray, np.ndarray]:
        """First word and phrase of every occurrence."""
        none = np.zeros(0, np.int64)
        at = np.searchsorted(vocabulary, words.hash)
        known = vocabulary[np.minimum(at, len(vocabulary) - 1)] == words.hash
        places = _stretches(np.where(known, at + 2, 0), words.ptr, shortest)
        if not len(places):
            return none, none
        ends = np.searchsorted(words.ptr, places, "right")
        gap = (np.diff(places) != 1) | (np.diff(ends) != 0)
        shift = np.concatenate([[0], np.cumsum(gap)])
        symbols = np.ones(len(places) + int(shift[-1]), np.int64)
        origin = np.zeros(len(symbols), np.int64)
        symbols[np.arange(len(places)) + shift] = at[places] + 2
        origin[np.arange(len(places)) + shift] = places
        index = FMIndex(symbols, len(vocabulary) + 2)
        first, last = index.search(coded, lengths)
        count = np.maximum(last - first, 0)
        phrase = np.repeat(np.arange(len(phrases)), count)
        step = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count)
        return origin[index.locate(first[phrase] + step)], phrase

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            words = split_words(batch.column(batch.schema.get_field_index(text)), ASCII_NON_WORD)
            start, phrase = hits(words)
            order = np.argsort(start, kind="stable")
            start, phrase = start[order], phrase[order]
            doc = np.searchsorted(words.ptr, start, "right") - 1
            spans, named = [[] for _ in range(len(batch))], [set() for _ in range(len(batch))]
            for d, s, p in zip(doc.tolist(), (start - words.ptr[doc]).tolist(), phrase.tolist()):
                end, own = s + int(lengths[p]), spans[d]
                named[d].update(items[p])
                if own and s <= own[-1]["start"] + own[-1]["count"]:
                    own[-1]["count"] = max(own[-1]["count"], end - own[-1]["start"])
                else:
                    own.append({"start": s, "count": end - s})
            columns = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
            columns["__words"] = pa.array(words.counts.astype(np.int64))
            for name, new in (("__spans", spans), ("__items", [sorted(x) for x in named])):
                kind = columns[name].type
                before = columns[name].to_pylist()
                columns[name] = pa.array([a + b for a, b in zip(before, new)], kind)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return run


def _merged(column: pd.Series) -> pd.Series:
    """Spans that touch or overlap joined into one, in order."""
    out = []
    for spans in column:
        own = []
        for start, count in sorted((s["start"], s["count"]) for s in spans):
            if own and start <= own[-1]["start"] + own[-1]["count"]:
                own[-1]["count"] = max(own[-1]["count"], start + count - own[-1]["start"])
            else:
                own.append({"start": start, "count": count})
        out.append(own)
    return pd.Series(out)


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    size: int = PHRASE_WORDS,
) -> DataFrame:
    """`docs` with `n_words`, `spans` and `items` (replacing columns of these names).

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased.
    A phrase is `size` consecutive words of an item; a shorter item is one phrase.
    `spans` holds the merged runs of words that phrases cover, as first word and
    count; `items` the ids, as sorted strings, of items with a phrase in the text.
    Null and empty texts have no words. Items without an id still cover words;
    those without words match nothing. The benchmark may be of any size: its
    phrases are searched in passes of `PHRASES_PER_PASS` over the same rows.
    """
    phrases = (
        benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text"))
        .mapInArrow(_phrases("text", size), "item string, phrase binary")
        .groupBy("phrase")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    passes = max(1, -(-phrases.count() // PHRASES_PER_PASS))
    names = [c for c in docs.columns if c not in ("n_words", "spans", "items")]
    out = docs.select(
        *names,
        F.lit(0).cast("long").alias("__words"),
        F.array().cast("array<struct<start:bigint,count:bigint>>").alias("__spans"),
        F.array().cast("array<string>").alias("__items"),
    )
    for i in range(passes):
        own = phrases.where(F.pmod(F.xxhash64("phrase"), F.lit(passes)) == i).collect() if passes > 1 else phrases.collect()
        if not own:
            own_phrases, own_items = [b"\0" * 8], [[]]  # still counts the words
        else:
            own_phrases, own_items = [bytes(r["phrase"]) for r in own], [r["items"] for r in own]
        out = out.mapInArrow(_find(text_col, own_phrases, own_items), out.schema)
    spans = F.col("__spans")
    if passes > 1:
        spans = F.pandas_udf(_merged, out.schema["__spans"].dataType)(spans)
    return out.select(
        *names,
        F.col("__words").alias("n_words"),
        spans.alias("spans"),
        F.array_sort(F.array_distinct("__items")).alias("items"),
    )


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per text: words, words hit by benchmark phrases, and a digest of the items hit."""
    hits = benchmark_hits(docs.select(id_col, "text"), benchmark)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["count"])
    return hits.select(
        id_col,
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def decontaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with the words of benchmark phrases cut from the texts; all columns stay."""
    rest = F.struct(*[c for c in docs.columns if c != text_col], F.lit(0).alias("__none"))
    hits = benchmark_hits(docs.select(rest.alias("__rest"), F.col(text_col).alias("text")), benchmark)
    return cut_words(hits, "text", "spans", ASCII_NON_WORD).select(
        *[F.col("text").alias(c) if c == text_col else F.col("__rest")[c].alias(c) for c in docs.columns]
    )
