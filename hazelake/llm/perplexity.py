"""A language model of words: a probabilistic suffix tree over their characters.

The tree predicts each character of a word, and the word's end, from the longest
run of preceding characters that it has kept as a context. A context is kept if
it is common enough and predicts differently from the context that is shorter by
one; its distribution is smoothed with that one's. The longest context is all of a
word: its count is never dropped, and smoothed with the tree's prediction in turn.
From there contexts run on into the word before: a word that often follows it is
likelier than by itself, and all others are less so. Texts start and end with an edge,
which counts as a word here. So the order of words matters.
Each language has a tree of its own, and a text's probability is their mixture, so
a text needs no language.

Words are counted once over all texts and kept in a table, where each distinct word
is scored once. Texts look up the `COMMON` most frequent words in a broadcast of
that size; a join finds the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hazelake.llm.tables import stored
from hazelake.llm.words import Words, mix, slices, span_hashes, split_words, text_bytes

LONGEST = 9
# A context within words must make up this share of all training characters ...
LEAST_SHARE = 5e-6
# ... and differ from the shorter one by this much (nats) to be kept.
LEAST_DIVERGENCE = 0.01
# A pair of neighbouring words must make up this share of all training tokens to be kept.
LEAST_PAIR = 1e-6
# Weight of the shorter context's prediction, in observations.
PRIOR = 4.0
# The languages with most texts get trees of their own, others share one.
TREES = 8
# Words sent to every task: about 50 MB.
COMMON = 1_000_000
# Distinct words that a task holds while it counts.
HELD = 2_000_000
BATCH = 50_000
WORD_EDGE, TEXT_END = 0x20, 0x0A
# Bits of a common word's number; there is room for `COMMON` words and two more.
NUMBER = 20

_BASE = np.uint64(0xD6E8FEB86659FD93)
_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def _gather(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The bytes of many spans, one after the other."""
    place = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
    return data[place + np.repeat(start, length)]


def _strings(letters: np.ndarray, length: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(letters.tobytes())]
    return pa.Array.from_buffers(pa.large_string(), len(length), buffers).cast(pa.string())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of the texts of each tree (0: none) in a task, lower-cased, and how often they occur."""

    def summed(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        key, tree, length, n = (np.concatenate(x) for x in list(zip(*parts))[:4])
        letters = np.concatenate([p[4] for p in parts])
        _, one, each = np.unique(key, return_index=True, return_inverse=True)
        start = np.cumsum(length) - length
        total = np.bincount(each, n).astype(np.int64)
        return key[one], tree[one], length[one], total, _gather(letters, start[one], length[one])

    def sent(parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        _, tree, length, n, letters = summed(parts)
        ends = np.concatenate([[0], np.cumsum(length)])
        for a in range(0, len(n), BATCH):
            b = min(a + BATCH, len(n))
            words = _strings(letters[ends[a] : ends[b]], length[a:b])
            yield pa.RecordBatch.from_arrays(
                [words, pa.array(tree[a:b].astype(np.int32)), pa.array(n[a:b])], names=["word", "tree", "n"]
            )

    parts, held = [], 0
    for batch in slices(batches, "text"):
        words = split_words(batch.column(0))
        tree = batch.column(1).to_numpy()[words.doc_index()].astype(np.int64)
        key = words.hash ^ mix(tree.astype(np.uint64) + np.uint64(1))
        _, one, n = np.unique(key, return_index=True, return_counts=True)
        lower = np.where((words.data >= 0x41) & (words.data <= 0x5A), words.data + 32, words.data).astype(np.uint8)
        parts.append((key[one], tree[one], words.length[one], n, _gather(lower, words.start[one], words.length[one])))
        held += len(one)
        if held > HELD:
            parts = [summed(parts)]
            held = len(parts[0][0])
            if held > HELD // 2:
                yield from sent(parts)
                parts, held = [], 0
    if held:
        yield from sent(parts)


@dataclass
class SuffixTree:
    """Kept contexts by length: hashes and totals; hashes, counts and totals of context and next symbol."""

    levels: list[tuple[np.ndarray, ...]] = field(default_factory=list)

    @staticmethod
    def events(letters: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words between edges: all symbols, the place of each predicted one, its word and how many symbols precede it."""
        padded = np.full(len(letters) + 2 * len(sizes), WORD_EDGE, np.uint8)
        word = np.repeat(np.arange(len(sizes)), sizes)
        padded[np.arange(len(letters)) + 2 * word + 1] = letters
        owner = np.repeat(np.arange(len(sizes)), sizes + 1)
        before = np.arange(len(owner)) - np.repeat(np.cumsum(sizes + 1) - sizes - 1, sizes + 1) + 1
        return padded, np.arange(len(owner)) + owner + 1, owner, before

    @staticmethod
    def root(tree: int) -> np.uint64:
        """The empty context of a language's tree."""
        return _SYMBOLS[TEXT_END] ^ np.uint64(tree * 0x9E3779B97F4A7C)

    @staticmethod
    def longer(padded: np.ndarray, at: np.ndarray, hashes: np.ndarray, length: int) -> np.ndarray:
        """Hashes of contexts that begin one symbol earlier."""
        power = np.uint64(pow(int(_BASE), length, 1 << 64))
        return hashes + _SYMBOLS[padded[at - length]] * power

    @staticmethod
    def pair(context: np.ndarray, following: np.ndarray) -> np.ndarray:
        return mix(context ^ (_SYMBOLS[following] << np.uint64(1)))

    def probabilities(self, letters: np.ndarray, sizes: np.ndarray, tree: int) -> np.ndarray:
        """Each word's probability (as its base-10 logarithm) under one language's tree."""
        padded, at, owner, before = self.events(letters, sizes)
        following = padded[at]
        p = np.full(len(at), 1 / 256)
        live, hashes = np.arange(len(at)), np.full(len(at), self.root(tree))
        for length, (contexts, totals, pairs, counts, pair_totals) in enumerate(self.levels):
            if length:
                on = before[live] >= length
                live = live[on]
                hashes = self.longer(padded, at[live], hashes[on], length)
            if not len(live) or not len(contexts):
                break
            key = self.pair(hashes, following[live])
            slot = np.minimum(np.searchsorted(pairs, key), len(pairs) - 1)
            seen = pairs[slot] == key
            total = np.where(seen, pair_totals[slot], 0.0)
            rest = np.flatnonzero(~seen)  # is the context known, if not with this symbol?
            place = np.minimum(np.searchsorted(contexts, hashes[rest]), len(contexts) - 1)
            total[rest] = np.where(contexts[place] == hashes[rest], totals[place], 0.0)
            p[live] = (np.where(seen, counts[slot], 0.0) + PRIOR * p[live]) / (total + PRIOR)
            on = total > 0
            live, hashes = live[on], hashes[on]
        return np.bincount(owner, np.log10(p), len(sizes))


def _counts(batch: pa.RecordBatch, trees: list[int]) -> np.ndarray:
    """How often each word of a batch of the vocabulary occurs in the texts of each tree."""
    return np.stack([batch.column(batch.schema.get_field_index(f"n{t}")).to_numpy() for t in trees], axis=1)


def _count_contexts(length: int, parents: np.ndarray, trees: list[int]):
    """Count what follows contexts of this length whose shorter context is in `parents` (sorted)."""

    def found(letters: np.ndarray, sizes: np.ndarray, counts: np.ndarray, tree: int) -> list[np.ndarray]:
        padded, at, owner, before = SuffixTree.events(letters, sizes)
        on = before >= length
        at, owner = at[on], owner[on]
        hashes = np.full(len(at), SuffixTree.root(tree))
        for n in range(1, length):
            hashes = SuffixTree.longer(padded, at, hashes, n)
        parent = hashes
        if length and len(at):
            on = parents[np.minimum(np.searchsorted(parents, hashes), len(parents) - 1)] == hashes
            at, owner, parent = at[on], owner[on], hashes[on]
            hashes = SuffixTree.longer(padded, at, parent, length)
        return [hashes, parent, padded[at], counts[owner]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            counts, size = _counts(batch, trees), np.diff(offsets)
            parts = []
            for i, tree in enumerate(trees):
                own = np.flatnonzero(counts[:, i])
                parts.append(found(_gather(data, offsets[own], size[own]), size[own], counts[own, i], tree))
            hashes, parent, following, weight = (np.concatenate(x) for x in zip(*parts))
            if not len(hashes):
                continue
            order = np.argsort(SuffixTree.pair(hashes, following))
            hashes, parent, following, weight = hashes[order], parent[order], following[order], weight[order]
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (following[1:] != following[:-1])
            new = np.flatnonzero(new)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes[new].view(np.int64)),
                    pa.array(parent[new].view(np.int64)),
                    pa.array(following[new].astype(np.int32)),
                    pa.array(np.add.reduceat(weight, new)),
                ],
                names=["context", "parent", "next", "count"],
            )

    return run


def grow(vocabulary: DataFrame, text_ends: dict[int, int]) -> SuffixTree:
    """Grow the trees level by level from all counted words and each tree's number of texts.

    Each level has at most 1 / LEAST_SHARE contexts, so the trees fit every task. What is
    rarer than that isn't lost: whole words keep their counts in the vocabulary.
    """
    tree, parents, whole, before = SuffixTree(), np.zeros(0, np.uint64), 0, {}
    for length in range(LONGEST + 1):
        counts = (
            vocabulary.mapInArrow(_count_contexts(length, parents, list(text_ends)), "context long, parent long, next int, count long")
            .groupBy("context", "parent", "next")
            .agg(F.sum("count").alias("count"))
            .withColumn("total", F.sum("count").over(Window.partitionBy("context")))
            .where(F.col("total") >= max(2.0, LEAST_SHARE * whole))
            .toPandas()
        )
        context = counts["context"].to_numpy(np.int64).view(np.uint64)
        parent = counts["parent"].to_numpy(np.int64).view(np.uint64)
        following, count = counts["next"].to_numpy(np.int64), counts["count"].to_numpy(float)
        if length < 2:  # a text's end stands in place of a word's first letter
            for tree_number, ends in text_ends.items():
                above = SuffixTree.root(tree_number)
                edge = SuffixTree.longer(np.array([WORD_EDGE]), np.array([1]), above[None], 1)[0] if length else above
                context, parent = np.append(context, edge), np.append(parent, above)
                following, count = np.append(following, TEXT_END), np.append(count, float(ends))
        if not len(context) or not count.sum():
            break
        names, each = np.unique(context, return_inverse=True)
        totals = np.bincount(each, count)
        whole = whole or count.sum()
        share = count / totals[each]
        if length:
            usual = np.array([before.get(k, 1e-9) for k in zip(parent.tolist(), following.tolist())])
            divergence = np.bincount(each, share * np.log(share / usual))
            kept = divergence >= LEAST_DIVERGENCE
        else:
            kept = np.ones(len(names), bool)
        pairs = SuffixTree.pair(context, following)
        order = np.argsort(pairs)
        tree.levels.append((names, totals, pairs[order], count[order], totals[each][order]))
        before = dict(zip(zip(context.tolist(), following.tolist()), share.tolist()))
        parents = names[kept]
        if not len(parents):
            break
    return tree


def _score_words(shared, trees: list[int], totals: dict[int, tuple[int, int]]):
    """Hash, training count and probability of each distinct word; `totals` has each tree's tokens and distinct words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            size, counts = np.diff(offsets), _counts(batch, trees)
            columns = [pa.array(span_hashes(data, offsets[:-1], size).view(np.int64)), pa.array(counts.sum(axis=1))]
            for i, tree in enumerate(trees):
                spelled = 10.0 ** shared.value.probabilities(data, size, tree)
                columns.append(pa.array(np.log10(_with_count(counts[:, i], spelled, totals[tree])).astype(np.float32)))
            yield pa.RecordBatch.from_arrays(columns, names=["word", "n", *(f"p{t}" for t in trees)])

    return run


def _with_count(n: np.ndarray, spelled: np.ndarray, totals: tuple[int, int]) -> np.ndarray:
    """A word's share of a tree's tokens, smoothed with its spelling: new words are as likely as there are distinct ones."""
    tokens, distinct = totals
    return np.maximum((n + distinct * spelled) / (tokens + distinct), 1e-300)


def _numbers(words: Words, known: np.ndarray) -> np.ndarray:
    """The place of each word among the common ones, and `len(known) + 1` for the others."""
    found, each = np.unique(words.hash, return_inverse=True)
    at = np.searchsorted(known, found)
    at[np.append(known, np.uint64(0))[at] != found] = len(known) + 1
    at[at == len(known)] += 1
    return at[each]


def _neighbours(words: Words, numbers: np.ndarray, edge: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word and each text's end: its text, the number of the word before it, and its own."""
    line = np.full(len(numbers) + len(words.counts) + 1, edge)
    line[np.arange(len(numbers)) + words.doc_index() + 1] = numbers
    return np.repeat(np.arange(len(words.counts)), words.counts + 1), line[:-1], line[1:]


def _count_pairs(shared, least: float):
    """How often pairs of frequent words are neighbours in each tree's texts, and how often the first
    of them has any word after it (numbered as one that isn't common)."""

    def sent(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        pairs, n = (np.concatenate(x) for x in zip(*held))
        pairs, each = np.unique(pairs, return_inverse=True)
        n = np.bincount(each, n).astype(np.int64)
        for a in range(0, len(n), BATCH):
            yield pa.RecordBatch.from_arrays([pa.array(pairs[a : a + BATCH]), pa.array(n[a : a + BATCH])], names=["pair", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, _ = shared.value
        edge, frequent = len(known), np.append(n >= least, [True, False])
        held, total = [], 0
        for batch in slices(batches, "text"):
            words = split_words(batch.column(0))
            owner, before, after = _neighbours(words, _numbers(words, known), edge)
            context = (batch.column(1).to_numpy()[owner].astype(np.int64) << NUMBER | before) << NUMBER
            first, both = frequent[before], frequent[before] & frequent[after]
            held.append(np.unique(np.concatenate([context[first] | edge + 1, (context | after)[both]]), return_counts=True))
            total += len(held[-1][0])
            if total > HELD // 2:
                yield from sent(held)
                held, total = [], 0
        if held:
            yield from sent(held)

    return run


@dataclass
class Successors:
    """What the word before adds to a word's log10 probability in each tree.

    `gains[slot[v]]` is for any word after v, `gains[first + i]` for the pair `pairs[i]`.
    """

    slot: np.ndarray
    pairs: np.ndarray
    first: int
    gains: np.ndarray

    @staticmethod
    def learn(pair: np.ndarray, n: np.ndarray, logs: np.ndarray, trees: list[int]) -> Successors:
        """From counted pairs (see `_count_pairs`) and the words' own probabilities, the edge's last.

        A word keeps back as many observations as it has kept successors, and those of all
        others; they are dealt out by the words' own probabilities, so that all add up to one.
        """
        edge, number = len(logs) - 1, (1 << NUMBER) - 1
        whole = pair & number > edge
        order = np.argsort(pair[whole])
        context, total = pair[whole][order] >> NUMBER, n[whole][order].astype(float)
        pair, n = pair[~whole], n[~whole]
        own, after = np.searchsorted(context, pair >> NUMBER), pair & number
        kinds = np.bincount(own, minlength=len(context))
        left = (total - np.bincount(own, n, len(context)) + kinds) / (total + kinds)
        column = np.searchsorted(trees, context >> NUMBER)
        before, row = np.unique(context & number, return_inverse=True)
        slot = np.zeros(edge + 2, np.int32)
        slot[before] = np.arange(len(before)) + 1
        any_word = np.zeros((len(before) + 1, len(trees)), np.float32)
        any_word[row + 1, column] = np.log10(left)
        pairs, row = np.unique(pair & ((1 << 2 * NUMBER) - 1), return_inverse=True)
        gains = any_word[slot[pairs >> NUMBER]]
        share = n / (total + kinds)[own]
        gains[row, column[own]] = np.log10(left[own] + share / 10.0 ** logs[after, column[own]].astype(float))
        return Successors(slot, pairs, len(any_word), np.concatenate([any_word, gains]))

    def of(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The gains of words `after` others, by tree."""
        row = self.slot[before].astype(np.int64)
        asked = np.flatnonzero(row)
        if len(self.pairs):
            pair = before[asked] << NUMBER | after[asked]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            kept = self.pairs[at] == pair
            row[asked[kept]] = at[kept] + self.first
        return self.gains[row]


def _score_texts(shared, following, trees: list[int]):
    """Sums over each text's common words and over all neighbours, and the hashes of the other words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, values = shared.value
        logs = np.log10(n + 0.5)
        for batch in slices(batches, "text"):
            words = split_words(batch.column(1))
            numbers, doc, rows = _numbers(words, known), words.doc_index(), len(batch)
            seen = numbers < len(known)
            own, place = doc[seen], numbers[seen]
            sums = [np.bincount(own, n[place] > 0, rows).astype(np.int64)]
            sums += [np.bincount(own, x[place], rows).astype(float) for x in (logs, *values.T)]
            owner, before, after = _neighbours(words, numbers, len(known))
            for i, gains in enumerate(following.value.of(before, after).T):
                sums[i + 2] += np.bincount(owner, gains, rows)
            rare = np.concatenate([[0], np.cumsum(np.bincount(doc[~seen], minlength=rows))]).astype(np.int32)
            others = pa.ListArray.from_arrays(pa.array(rare), pa.array(words.hash[~seen].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(words.counts + 1), others, *map(pa.array, sums)],
                names=["id", "tree", "n_tokens", "others", "known", "base", *(f"s{t}" for t in trees)],
            )

    return run


def _common(values: DataFrame, trees: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent words, at most `COMMON` of them: sorted hashes, counts, and probabilities by tree."""
    sizes = sorted(values.where("n > 0").groupBy(F.least("n", F.lit(COMMON)).alias("n")).count().collect(), reverse=True)
    least, total = 1 << 62, 0
    for n, count in sizes:
        total += count
        if total > COMMON:
            break
        least = n
    table = values.where(F.col("n") >= least).toArrow()
    words = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    logs = np.stack([table[f"p{t}"].to_numpy() for t in trees], axis=1)
    return words[order], table["n"].to_numpy()[order], logs[order]


def scores(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str | None = "lang") -> DataFrame:
    """How probable every text is, under the model and under plain word frequencies.

    The model learns from rows where `learns` holds; `lang_col`, if given, deals
    these to trees, and is not looked at in scoring. Tokens are runs of non-blank
    characters, A-Z lower-cased, and one end per text. Columns: `id_col`, `learns`,
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score`,
    `score` (both sums of base-10 logarithms). Null and empty texts are an end alone;
    very long ones are read whole. Repeated rows and ids are each scored, and each
    teach. If no text is there to learn from, `score` is null.
    """
    spark = docs.sparkSession
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("")) if lang_col else F.lit("")
    learns = F.coalesce(learns, F.lit(False))
    largest = docs.where(learns).groupBy(lang.alias("lang")).count().orderBy(F.desc("count"), "lang").limit(TREES).collect()
    tree = F.lit(TREES + 1)
    for i, row in enumerate(largest):
        tree = F.when(lang == row["lang"], i + 1).otherwise(tree)
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).cast("string").alias("text"),
        F.when(learns, tree).otherwise(0).cast("int").alias("tree"),
    )
    texts = {r["tree"]: r["count"] for r in rows.where("tree > 0").groupBy("tree").count().orderBy("tree").collect()}
    trees, n_texts = list(texts) or [1], sum(texts.values())
    by_tree = [F.sum(F.when(F.col("tree") == t, F.col("n")).otherwise(0)).alias(f"n{t}") for t in trees]
    vocabulary = stored(rows.select("text", "tree").mapInArrow(_count_words, "word string, tree int, n long").groupBy("word").agg(*by_tree))
    sizes = [f(f"n{t}") for t in trees for f in (F.sum, lambda c: F.count_if(F.col(c) > 0))]
    seen = F.count_if(F.greatest(*(f"n{t}" for t in trees), F.lit(0)) > 0)
    *sizes, distinct = (x or 0 for x in vocabulary.agg(*sizes, seen).first())
    totals = {t: (sizes[2 * i] + texts.get(t, 0), sizes[2 * i + 1] + 1) for i, t in enumerate(trees)}
    tokens = sum(t[0] for t in totals.values())

    grown = grow(vocabulary, texts or {1: 0})
    shared = spark.sparkContext.broadcast(grown)
    logs = ", ".join(f"p{t} float" for t in trees)
    values = stored(vocabulary.mapInArrow(_score_words(shared, trees, totals), f"word long, n long, {logs}"))
    ends = np.zeros((1, len(trees)))
    for i, (t, n) in enumerate(texts.items()):
        spelled = 10.0 ** grown.probabilities(np.array([TEXT_END], np.uint8), np.array([1]), t)
        ends[0, i] = np.log10(_with_count(np.array([n]), spelled, totals[t]))[0]
    known = _common(values, trees)
    common, least = spark.sparkContext.broadcast(known), max(2.0, LEAST_PAIR * tokens)
    pairs = (
        rows.where("tree > 0")
        .select("text", "tree")
        .mapInArrow(_count_pairs(common, least), "pair long, n long")
        .groupBy("pair")
        .agg(F.sum("n").alias("n"))
        .where((F.col("n") >= least) | (F.col("pair").bitwiseAND((1 << NUMBER) - 1) > len(known[0])))
        .toArrow()
    )
    successors = Successors.learn(pairs["pair"].to_numpy(), pairs["n"].to_numpy(), np.concatenate([known[2], ends]), trees)
    following = spark.sparkContext.broadcast(successors)
    sums = ["known long", "base double", *(f"s{t} double" for t in trees)]
    kind = docs.select(F.col(id_col).alias("id")).schema["id"].dataType.simpleString()
    about = stored(
        rows.mapInArrow(_score_texts(common, following, trees), f"id {kind}, tree int, n_tokens long, others array<long>, {', '.join(sums)}")
        .withColumn("row", F.monotonically_increasing_id())
    )
    rare = (
        about.select("row", F.explode("others").alias("word"))
        .join(values, "word")
        .groupBy("row")
        .agg(
            F.count_if(F.col("n") > 0).alias("more_known"),
            F.sum(F.log10(F.col("n") + 0.5)).alias("more_base"),
            *(F.sum(f"p{t}").alias(f"more_s{t}") for t in trees),
        )
    )

    def whole(name: str) -> Column:
        return F.col(name) + F.coalesce(f"more_{name}", F.lit(0))

    per_token = float(np.log10(tokens + 0.5 * (distinct + (n_texts > 0) + 1)))
    mixed = []
    for i, (t, n) in enumerate(texts.items()):
        mixed.append(whole(f"s{t}") + float(ends[0, i] + np.log10(n / n_texts)))
    likely = F.array_max(F.array(*mixed))
    shares = F.aggregate(F.array(*mixed), F.lit(0.0), lambda total, x: total + F.pow(F.lit(10.0), x - likely))
    return about.join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        (F.col("tree") > 0).alias("learns"),
        "n_tokens",
        (whole("known") + int(n_texts > 0)).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (whole("base") + float(np.log10(n_texts + 0.5)) - F.col("n_tokens") * per_token).alias("base_score"),
        (likely + F.log10(shares) if mixed else F.lit(None).cast("double")).alias("score"),
    )
