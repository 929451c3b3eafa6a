"""Rules that reject unusable texts: repetition, few words, and how well letters follow each other.

The last is the perplexity of a modified Kneser-Ney model of `LONGEST` characters. Spark
counts every such run of all texts, and keeps the runs and their probabilities as a table.
Texts look up the `COMMON` most frequent runs in a broadcast of that size; a join finds
the others. The probabilities are smoothed with those of runs of up to `ORDER` characters.
Characters are folded to 64 classes, so at most 64 ** ORDER shorter runs exist, about 17
million, whatever the size of the corpus. Each language has its own lower and upper limits,
drawn from its own documents: prose lies between endless repetition and noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hazelake.llm.tables import stored
from hazelake.llm.words import EXACT, mix, slices, span_hashes, split_words, text_bytes

LONGEST = 5
ORDER = LONGEST - 1
# Runs sent to every task: about 32 MB.
COMMON = 4_000_000
_BITS = 6
_CLASSES = 1 << _BITS
# Runs counted in a task before they are summed up.
_HELD = 1 << 23
# Bits of surprise are whole multiples of 2 ** -16, so that sums don't depend on their order.
_UNIT = 1 << 16

LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of words in windows that occur twice
WINDOW = 8
SYMBOLS = b"#*$%&|<>"

# Limits lie so many times the width of a language's middle half beyond it, in bits a character.
# The mean of a short text scatters more, so its limits are wider by `SHORT` / sqrt(characters).
FENCES = 2.0
LEAST_WIDTH = 0.04
SHORT = 3.0


def _classes() -> np.ndarray:
    """The class of every code point; 0 is the start of a text."""
    table = (32 + np.arange(0x110000) % 32).astype(np.uint8)
    table[:128] = 31
    for characters, number in ((" \t\n\v\f\r", 1), ("0123456789", 28), (".!?", 29), (",;:'\"()-", 30)):
        table[[ord(c) for c in characters]] = number
    for first in "aA":
        table[ord(first) : ord(first) + 26] = np.arange(2, 28)
    return table


_TABLE = _classes()


def runs(data: np.ndarray, offsets: np.ndarray, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Each character with the `order - 1` before it, as one number, and the texts' bounds in characters."""
    leads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    before = _TABLE[points].astype(np.int32)
    starts = leads[:-1][leads[:-1] < leads[1:]]
    run = before.copy()
    for back in range(1, order):
        before = np.concatenate([before[:1], before[:-1]])
        before[starts] = 0
        run |= before << (_BITS * back)
    return run, leads


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    run, n = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(run, kind="stable")
    run, n = run[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]]))
    return run[first], np.add.reduceat(n, first)


def count_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each run of `LONGEST` characters occurs in all texts: columns `run` and `n`."""

    def sent(run: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(run, pa.int32()), pa.array(n, pa.int64())], ["run", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in slices(batches, text_col):
            parts.append(np.unique(runs(*text_bytes(batch.column(0)), LONGEST)[0], return_counts=True))
            held += len(parts[-1][0])
            if held > _HELD:
                parts = [_summed(parts)]
                held = len(parts[0][0])
                if held > _HELD // 2:
                    yield sent(*parts[0])
                    parts, held = [], 0
        if held:
            yield sent(*_summed(parts))

    return docs.select(text_col).mapInArrow(count, "run int, n long").groupBy("run").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """Surprise, in units of 2 ** -16 bits, of seen runs; of all shorter ones; and of leaving a seen context."""

    runs: np.ndarray
    seen: np.ndarray
    shorter: np.ndarray
    leaving: np.ndarray

    def surprise(self, run: np.ndarray) -> np.ndarray:
        context, end = run >> _BITS, run & ((1 << _BITS * (ORDER - 1)) - 1)
        out = self.leaving[context] + self.shorter[end]
        if len(self.runs):
            at = np.minimum(np.searchsorted(self.runs, run), len(self.runs) - 1)
            found = self.runs[at] == run
            out[found] = self.seen[at[found]]
        return out


def _discounts(c1: float, c2: float, c3: float, c4: float) -> np.ndarray:
    """What runs seen once, twice and more often give up to unseen ones, by how many are seen 1 to 4 times."""
    if not (c1 and c2 and c3):
        return np.array([0.0, 0.5, 1.0, 1.5])
    y = c1 / (c1 + 2 * c2)
    found = np.array([0.0, 1 - 2 * y * c2 / c1, 2 - 3 * y * c3 / c2, 3 - 4 * y * c4 / c3])
    return np.clip(found, [0, 0.1, 0.1, 0.1], [0, 0.9, 1.9, 2.9])


def _smoothed(run: np.ndarray, n: np.ndarray, order: int, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of the given runs after their contexts, and what each context leaves to shorter runs."""
    context, end = run >> _BITS, run & ((1 << _BITS * (order - 1)) - 1)
    size = 1 << _BITS * (order - 1)
    off = _discounts(*(float((n == k).sum()) for k in range(1, 5)))[np.minimum(n, 3)]
    total, given = np.bincount(context, n, size), np.bincount(context, off, size)
    leaves = np.where(total > 0, given / np.maximum(total, 1), 1.0)
    return (n - off) / total[context] + leaves[context] * shorter[end], leaves


def fit(run: np.ndarray, n: np.ndarray) -> Model:
    """The modified Kneser-Ney model of counted runs, sorted by run. Without any, all characters are alike."""
    counts = {ORDER: (run, n)}
    for order in range(ORDER - 1, 0, -1):  # shorter runs count the different characters before them
        longer = counts[order + 1][0] & ((1 << _BITS * order) - 1)
        kinds = np.bincount(longer, minlength=1 << _BITS * order)
        counts[order] = np.flatnonzero(kinds), kinds[kinds > 0]
    shorter = np.full(1, 1 / _CLASSES)
    for order in range(1, ORDER):
        found, leaves = _smoothed(*counts[order], order, shorter)
        every = np.arange(1 << _BITS * order)
        dense = leaves[every >> _BITS] * shorter[every & ((1 << _BITS * (order - 1)) - 1)]
        dense[counts[order][0]] = found
        shorter = dense
    seen, leaves = _smoothed(run, n, ORDER, shorter)
    units = (np.rint(-np.log2(p) * _UNIT).astype(np.int32) for p in (seen, shorter, np.maximum(leaves, 2.0**-40)))
    return Model(run.astype(np.int32), *units)


@dataclass
class CommonRuns:
    """Surprise of the most frequent runs of `LONGEST` characters, sorted by run."""

    runs: np.ndarray
    seen: np.ndarray

    def surprise(self, run: np.ndarray) -> np.ndarray:
        """-1 for runs that aren't held."""
        if not len(self.runs):
            return np.full(len(run), -1, np.int32)
        at = np.minimum(np.searchsorted(self.runs, run), len(self.runs) - 1)
        return np.where(self.runs[at] == run, self.seen[at], -1)


def surprises(counted: DataFrame) -> DataFrame:
    """`run`, `n` and `surprise` of every counted run, in units of 2 ** -16 bits."""
    spark = counted.sparkSession
    end = F.col("run").bitwiseAND((1 << _BITS * ORDER) - 1)
    kinds = counted.groupBy(end.alias("run")).agg(F.count("*").alias("n")).toArrow()
    order = np.argsort(kinds["run"].to_numpy())
    shorter = spark.sparkContext.broadcast(fit(kinds["run"].to_numpy()[order].astype(np.int64), kinds["n"].to_numpy()[order]))
    off = _discounts(*counted.agg(*(F.count_if(F.col("n") == k).cast("double") for k in range(1, 5))).first())

    def smoothed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run, n, total, once, twice, more = (column.to_numpy() for column in batch.columns)
            left = (off[1] * once + off[2] * twice + off[3] * more) / total
            p = (n - off[np.minimum(n, 3)]) / total + left * 2.0 ** (-shorter.value.surprise(run & ((1 << _BITS * ORDER) - 1)) / _UNIT)
            bits = pa.array(np.rint(-np.log2(p) * _UNIT).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), bits], ["run", "n", "surprise"])

    context = Window.partitionBy(F.shiftright("run", _BITS))
    kinds = (F.count_if(seen).over(context) for seen in (F.col("n") == 1, F.col("n") == 2, F.col("n") > 2))
    return counted.select("run", "n", F.sum("n").over(context), *kinds).mapInArrow(smoothed, "run int, n long, surprise int")


def most_frequent(table: DataFrame) -> tuple[CommonRuns, bool]:
    """The most frequent runs, at most `COMMON` of them, and whether these are all."""
    sizes = table.groupBy(F.least("n", F.lit(COMMON)).alias("n")).count().orderBy(F.desc("n")).collect()
    least, total = 1 << 62, 0
    for n, count in sizes:
        total += count
        if total > COMMON:
            break
        least = n
    held = table.where(F.col("n") >= least).select("run", "surprise").toArrow()
    order = np.argsort(held["run"].to_numpy())
    return CommonRuns(held["run"].to_numpy()[order], held["surprise"].to_numpy()[order]), total <= COMMON


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def _repeated_words(words) -> np.ndarray:
    """Number of each text's words in windows that occur twice or more in it."""
    window = words.run_hashes(WINDOW)
    doc = words.doc_index()
    whole = np.flatnonzero(doc[: len(window)] == doc[WINDOW - 1 :]) if len(window) else np.zeros(0, np.int64)
    key = window[whole] ^ mix(doc[whole].astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    twice = whole[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(key) else whole
    edges = np.bincount(twice, minlength=len(doc) + 1) - np.bincount(twice + WINDOW, minlength=len(doc) + 1)
    return _per_text(np.cumsum(edges)[: len(doc)] > 0, words.ptr)


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Number of each text's lines with a word that equal an earlier one."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.concatenate([starts[1:], [len(data)]])
    ends = ends - np.isin(ends - 1, breaks)
    spoken = np.concatenate([[0], np.cumsum(inside)])
    lines = np.flatnonzero((ends > starts) & (spoken[np.minimum(ends, len(data))] > spoken[np.minimum(starts, len(data))]))
    doc = np.searchsorted(offsets, starts[lines], "right") - 1
    key = span_hashes(data, starts[lines], ends[lines] - starts[lines], EXACT) ^ mix(doc.astype(np.uint64) + np.uint64(1))
    first = np.unique(key, return_index=True)[1]
    n = len(offsets) - 1
    return np.bincount(doc, minlength=n) - np.bincount(doc[first], minlength=n)


def measure(column: pa.Array, model: Model | CommonRuns, rare: list[pa.Array] | None = None) -> dict[str, np.ndarray]:
    """Counts of each text of a column, and the bits of surprise of all its characters.

    Runs that the model doesn't hold are left out of the sum; lists of each text's are added to `rare`.
    """
    data, offsets = text_bytes(column)
    words = split_words(column, codes=EXACT)
    inside = ~np.isin(data, np.frombuffer(b" \t\n\v\f\r", np.uint8))
    run, bounds = runs(data, offsets, LONGEST)
    surprise = model.surprise(run)
    if rare is not None:
        unknown = surprise < 0
        ends = np.concatenate([[0], np.cumsum(_per_text(unknown, bounds))]).astype(np.int32)
        rare.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(run[unknown], pa.int32())))
    return {
        "n_words": words.counts,
        "word_chars": _per_text(inside & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _per_text(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), offsets),
        "n_dup_lines": _repeated_lines(data, offsets, inside),
        "n_repeat_words": _repeated_words(words),
        "n_chars": np.diff(bounds),
        "surprise": _per_text(np.maximum(surprise, 0), bounds),
    }


def measured(docs: DataFrame, model: CommonRuns, text_col: str = "text") -> DataFrame:
    """`docs` with the counts of `measure` in place of the text, and the runs that `model` doesn't hold in `rare`."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_chars", "surprise"]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    out = docs.drop(text_col).select("*", *(F.lit(0).cast("long").alias(name) for name in names), F.lit(None).cast("array<int>").alias("rare"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            columns = dict(zip(batch.schema.names, batch.columns))
            rare = []
            found = measure(columns.pop(text_col), shared.value, rare)
            columns |= {name: pa.array(found[name], pa.int64()) for name in names} | {"rare": rare[0]}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return docs.mapInArrow(run, out.schema)


def _with_rare(texts: DataFrame, table: DataFrame) -> DataFrame:
    """`texts` with the surprise of their rare runs added."""
    rows = stored(texts.withColumn("row", F.monotonically_increasing_id()))
    rare = rows.select("row", F.explode("rare").alias("run")).join(table.select("run", F.col("surprise").alias("more")), "run")
    joined = rows.join(rare.groupBy("row").agg(F.sum("more").alias("more")), "row", "left")
    return joined.withColumn("surprise", F.col("surprise") + F.coalesce("more", F.lit(0))).drop("row", "more")


def limits(texts: DataFrame, lang_col: str = "lang") -> DataFrame:
    """Least and greatest bits a character of each language, by its measured texts that pass the plain rules.

    Copies count once, so a text that a third of all documents repeat doesn't set the limits.
    """
    once = texts.where("not base_failed").select(F.col(lang_col).alias("of"), "n_chars", "surprise").distinct()
    spread = once.groupBy("of", F.round(F.col("surprise") / F.col("n_chars") / _UNIT, 3).alias("bits")).count()
    middle = spread.groupBy("of").agg(F.percentile("bits", F.array(F.lit(0.25), F.lit(0.75)), F.col("count")).alias("q"))
    low, high = F.col("q")[0], F.col("q")[1]
    width = FENCES * F.greatest(high - low, F.lit(LEAST_WIDTH))
    return middle.select("of", (low - width).alias("low"), (high + width).alias("high"))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row for each document: `id_col`, the counts of its whole text, `perplexity` a character,
    `base_failed` and `kept`.

    Words are split at ASCII white space. A text fails the plain rules with fewer than `LEAST_WORDS`
    words or if more than `MOST_REPEATED` percent of them stand in `WINDOW`-word windows that it repeats;
    null and empty texts fail, with zeros and a perplexity of null. Others are kept if their perplexity
    lies within their language's limits; texts without a language form one of their own. Repeated
    rows and ids are each judged. Very long texts are read whole, one at a time. An empty table gives
    an empty result. Columns not named are ignored.
    """
    given = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    table = stored(surprises(stored(count_runs(given))))
    common, complete = most_frequent(table)
    repeats = F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED
    texts = measured(given, common)
    texts = (texts if complete else _with_rare(texts, table)).drop("rare")
    texts = stored(texts.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | repeats))
    bits = F.col("surprise") / F.nullif("n_chars", F.lit(0)) / _UNIT
    slack = SHORT / F.sqrt(F.greatest("n_chars", F.lit(1)))
    usual = bits.between(F.col("low") - slack, F.col("high") + slack)
    return texts.join(limits(texts), F.col("lang").eqNullSafe(F.col("of")), "left").select(
        F.col("id").alias(id_col),
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        F.pow(F.lit(2.0), bits).alias("perplexity"),
        "base_failed",
        (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"),
    )
