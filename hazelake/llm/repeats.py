"""Passages that repeat across or within texts, found with a sparse suffix array.

Every window of `min_words` words has an anchor: of all runs of half as many words in
it, the one with the smallest hash. Equal windows have equal anchors at the same place
in them, so only the suffixes that start at an anchor are kept, about one for every 13
words. Each goes to the bucket of its anchor with the words around it that its windows
cover. There the suffixes are sorted, neighbours are compared to see how far they agree
to the right, and matches are extended to the left. Windows that match an earlier place
and touch or overlap make up a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hazelake.llm.tables import stored
from hazelake.llm.words import Words, cut_words, mix, slices, split_words

MIN_WORDS = 50
FLUSH = 700_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
# `at` is the anchor's first word; the first of `count` windows starts `before` words earlier.
_SUFFIX = np.dtype([("anchor", "<u8"), ("id", "<i8"), ("at", "<i4"), ("before", "<u2"), ("count", "<u2")])
_RANGE = np.dtype([("id", "<i8"), ("start", "<i8"), ("end", "<i8"), ("first_id", "<i8")])


def _anchor_words(min_words: int) -> int:
    return -(-min_words // 2)


def _steps(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... for each length."""
    return np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _suffixes(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes at anchors, and hashes of the words around each anchor that its windows cover.

    A suffix with `count` windows has `min_words` - anchor + `count` - 1 such words.
    `id` is the text's index.
    """
    if not (words.counts >= min_words).any():
        return np.zeros(0, _SUFFIX), np.zeros(0, np.uint64)
    size = _anchor_words(min_words)
    n = len(words.hash) - min_words + 1
    first = np.flatnonzero(np.arange(n) + min_words <= np.repeat(words.ptr[1:], words.counts)[:n])
    owner = words.doc_index()[first]
    anchors = words.run_hashes(size)
    place = first + np.lib.stride_tricks.sliding_window_view(anchors, min_words - size + 1).argmin(axis=1)[first]
    new = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    found = np.zeros(len(new), _SUFFIX)
    found["count"] = np.diff(np.append(new, len(place)))
    place, first, owner = place[new], first[new], owner[new]
    found["anchor"], found["id"], found["at"], found["before"] = anchors[place], owner, place - words.ptr[owner], place - first
    around = min_words - size - 1 + found["count"].astype(np.int64)
    step = _steps(around)
    return found, words.hash[np.repeat(first, around) + step + size * (step >= np.repeat(place - first, around))]


def _lengths(found: np.ndarray, min_words: int) -> np.ndarray:
    """How many words around its anchor each suffix has."""
    return min_words - _anchor_words(min_words) - 1 + found["count"].astype(np.int64)


def _contents(found: np.ndarray, words: np.ndarray, min_words: int) -> np.ndarray:
    """A hash of each suffix; suffixes whose windows are all equal share it."""
    lengths = _lengths(found, min_words)
    weights = np.multiply.accumulate(np.full(int(lengths.max()), _ODD))
    content = np.add.reduceat(words * weights[_steps(lengths)], np.cumsum(lengths) - lengths)
    return mix(content + found["anchor"]) + found["before"] * _ODD + found["count"]


def _take(words: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The words of some rows, one row after the other."""
    return words[np.repeat(begins, lengths) + _steps(lengths)]


def _ranges(doc: np.ndarray, start: np.ndarray, end: np.ndarray, origin: np.ndarray) -> np.ndarray:
    out = np.zeros(len(doc), _RANGE)
    out["id"], out["start"], out["end"], out["first_id"] = doc, start, end, origin
    return out


def _joined(ranges: np.ndarray) -> np.ndarray:
    """Ranges of words, where those of one text that touch or overlap are one; the smallest `first_id` stays."""
    if not len(ranges):
        return ranges
    ranges = ranges[np.lexsort((ranges["start"], ranges["id"]))]
    text = np.cumsum(np.diff(ranges["id"], prepend=ranges["id"][0]) != 0) << 32
    reached = np.maximum.accumulate(text + ranges["end"])
    first = np.flatnonzero(np.append(True, (text + ranges["start"])[1:] > reached[:-1]))
    out = ranges[first]
    out["end"] = np.maximum.reduceat(ranges["end"], first)
    out["first_id"] = np.minimum.reduceat(ranges["first_id"], first)
    return out


def _drop_copies(found: np.ndarray, content: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The earliest of suffixes whose windows are all equal, by number, and the others' ranges of words."""
    order = np.lexsort((found["at"], found["id"]))
    found = found[order]
    _, first, group = np.unique(content[order], return_index=True, return_inverse=True)
    first = first[group]
    kept = order[first == np.arange(len(found))]
    later = (found["id"] != found["id"][first]) | (found["at"] != found["at"][first])
    copies, origin = found[later], found["id"][first[later]]
    start = copies["at"].astype(np.int64) - copies["before"]
    return kept, _joined(_ranges(copies["id"], start, start + copies["count"] + min_words - 1, origin))


def _send(text: str, min_words: int, buckets: int):
    """Rows of suffixes with their words, by bucket, and rows of ranges that were found to repeat on the way."""

    def flush(held: list) -> pa.RecordBatch:
        found, content, words = (np.concatenate(x) for x in zip(*held))
        held.clear()
        kept, ranges = _drop_copies(found, content, min_words)
        lengths = _lengths(found, min_words)
        begins = (np.cumsum(lengths) - lengths)[kept]
        found, lengths = found[kept], lengths[kept]
        bucket = ((mix(found["anchor"]) >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        found, bucket, begins, lengths = found[order], bucket[order], begins[order], lengths[order]
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
        rows = list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(bucket)]))
        # Bucket by bucket, so that no index of all words is held.
        around = (_take(words, begins[a:b], lengths[a:b]).view(np.uint8).reshape(-1, 4)[:, :3].tobytes() for a, b in rows)
        blobs = [found[a:b].tobytes() for a, b in rows], list(around)
        spread = int(mix(found["anchor"][:1])[0]) % buckets
        return pa.RecordBatch.from_arrays(
            [
                pa.array([*bucket[cuts].tolist(), spread], pa.int32()),
                pa.array([*blobs[0], None], pa.binary()),
                pa.array([*blobs[1], ranges.tobytes()], pa.binary()),
            ],
            names=["bucket", "suffixes", "words"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in slices(batches, text):
            batch = batch.filter(batch.column(0).is_valid())
            found, words = _suffixes(split_words(batch.column(batch.schema.get_field_index(text))), min_words)
            if not len(found):
                continue
            found["id"] = batch.column(0).to_numpy()[found["id"]]
            held.append((found, _contents(found, words, min_words), (words >> np.uint64(40)).astype("<u4")))
            total += int(found["count"].sum())
            if total >= FLUSH:
                yield flush(held)
                held, total = [], 0
        if held:
            yield flush(held)

    return run


def repeated_windows(found: np.ndarray, words: np.ndarray, min_words: int) -> np.ndarray:
    """Ranges of words that also stand at an earlier place (by id, then position), from suffixes and their words."""
    reach = min_words - _anchor_words(min_words)
    lengths = _lengths(found, min_words)
    _, group, times = np.unique(found["anchor"], return_inverse=True, return_counts=True)
    met = np.flatnonzero(times[group] > 1)
    met = met[np.lexsort((found["at"][met], found["id"][met]))]
    if not len(met):
        return np.zeros(0, _RANGE)
    begins = np.cumsum(lengths) - lengths
    words, found, lengths = _take(words, begins[met], lengths[met]), found[met], lengths[met]
    doc, at, before = found["id"], found["at"].astype(np.int64), found["before"].astype(np.int64)
    least = before - found["count"] + 1
    row, step = np.repeat(np.arange(len(found)), lengths), _steps(lengths) - np.repeat(before, lengths)
    left, right = np.zeros((len(found), reach), np.uint64), np.zeros((len(found), reach), ">u4")
    left[row[step < 0], -1 - step[step < 0]] = words[step < 0]
    right[row[step >= 0], step[step >= 0]] = words[step >= 0]

    # Sort the suffixes; `agree` is the number of words after the anchor that each shares with the one before it.
    suffix = np.concatenate([found["anchor"].astype(">u8")[:, None].view(np.uint8), right.view(np.uint8)], axis=1)
    order = np.argsort(suffix.view(f"S{suffix.shape[1]}").ravel(), kind="stable")
    right, anchor = right[order], found["anchor"][order]
    differ = np.ones((len(found), reach + 1), bool)
    differ[1:, :-1] = right[1:] != right[:-1]
    agree = differ.argmax(axis=1)
    agree[0] = -1
    agree[1:][anchor[1:] != anchor[:-1]] = -1

    # A window that starts `back` words before the anchor must agree on these and on `reach - back` words after it.
    out, behind, part = [], np.zeros(len(found), np.uint64), np.zeros(len(found), np.uint64)
    for back in range(reach + 1):
        if back:
            behind = mix(behind + left[:, back - 1] + _ODD)
        part[order] = np.cumsum(agree < reach - back)
        own = np.flatnonzero((least <= back) & (back <= before))
        if not len(own):
            continue
        _, first, group = np.unique(mix(behind[own] + part[own] * _ODD), return_index=True, return_inverse=True)
        origin = own[first[group]]
        later = (doc[own] != doc[origin]) | (at[own] != at[origin])
        own, origin = own[later], origin[later]
        out.append(_ranges(doc[own], at[own] - back, at[own] - back + min_words, doc[origin]))
    return _joined(np.concatenate(out))


def _compare(min_words: int):
    def batch(ranges: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ranges[c].copy()) for c in _RANGE.names], names=list(_RANGE.names))

    def matches(suffixes: list[bytes], words: list[bytes]) -> pa.RecordBatch:
        raw = np.frombuffer(b"".join(words), np.uint8).reshape(-1, 3).astype(np.uint64)
        words = raw[:, 0] | raw[:, 1] << np.uint64(8) | raw[:, 2] << np.uint64(16)
        return batch(repeated_windows(np.frombuffer(b"".join(suffixes), _SUFFIX), words, min_words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes, words, bucket = [], [], None
        for rows in batches:
            for b, s, w in zip(rows.column(0).to_pylist(), rows.column(1), rows.column(2)):
                if not s.is_valid:
                    yield batch(np.frombuffer(w.as_py(), _RANGE))
                    continue
                if b != bucket and suffixes:
                    yield matches(suffixes, words)
                    suffixes, words = [], []
                bucket = b
                suffixes.append(s.as_py())
                words.append(w.as_py())
        if suffixes:
            yield matches(suffixes, words)

    return run


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """Every passage of `min_words` words or more that also stands at an earlier place.

    Earlier means in a text with a smaller id, or before it in the same text; so
    the first copy of a passage is never listed under its own text. Columns:
    `id_col`, `start_word` (from 0), `n_words`, `first_id` (a text with an
    earlier copy of it, or of a part). Touching and overlapping passages are joined.
    Words are runs of non-blank characters, A-Z lower-cased. Null, empty and
    shorter texts and rows without an id give nothing; rows that repeat an id
    count as one text. Words around an anchor are compared by 24 bits of their
    hashes, so one passage in some 16 million may be a word too long.
    """
    if not 2 <= min_words < 1 << 16:
        raise ValueError("min_words must be from 2 to 65535")
    spark = docs.sparkSession
    buckets = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
        .mapInArrow(_send("text", min_words, buckets), "bucket int, suffixes binary, words binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_compare(min_words), "id long, start long, end long, first_id long")
    )
    in_order = Window.partitionBy("id").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        ranges.withColumn("new", F.when(F.col("start") <= reached, 0).otherwise(1))
        .withColumn("passage", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_id").alias("first_id"))
        .select(
            F.col("id").alias(id_col),
            F.col("start").alias("start_word"),
            (F.col("end") - F.col("start")).alias("n_words"),
            "first_id",
        )
    )


def without_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """`docs` with every repeated passage cut but for its first copy; all columns stay.

    A text that loses all its words becomes empty; nulls stay null.
    """
    spans = (
        repeated_passages(docs, id_col, text_col, min_words)
        .groupBy(id_col)
        .agg(F.sort_array(F.collect_list(F.struct("start_word", "n_words"))).alias("__cut"))
        .withColumnRenamed(id_col, "__id")
    )
    joined = docs.join(stored(spans), F.col(id_col).cast("long") == F.col("__id"), "left")
    return cut_words(joined, text_col, "__cut").drop("__id", "__cut")
