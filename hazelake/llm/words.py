"""Words of whole texts as numpy arrays of 64-bit hashes.

Texts arrive as Arrow columns. Their UTF-8 bytes are split and hashed with
array operations, so no Python object is made per word. Two different words
share a hash with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Bytes of text handled at once; a single longer text is handled alone.
SLICE_BYTES = 1 << 20

_PRIME = 0x9E3779B97F4A7C15 | 1
_SHINGLE = 0xC2B2AE3D27D4EB4F

ASCII_SPACE = bytes([0x20, *range(0x09, 0x0E)])
# All ASCII characters but digits and lower-case letters (texts are folded first).
ASCII_NON_WORD = bytes(
    b for b in range(128) if not (0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or 0x41 <= b <= 0x5A)
)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any bits serve as a bucket."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


def _powers(n: int, base: int = _PRIME) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _byte_codes(folded: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_SHINGLE)) | np.uint64(1)
    if folded:
        codes[0x41:0x5B] = codes[0x61:0x7B]
    return codes


FOLDED, EXACT = _byte_codes(True), _byte_codes(False)
_POWERS = _powers(1 << 10)


def span_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, codes: np.ndarray = FOLDED) -> np.ndarray:
    """Hash of each span of bytes; spans must not be empty. A-Z equal a-z unless `codes` is `EXACT`."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    longest = int(lengths.max())
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(first[-1] + lengths[-1])) - np.repeat(first, lengths)
    values = codes[data[place + np.repeat(starts, lengths)]]
    values *= powers[place]
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64))


@dataclass
class Words:
    """The words of some texts, in order.

    `ptr[i]:ptr[i + 1]` are the words of text i; `start` and `length` are
    byte positions in `data`.
    """

    data: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    length: np.ndarray
    ptr: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.ptr)

    def doc_index(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ptr) - 1), self.counts)

    def run_hashes(self, size: int) -> np.ndarray:
        """Hash of the `size` words from each word on, across texts too."""
        n = max(len(self.hash) - size + 1, 0)
        value = np.zeros(n, np.uint64)
        for i in range(size):
            value = value * np.uint64(_SHINGLE) + self.hash[i : n + i]
        return mix(value)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split_words(column: pa.Array, separators: bytes = ASCII_SPACE, codes: np.ndarray = FOLDED) -> Words:
    """Split every text at runs of the separator bytes and hash its words."""
    data, offsets = text_bytes(column)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    after[edges - 1] = False
    start = np.flatnonzero(inside & ~before)
    length = np.flatnonzero(inside & ~after) + 1 - start
    return Words(data, span_hashes(data, start, length, codes), start, length, np.searchsorted(start, offsets))


def slices(batches, text: str) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut so that each holds about `SLICE_BYTES` of text or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        _, offsets = text_bytes(column)
        first = 0
        while first < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
            end = min(max(end, first + 1), batch.num_rows)
            yield batch.slice(first, end - first)
            first = end


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of every run of `size` words of each text.

    A text with fewer words, but not none, gives its whole sequence as one.
    """
    n, counts = len(words.hash), words.counts
    ends = np.repeat(words.ptr[1:], counts)
    doc = words.doc_index()
    if n >= size:
        value = words.run_hashes(size)
        whole = np.flatnonzero(np.arange(n - size + 1) + size <= ends[: n - size + 1])
        value, owner = value[whole], doc[whole]
    else:
        value, owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        extra = np.zeros(len(short), np.uint64)
        for i in range(size - 1):
            more = counts[short] > i
            at = words.ptr[short[more]] + i
            extra[more] = extra[more] * np.uint64(_SHINGLE) + words.hash[at] + np.uint64(i + 1)
        value, owner = np.concatenate([value, mix(extra)]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        value, owner = value[order], owner[order]
    return value, owner


def distinct_per_text(value: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each text, ascending within it, and the texts' bounds."""
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    first = np.ones(len(value), bool)
    first[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    value, owner = value[first], owner[first]
    return value, np.searchsorted(owner, np.arange(n + 1))


def cut_words(docs: DataFrame, text_col: str, cut_col: str, separators: bytes = ASCII_SPACE) -> DataFrame:
    """`docs` without the words that `cut_col` names in each text.

    `cut_col` holds structs of first word and number of words, in order and apart;
    null or empty leaves the text as it is. What follows a cut word up to the next
    word goes with it.
    """

    def cut(text: str | None, spans: list[dict] | None) -> str | None:
        if not text or not spans:
            return text
        words = split_words(pa.array([text]), separators)
        raw, kept, at = words.data, [], 0
        for first, count in (span.values() for span in spans):
            if first >= len(words.start):
                break
            kept.append(raw[at : words.start[first]].tobytes())
            at = words.start[first + count] if first + count < len(words.start) else len(raw)
        return b"".join([*kept, raw[at:].tobytes()]).decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            columns = dict(zip(batch.schema.names, batch.columns))
            texts = map(cut, columns[text_col].to_pylist(), columns[cut_col].to_pylist())
            columns[text_col] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return docs.mapInArrow(run, docs.schema)
