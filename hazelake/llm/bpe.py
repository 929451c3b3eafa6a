"""Byte-pair encoding of whole texts with a published vocabulary, and decoding.

Encoding speculates and verifies. The longest vocabulary entries, taken greedily
from the left, are proposed as a word's tokens. They are its encoding exactly if
no two neighbours would have merged differently, so every neighbouring pair is
looked up, for all new words at once, in a table of pairs known to stand side by
side. Only words that fail are merged step by step.

The vocabulary is a `tokenizers` JSON file of the word-end kind: NFC, lower case,
words split by pattern, bytes as characters, `</w>` at a word's end.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from hazelake.llm.words import slices

VOCABULARY_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
# Words, chunks and pairs whose tokens a task remembers; beyond that it starts anew.
REMEMBERED = 600_000
# Characters at which Python splits a text, though the vocabulary's pattern has them in words.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if it
    prints, else the next free one from U+0100 on."""
    printing = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printing else next(spare)) for b in range(256)]


class Encoder:
    """Tokens of words and texts under one vocabulary."""

    def __init__(self, specification: str):
        about = json.loads(specification)
        model = about["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {tuple(pair): i for i, pair in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in about["added_tokens"]}
        self.strings = {i: s for s, i in [*self.ids.items(), *self.special.items()]}
        self.longest = max(map(len, self.ids))
        steps = about["pre_tokenizer"]["pretokenizers"]
        self.words = regex.compile(steps[0]["pattern"]["Regex"])
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.table = dict(enumerate(byte_characters()))
        self.pairs: dict[int, bool] = {}  # may the two tokens stand side by side?
        self.tokens: dict[str, bytes] = {}  # of words
        self.known: dict[str, bytes] = {}  # of chunks between white space

    def spelled(self, word: str) -> str:
        return word.encode().decode("latin-1").translate(self.table)

    def merged(self, symbols: list[str]) -> list[int]:
        """The exact encoding: merge the pair of least rank, leftmost first, while there is one."""
        rank, none = self.ranks.get, len(self.ranks)
        ranks = [rank(pair, none) for pair in zip(symbols, symbols[1:])]
        while ranks and (least := min(ranks)) < none:
            i = ranks.index(least)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((symbols[i - 1], symbols[i]), none)
            if i < len(ranks):
                ranks[i] = rank((symbols[i], symbols[i + 1]), none)
        return [self.ids[s] for s in symbols if s in self.ids]

    def _letters(self, token: str) -> list[str]:
        if not token.endswith(WORD_END):
            return list(token)
        body = token[: -len(WORD_END)]
        return [*body[:-1], body[-1:] + WORD_END]

    def proposed(self, word: str) -> list[int]:
        """Greedy longest matches; empty if some part matches nothing."""
        out, at, n, ids = [], 0, len(word), self.ids
        while at < n:
            whole = ids.get(word[at:] + WORD_END)
            if whole is not None:
                out.append(whole)
                return out
            for end in range(min(n - 1, at + self.longest), at, -1):
                token = ids.get(word[at:end])
                if token is not None:
                    break
            else:
                return []
            out.append(token)
            at = end
        return []

    def compatible(self, left: int, right: int) -> bool:
        """Do these tokens, written together, encode as themselves? A left one of -1 asks for the right one alone."""
        tokens = [right] if left < 0 else [left, right]
        return self.merged([c for t in tokens for c in self._letters(self.strings[t])]) == tokens

    def learn(self, words: list[str]) -> None:
        """Find the tokens of new words: propose, verify all pairs together, merge the rest."""
        spelled = [self.spelled(w) for w in words]
        tokens = [self.proposed(w) for w in spelled]
        length = np.array([len(t) for t in tokens])
        flat = np.array([i for t in tokens for i in t], np.int64)
        left = np.concatenate([[-1], flat[:-1]]) if len(flat) else flat
        first = (np.cumsum(length) - length)[length > 0]
        left[first] = -1
        asked = (length[np.repeat(np.arange(len(words)), length)] == 1) | (left >= 0)
        codes, which = np.unique((left[asked] + 1) * len(self.strings) + flat[asked], return_inverse=True)
        answers = np.ones(len(codes), bool)
        for i, code in enumerate(codes.tolist()):
            answer = self.pairs.get(code)
            if answer is None:
                answer = self.pairs[code] = self.compatible(code // len(self.strings) - 1, code % len(self.strings))
            answers[i] = answer
        wrong = np.zeros(len(words), bool)
        wrong[np.repeat(np.arange(len(words)), length)[asked][~answers[which]]] = True
        wrong |= length == 0
        for i in np.flatnonzero(wrong).tolist():
            tokens[i] = self.merged([*spelled[i][:-1], spelled[i][-1] + WORD_END])
        flat = np.array([i for t in tokens for i in t], "<u4").tobytes()
        ends = np.cumsum([4 * len(t) for t in tokens]).tolist()
        for word, start, end in zip(words, [0, *ends], ends):
            self.tokens[word] = flat[start:end]

    def chunks(self, text: str) -> list[str]:
        """The text in normal form, cut at white space, which no word crosses."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # no final form of sigma
        text = text.lower()
        return self.words.findall(text) if SEPARATORS.search(text) else text.split()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = []
        for text in texts:
            parts = self.parts.split(text or "") if "<|" in (text or "") else [text or ""]
            split.append([self.special[p] if i % 2 else self.chunks(p) for i, p in enumerate(parts)])
        if len(self.known) + len(self.tokens) + len(self.pairs) > REMEMBERED:
            self.known, self.tokens, self.pairs = {}, {}, {}
        new = {c for parts in split for p in parts if isinstance(p, list) for c in p} - self.known.keys()
        new = {c: self.words.findall(c) for c in new}
        if words := {w for found in new.values() for w in found} - self.tokens.keys():
            self.learn(sorted(words))
        for chunk, found in new.items():
            self.known[chunk] = b"".join([self.tokens[w] for w in found])
        known = self.known.__getitem__
        return [
            b"".join(b"".join(map(known, p)) if isinstance(p, list) else p.to_bytes(4, "little") for p in parts)
            for parts in split
        ]

    def decode(self, ids: bytes | None) -> str:
        """The tokens' strings, one blank between them; this vocabulary names no other decoder."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def _vocabulary(spark: SparkSession, path: str | None):
    """The file as the driver reads it, sent to every task: a fixed size of about 2 MB."""
    with open(path or vocabulary_path(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _with_columns(batch: pa.RecordBatch, new: dict[str, pa.Array]) -> pa.RecordBatch:
    columns = dict(zip(batch.schema.names, batch.columns)) | new
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def encode(docs: DataFrame, text_col: str = "text", path: str | None = None, *, decoded: bool = False) -> DataFrame:
    """`docs` with `token_ids` (little-endian unsigned 32-bit integers) and `n_tokens`,
    and on request `decoded`, the text that the tokens decode to.

    Whole texts are encoded, very long ones too, without tokens for their start and end;
    the strings of special tokens in a text count as these tokens. Null and empty texts
    have no tokens. Columns named like the new ones are replaced.
    """
    vocabulary = _vocabulary(docs.sparkSession, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Encoder(vocabulary.value)  # as long as the task, since workers live on with what modules hold
        for batch in slices(batches, text_col):
            ids = own.encode(batch.column(batch.schema.get_field_index(text_col)).to_pylist())
            counts = pa.array([len(x) // 4 for x in ids], pa.int64())
            new = {"token_ids": pa.array(ids, pa.binary()), "n_tokens": counts}
            if decoded:
                new["decoded"] = pa.array(map(own.decode, ids), pa.string())
            yield _with_columns(batch, new)

    new = ["token_ids binary", "n_tokens long", *(["decoded string"] if decoded else [])]
    rest = docs.drop(*(column.split()[0] for column in new))
    return rest.mapInArrow(run, _schema(rest, ", ".join(new)))


def decode(docs: DataFrame, ids_col: str = "token_ids", path: str | None = None) -> DataFrame:
    """`docs` with `decoded`, the text of the tokens; null and empty ids give an empty text."""
    vocabulary = _vocabulary(docs.sparkSession, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Encoder(vocabulary.value)
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index(ids_col)).to_pylist()
            yield _with_columns(batch, {"decoded": pa.array(map(own.decode, ids), pa.string())})

    rest = docs.drop("decoded")
    return rest.mapInArrow(run, _schema(rest, "decoded string"))


def _schema(docs: DataFrame, new: str):
    from pyspark.sql.types import StructType

    return StructType([*docs.schema.fields, *StructType.fromDDL(new).fields])
