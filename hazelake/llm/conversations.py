"""Conversations brought into the form that chat training expects, by the cheapest edits.

A well-formed conversation is empty, or has an optional system turn and then pairs of a
user's and an assistant's turn. Turns can be kept, dropped, given to the other speaker,
or added without text. The cheapest edits are those of a shortest path over the turns
and the four states a conversation can be in. It is found with the Four-Russians method:
costs to the end of the conversation, less the smallest of them, take few different
values, so the effect of every block of `BLOCK` turns on each of them is tabled once,
and conversations are then read a block at a time.

Spark finds the faults of single turns and gathers one letter a turn. Texts are shuffled
once, to be put in order, and stream past the edits; no conversation is held in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

DROP, ADD, RENAME, TRUNCATED = 3, 2, 2, 1
BLOCK = 4

# States: nothing said yet, after the system's, the user's, the assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The state after the turn that an added or renamed one must be, and after a kept one by role.
_NEXT = (USER, USER, ASSISTANT, USER)
_KEPT = ({START: SYSTEM}, {START: USER, SYSTEM: USER, ASSISTANT: USER}, {USER: ASSISTANT}, {})
_ROLE = {USER: "user", ASSISTANT: "assistant"}

# Kinds of turns: by role (system, user, assistant, other), the same truncated, and to be dropped.
_KINDS, _GONE = 9, 8
# Costs from each state to the end, once no turn is left.
_END = (0, 2 * ADD, ADD, 0)

# Turns without a number come first.
_NO_TURN = -(1 << 63)
# Turn numbers gathered in one group before groups are joined to a conversation.
_GROUP_BITS = 10

def _before(kind: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end from each state before a turn, given those after it."""
    costs = [DROP + cost for cost in after]
    if kind != _GONE:
        extra = TRUNCATED if kind >= 4 else 0
        costs = [min(c, RENAME + extra + after[_NEXT[state]]) for state, c in enumerate(costs)]
        for state, kept in _KEPT[kind % 4].items():
            costs[state] = min(costs[state], extra + after[kept])
    for _ in range(3):
        costs = [min(c, ADD + costs[_NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


@cache
def _tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All cost vectors less their minimum, and for each of them and each turn, and each
    block of turns, the number of the vector before it and what the minimum grows by."""
    vectors, numbers, following, grown = [_END], {_END: 0}, [], []
    for vector in vectors:
        for kind in range(_KINDS):
            costs = _before(kind, vector)
            least = min(costs)
            costs = tuple(c - least for c in costs)
            if costs not in numbers:
                numbers[costs] = len(vectors)
                vectors.append(costs)
            following.append(numbers[costs])
            grown.append(least)
    one, one_grown = np.reshape(following, (-1, _KINDS)), np.reshape(grown, (-1, _KINDS))
    block, block_grown = one, one_grown
    for _ in range(BLOCK - 1):  # a turn before blocks that are tabled already
        rows = len(vectors)
        block_grown = (block_grown[:, None, :] + one_grown[block].transpose(0, 2, 1)).reshape(rows, -1)
        block = one[block].transpose(0, 2, 1).reshape(rows, -1)
    return vectors, one, one_grown, block, block_grown


@cache
def _expanded(state: int, kinds: tuple[int, ...], after: int) -> tuple[str, int]:
    """The first in ASCII order of the cheapest edits of a block, and the state they lead to."""
    costs = [_tables()[0][after]]
    for kind in reversed(kinds):
        costs.append(_before(kind, costs[-1]))
    edits = ""
    for kind, here, there in zip(kinds, costs[:0:-1], costs[-2::-1]):
        extra = TRUNCATED if kind >= 4 else 0
        while here[state] != DROP + there[state] and here[state] == ADD + here[_NEXT[state]]:
            edits, state = edits + "I", _NEXT[state]
        kept = None if kind == _GONE else _KEPT[kind % 4].get(state)
        if here[state] == DROP + there[state]:
            edits += "D"
        elif kept is not None and here[state] == extra + there[kept]:
            edits, state = edits + "K", kept
        else:
            edits, state = edits + "R", _NEXT[state]
    return edits, state


def cheapest_edits(kinds: np.ndarray) -> tuple[int, str]:
    """Cost of the cheapest edits of a conversation, and their initials."""
    vectors, one, one_grown, block, block_grown = _tables()
    head = len(kinds) % BLOCK
    blocks = kinds[head:].reshape(-1, BLOCK)
    parts = [((kind,), kind, one, one_grown) for kind in kinds[:head].tolist()]
    codes = blocks @ _KINDS ** np.arange(BLOCK - 1, -1, -1)
    parts += [(tuple(b), code, block, block_grown) for b, code in zip(blocks.tolist(), codes.tolist())]
    vector, cost, after = 0, 0, []
    for _, code, following, grown in reversed(parts):
        after.append(vector)
        cost += int(grown[vector, code])
        vector = following[vector, code]
    edits, state = [], START
    for (part, *_), right in zip(parts, reversed(after)):
        letters, state = _expanded(state, part, int(right))
        edits.append(letters)
    edits.append("I" * (_END[state] // ADD))
    return cost + vectors[vector][START], "".join(edits)


def _audits(letters: pd.Series) -> pd.DataFrame:
    rows = []
    for text in letters:
        codes = np.frombuffer(text.encode(), np.uint8).astype(np.int64) - ord("a")
        role, fault = codes % 4, codes // 4
        pairs = role[:-1] * 4 + role[1:]
        illegal = len(pairs) - int(np.isin(pairs, [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1]).sum())
        counts = np.bincount(fault, minlength=4).tolist()
        rows.append((counts[3], counts[2], counts[1], illegal, *cheapest_edits(np.where(fault > 1, _GONE, codes))))
    return pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def _ordered(turns: DataFrame, id_col: str) -> DataFrame:
    """Turns with their place: by number, those without one first, ties by a hash of role and text."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    return turns.select(
        F.col(id_col).alias("id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_NO_TURN)).alias("place"),
        F.xxhash64(role, text).alias("key"),
        role.alias("role"),
        text.alias("text"),
    )


def _joined(order: str) -> Column:
    """The letters of a group, in order."""
    entries = F.array_sort(F.collect_list(F.struct(*order.split(), "letters")))
    return F.array_join(F.transform(entries, lambda entry: entry["letters"]), "")


def audit(turns: DataFrame, id_col: str = "conv_id", expected: DataFrame | None = None) -> DataFrame:
    """Faults of every conversation and the cheapest edits that mend it.

    `turns` has the columns `id_col`, `turn`, `role` and `text`; others are ignored.
    A turn's first fault counts: `blank`, `duplicate` (role and text said before) or
    `truncated` (the last character but white space is none of `.!?`). `illegal` counts
    neighbours whose roles don't follow each other, `gaps` the missing turn numbers (null
    beyond a long). `audit` names the edits in order: K keep, R rename, D drop, I insert;
    of equally cheap ones the first in ASCII order. Blank and duplicate turns must go.

    Null roles and texts count as empty, and turns without an id as one conversation.
    Turns with the same number are ordered by a hash of role and text, so copies stand
    together. Conversations named in `expected` (a table with `id_col`) but without
    turns have zeros and no edits. An empty table gives an empty result.
    """
    said = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    fault = F.when(said == "", 3).when(F.substring(said, -1, 1).isin(".", "!", "?"), 0).otherwise(1)
    role = F.substring("role", 1, 1)
    role = F.when(role == "s", 0).when(role == "u", 1).when(role == "a", 2).otherwise(3)
    copies = (
        _ordered(turns, id_col)
        .select("id", "turn", "place", "key", role.alias("role"), fault.alias("fault"))
        .groupBy("id", "turn", "place", "key")
        .agg(F.min("role").alias("role"), F.min("fault").alias("fault"), F.count("*").cast("int").alias("n"))
    )
    repeated = (
        copies.groupBy(F.col("id").alias("of"), F.col("key").alias("same"))
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
        .where("first < last")
    )
    letter = "char(97 + 4 * {} + role)"
    fault, later = "if(place > first and fault < 3, 2, fault)", "greatest(fault, 2)"
    groups = (
        copies.join(repeated, F.col("id").eqNullSafe(F.col("of")) & (F.col("key") == F.col("same")), "left")
        .withColumn("letters", F.expr(f"concat({letter.format(fault)}, repeat({letter.format(later)}, n - 1))"))
        .groupBy("id", F.shiftright("place", _GROUP_BITS).alias("part"))
        .agg(
            _joined("place key").alias("letters"),
            F.size(F.collect_set("turn")).alias("turns"),
            F.min("turn").alias("first"),
            F.max("turn").alias("last"),
        )
    )
    whole = groups.groupBy("id").agg(
        _joined("part").alias("letters"),
        F.try_subtract(F.try_subtract(F.max("last"), F.min("first")), F.sum("turns") - 1).alias("gaps"),
        F.count("last").alias("numbered"),
    )
    if expected is not None:
        none = expected.select(F.col(id_col).alias("id"), F.lit("").alias("letters"), F.lit(0).cast("long"), F.lit(0))
        whole = whole.union(none).groupBy("id").agg(*(F.max(name).alias(name) for name in ("letters", "gaps", "numbered")))
    report = "blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return whole.select(
        F.col("id").alias(id_col),
        F.when(F.col("numbered") > 0, F.col("gaps")).otherwise(0).alias("gaps"),
        F.pandas_udf(_audits, report)("letters").alias("report"),
    ).select(id_col, "gaps", "report.*")


def _in_order(turns: DataFrame, audits: DataFrame, id_col: str) -> DataFrame:
    """Each conversation's audit and then its turns, in order, within one partition."""
    report = F.struct(*(name for name in audits.columns if name != id_col))
    heads = audits.select(F.col(id_col).alias("id"), report.alias("report"))
    rows = _ordered(turns, id_col).drop("turn").unionByName(heads, allowMissingColumns=True)
    return rows.repartition("id").sortWithinPartitions("id", F.desc_nulls_last("report.audit"), "place", "key")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Id, role and text of each turn after the edits; a report instead of the role starts a conversation."""
    owner, edits, state = None, iter(""), START

    def added(until: str) -> Iterator[tuple]:
        nonlocal state
        for edit in edits:
            if edit != "I":
                return edit
            state = _NEXT[state]
            yield owner, _ROLE[state], ""
        return until

    for batch in batches:
        columns = (batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("id", "report", "role", "text"))
        for row_id, report, role, text in zip(*columns):
            if report is not None:
                yield from added("")
                owner, edits, state = row_id, iter(report["audit"]), START
                yield owner, report, None
                continue
            edit = yield from added("D")
            if edit == "K":
                state = _KEPT["sua".index(role[0])][state]
                yield owner, role, text
            elif edit == "R":
                state = _NEXT[state]
                yield owner, _ROLE[state], text
    yield from added("")


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + len(row[-1] or "")
        if size > 1 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def repaired(turns: DataFrame, audits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The turns of every conversation after the edits of its audit: `id_col`, `turn` (from 0), `role`, `text`."""
    spark = turns.sparkSession
    out = spark.createDataFrame([], turns.select(id_col).schema).selectExpr(
        f"`{id_col}`", "0L as turn", "'' as role", "'' as text"
    )
    schema = to_arrow_schema(out.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            number = 0
            for owner, role, text in _edited(batches):
                if text is None:
                    number = 0
                else:
                    yield owner, number, role, text
                    number += 1

        return _batches(rows(), schema)

    return _in_order(turns, audits, id_col).mapInArrow(run, out.schema)


def digested(turns: DataFrame, audits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """`audits` with `repaired_sha256`, the digest of the repaired conversation's lines `role:text`."""
    out = audits.select(id_col, *(c for c in audits.columns if c != id_col), F.lit("").alias("repaired_sha256"))
    schema = to_arrow_schema(out.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            head, digest, between = None, None, b""
            for owner, role, text in _edited(batches):
                if text is not None:
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
                    continue
                if head:
                    yield *head, digest.hexdigest()
                head, digest, between = (owner, *role.values()), hashlib.sha256(), b""
            if head:
                yield *head, digest.hexdigest()

        return _batches(rows(), schema)

    return _in_order(turns, audits, id_col).mapInArrow(run, out.schema)
