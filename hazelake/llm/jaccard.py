"""Near-duplicate texts: an exact Jaccard join on sets of word shingles.

The join links two texts when their sets overlap by 80 percent or more and
returns the groups that the links form. It runs in three steps:

1. *Blocking.* Two linked sets of similar size differ in a bounded number of
   shingles. Each set is dealt into somewhat more parts than that bound, so two
   linked sets have several parts in common, word for word. Parts are exchanged
   by their hash; equal ones tie their texts to the smallest id among them.
2. *Families.* Ties form families. A text first drops its weakest ties, but
   never so many that two linked texts could lose all the parts they share;
   so a line common to many texts doesn't merge their families.
3. *T-occurrence search.* Inside a family, each set is looked up in an inverted
   index of the others. Short lists are merged and counted, long ones are only
   probed by binary search for texts that can still reach the needed overlap.

Families too large for one task are searched in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hazelake.llm.components import components
from hazelake.llm.tables import stored
from hazelake.llm.words import distinct_per_text, mix, shingles, slices, split_words

SHINGLE_WORDS = 5
# Shingles that a mapper gathers before it sends parts on, and that one search holds.
FLUSH = 700_000
BLOCK = 1_000_000


def _size_classes() -> np.ndarray:
    """Smallest size of each class; sizes within a factor of 5/4 are at most one class apart."""
    return np.array([-(-(5**c) // 4**c) for c in range(1, 130) if 5**c < 4**c * 2**40], dtype=np.int64)


_LOWEST = _size_classes()


def _parts(sizes: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class, number of parts and surplus of parts for sets of these sizes.

    Linked sets whose smaller one is in class c differ in at most a quarter of
    its size, so of `parts` parts at least `surplus` are equal. `step` 0 is the
    set's own class, 1 the one below, where it may be the larger partner.
    """
    c = np.searchsorted(_LOWEST, sizes, "right") - 1 - step
    differ = (_LOWEST[np.maximum(c + 1, 0)] - 1) // 4
    surplus = 1 + differ // 4
    return c, differ + surplus, surplus


def _sets(batch: pa.RecordBatch, text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    column = batch.column(batch.schema.get_field_index(text))
    return distinct_per_text(*shingles(split_words(column), size), len(column))


def _sums(values: np.ndarray, ptr: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[ptr[1:]] - total[ptr[:-1]]


def _describe(text: str, size: int):
    """Per text: number of shingles, set fingerprint and how many ties it may drop."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            values, ptr = _sets(batch, text, size)
            n, spare = np.diff(ptr), []
            for step in (0, 1):
                _, parts, surplus = _parts(n, step)
                filled = _dealt(values, ptr, parts)[2]
                spare.append(np.maximum((surplus - (parts - filled) - 1) // 2, 0))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(n.astype(np.int64)),
                    pa.array(_sums(values, ptr).view(np.int64)),
                    pa.array(_sums(mix(values), ptr).view(np.int64)),
                    *map(pa.array, spare),
                ],
                names=["id", "n", "f1", "f2", "spare0", "spare1"],
            )

    return run


def _dealt(values: np.ndarray, ptr: np.ndarray, parts: np.ndarray):
    """Deal each set into its number of parts by the shingles' leading bits.

    Returns each part's first shingle, its number and the parts filled per set.
    Values ascend within a set, so parts lie side by side.
    """
    owner = np.repeat(np.arange(len(parts)), np.diff(ptr))
    part = ((values >> np.uint64(32)) * parts[owner].astype(np.uint64)) >> np.uint64(32)
    first = np.ones(len(values), bool)
    first[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(first)
    return first, part[first], np.bincount(owner[first], minlength=len(parts)), owner[first]


def _signatures(values: np.ndarray, ptr: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and set index of every part; the last bit tells which size class it is for."""
    n, found, owners = np.diff(ptr), [], []
    for step in (0, 1):
        c, parts, surplus = _parts(n, step)
        if not len(values):
            continue
        first, part, filled, owner = _dealt(values, ptr, parts)
        sums = np.add.reduceat(mix(values), first)
        few = np.flatnonzero((n > 3) & (parts - filled >= surplus))
        if len(few):  # so many empty parts that these may be all that linked sets share
            at = np.repeat(few, parts[few])
            number = np.arange(len(at)) - np.repeat(np.cumsum(parts[few]) - parts[few], parts[few])
            taken = np.isin(at * (1 << 40) + number, owner * (1 << 40) + part.astype(np.int64))
            owner = np.concatenate([owner, at[~taken]])
            part = np.concatenate([part, number[~taken].astype(np.uint64)])
            sums = np.concatenate([sums, np.zeros(int((~taken).sum()), np.uint64)])
        keep = n[owner] > 3  # smaller sets link only with equal ones
        owner, part, sums = owner[keep], part[keep], sums[keep]
        level = c[owner].astype(np.uint64)
        found.append(mix(sums + part * np.uint64(0x9E3779B97F4A7C15) + level) & ~np.uint64(1) | level & np.uint64(1))
        owners.append(owner)
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(found), np.concatenate(owners)


def _post(text: str, size: int, buckets: int):
    """Send every part's hash and text id to the bucket of the hash."""

    def flush(held: list) -> Iterator[pa.RecordBatch]:
        seen, hashes, ids = {}, [], []
        for values, ptr, doc in held:
            keys = zip(_sums(values, ptr).tolist(), _sums(mix(values), ptr).tolist())
            for i, key in enumerate(keys):
                seen[key] = min(seen.get(key, doc[i]), doc[i])  # equal sets meet by their fingerprint
        kept = np.array(sorted(set(seen.values())), np.int64)
        for values, ptr, doc in held:
            h, owner = _signatures(values, ptr)
            own = np.isin(doc, kept)[owner]
            hashes.append(h[own])
            ids.append(doc[owner[own]])
        h, doc = np.concatenate(hashes), np.concatenate(ids)
        bucket = ((h >> np.uint64(40)) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        bucket, h, doc = bucket[order], h[order].astype(np.uint32), doc[order]
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
        ends = np.append(cuts[1:], len(bucket))
        rows = zip(cuts.tolist(), ends.tolist())
        yield pa.RecordBatch.from_arrays(
            [pa.array(bucket[cuts]), pa.array([h[a:b].tobytes() + doc[a:b].tobytes() for a, b in rows], pa.binary())],
            names=["bucket", "posts"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in slices(batches, text):
            batch = batch.filter(batch.column(0).is_valid())
            if not batch.num_rows:
                continue
            values, ptr = _sets(batch, text, size)
            held.append((values, ptr, batch.column(0).to_numpy()))
            total += len(values)
            if total >= FLUSH:
                yield from flush(held)
                held, total = [], 0
        if held:
            yield from flush(held)

    return run


def _tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie the texts of equal parts to the smallest id among them, at most one tie for each part of a text.

    Rows come bucket by bucket.
    """

    def ties(blobs: list[bytes]) -> pa.RecordBatch:
        counts = [len(x) // 12 for x in blobs]
        h = np.concatenate([np.frombuffer(x, np.uint32, n) for x, n in zip(blobs, counts)])
        doc = np.concatenate([np.frombuffer(x, np.int64, n, 4 * n) for x, n in zip(blobs, counts)])
        order = np.lexsort((doc, h))
        h, doc = h[order], doc[order]
        first = np.flatnonzero(np.diff(h.astype(np.int64), prepend=-1))
        hub = np.repeat(doc[first], np.diff(np.append(first, len(h))))
        tied = doc != hub
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[tied]), pa.array(hub[tied]), pa.array((h[tied] & 1).astype(np.int32))], names=["id", "hub", "level"]
        )

    held, bucket = [], None
    for batch in batches:
        for b, posts in zip(batch.column(0).to_pylist(), batch.column(1)):
            if b != bucket and held:
                yield ties(held)
                held = []
            bucket = b
            held.append(posts.as_py())
    if held:
        yield ties(held)


def _as_sets(text: str, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            values, ptr = _sets(batch, text, size)
            blobs = [values[a:b].tobytes() for a, b in zip(ptr[:-1].tolist(), ptr[1:].tolist())]
            columns = [batch.column(batch.schema.get_field_index(c)) for c in ("id", "family", "blocks")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(blobs, pa.binary())], names=["id", "family", "blocks", "items"])

    return run


def t_occurrence_links(ids: np.ndarray, sets: list[np.ndarray], block: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links (100 * overlap >= 80 * union) that connect what all links connect.

    With `block`, only sets of different blocks are compared. Every set is a
    query for sets that are as large or larger: they must share `need` items.
    Of the query's inverted lists the longest `probed` are left out of the
    merge; a text seen fewer than `need - probed` times there can't qualify.
    """
    sizes = np.array([len(x) for x in sets])
    order = np.argsort(sizes, kind="stable")
    ids, sets, sizes = ids[order], [sets[i] for i in order], sizes[order]
    side = np.zeros(len(ids), int) if block is None else block[order]
    owner = np.repeat(np.arange(len(ids)), sizes)
    items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    names, items = np.unique(items, return_inverse=True)
    lists = np.argsort(items, kind="stable")  # owners ascend within each inverted list
    keys = items[lists] * len(ids) + owner[lists]
    begins = np.searchsorted(items[lists], np.arange(len(names) + 1))
    owners = owner[lists]
    place = np.empty(len(lists), np.int64)  # where each set stands in the lists of its items
    place[lists] = np.arange(len(lists))
    group = np.arange(len(ids))
    links, at = [], np.concatenate([[0], np.cumsum(sizes)])
    for q, size in enumerate(sizes.tolist()):
        if not size:
            continue
        own = items[at[q] : at[q + 1]]
        begin, end = place[at[q] : at[q + 1]] + 1, begins[own + 1]
        length = end - begin
        need = -(-4 * size // 5)
        probed = need - max(1, need // 4)
        by_length = np.argsort(length, kind="stable")
        short, long = by_length[: size - probed], by_length[size - probed :]
        short = short[length[short] > 0]
        total = int(length[short].sum())
        if not total:
            continue
        steps = np.arange(total) - np.repeat(np.cumsum(length[short]) - length[short], length[short])
        seen, times = np.unique(owners[np.repeat(begin[short], length[short]) + steps], return_counts=True)
        fit = (times >= need - probed) & (5 * size >= 4 * sizes[seen]) & (group[seen] != group[q])
        if block is not None:
            fit &= side[seen] != side[q]
        seen, times = seen[fit], times[fit]
        if not len(seen):
            continue
        probe = own[long][:, None] * len(ids) + seen[None, :]
        found = np.minimum(np.searchsorted(keys, probe), len(keys) - 1)
        shared = times + (keys[found] == probe).sum(axis=0)
        for other in seen[100 * shared >= 80 * (size + sizes[seen] - shared)].tolist():
            if group[other] != group[q]:
                links.append((int(ids[q]), int(ids[other])))
                group[group == group[other]] = group[q]
    return links


def _search(table: pa.Table) -> pa.Table:
    """The links within one block of a family or between two."""
    ids = table["id"].to_numpy()
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in table["items"]]
    across = table["i"][0].as_py() != table["j"][0].as_py()
    links = t_occurrence_links(ids, sets, table["block"].to_numpy() if across else None)
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of `docs`: `id_col`, `n_shingles`, `component_id`.

    Words are runs of non-blank characters, A-Z lower-cased. Texts link when
    100 * overlap >= 80 * union of their distinct shingles of `size` words;
    `component_id` is the smallest id reachable by links. A text with fewer
    words is one shingle; a null, empty or blank text has none and links with
    nothing. Rows that repeat an id belong to one group; a null id stays null.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    about = stored(
        docs.mapInArrow(_describe("text", size), "id long, n long, f1 long, f2 long, spare0 long, spare1 long")
    )
    some = about.where("n > 0 and id is not null")
    first = some.groupBy("n", "f1", "f2").agg(F.min("id").alias("same"))
    equal = some.join(first, ["n", "f1", "f2"]).select("id", "same")

    spark = docs.sparkSession
    buckets = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    posts = docs.mapInArrow(_post("text", size, buckets), "bucket int, posts binary")
    ties = (
        posts.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_tie, "id long, hub long, level int")
        .groupBy("id", "level", "hub")
        .agg(F.count("*").alias("weight"))
    )
    # `so_far` is the weight of a tie and of all weaker ones of its text.
    weakest_first = Window.partitionBy("id", "level").orderBy("weight", "hub").rowsBetween(Window.unboundedPreceding, 0)
    ties = ties.withColumn("so_far", F.sum("weight").over(weakest_first)).select("id", "hub", "so_far")
    spare = some.groupBy("id").agg(F.min(F.least("spare0", "spare1")).alias("spare"))
    ties = ties.join(spare, "id").where(F.col("so_far") > F.col("spare"))
    families = stored(components(ties, "id", "hub").join(some.groupBy("id").agg(F.max("n").alias("n")), "id"))
    blocks = families.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    members = families.join(blocks, "component").select("id", F.col("component").alias("family"), "blocks")
    block = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    sets = (
        docs.join(members, "id")
        .mapInArrow(_as_sets("text", size), "id long, family long, blocks int, items binary")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "family", "items", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    )
    links = sets.groupBy("family", "i", "j").applyInArrow(_search, "a long, b long")
    groups = components(links.union(equal.select("id", "same")), "a", "b")
    return (
        about.join(groups, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
