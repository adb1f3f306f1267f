"""Near-duplicate groups of documents by min-max hashing, confirmed on full shingle sets.

One pass over the texts gives each document its set of word shingles. Under
every permutation both the smallest and the largest value of the set are kept,
so a signature of ``2 * PERMUTATIONS`` values costs half as many hash
evaluations, and the two extremes estimate the similarity without bias and
with less variance than two separate minima. Bands of the signature propose
candidates; only candidates' full sets are compared.

Exact copies collapse into one node before banding. Candidates that hang
together are resolved in one task while they are few. Larger clusters fall
apart into their band buckets, and buckets into blocks of bounded size; what
the blocks leave apart is then compared block by block. No step lists all
pairs of a group, and none skips a pair that shares a bucket and could still
join two groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobvault.llm.textbytes import LOWER, blocks, mix, prefix_hash, span_hash, words
from jobvault.operators.components import connected_components
from jobvault.session import save_table

#: 24 bands of 4 values: a pair at similarity 0.8 shares no band in 3 of a million cases.
BANDS = 24
ROWS = 4
PERMUTATIONS = BANDS * ROWS // 2

#: Most sets compared in one task.
BLOCK_SETS = 4096

#: Most ids sent to every executor to pick the texts of candidates; beyond it the texts are joined by shuffle.
BROADCAST_IDS = 2_000_000

_STEP = np.uint64(0xD6E8FEB86659FD93)
_rng = np.random.default_rng(8191)
_MULTIPLY = (_rng.integers(0, 1 << 32, (PERMUTATIONS, 1), dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
_ADD = _rng.integers(0, 1 << 32, (PERMUTATIONS, 1), dtype=np.uint64).astype(np.uint32)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of every text's runs of ``width`` words.

    A text with fewer words gives one shingle of them all, one without words none.
    """
    for _, _, data, offsets in blocks(texts):
        data = LOWER[data]
        starts, ends, first = words(data, offsets)
        word = mix(span_hash(prefix_hash(data), starts, ends))
        size = max(0, len(word) - width + 1)
        runs = np.zeros(size, np.uint64)
        for k in range(width):
            runs = runs * _STEP + word[k : k + size]
        runs = mix(runs)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= width:
                run = np.sort(runs[a : b - width + 1])
                yield run[np.concatenate(([True], run[1:] != run[:-1]))]
            elif b > a:
                short = np.uint64(b - a)
                yield mix(np.array([np.bitwise_xor.reduce(mix(word[a:b] + np.arange(b - a, dtype=np.uint64) * _STEP))]) + short)
            else:
                yield np.zeros(0, np.uint64)


def _content(shingles: np.ndarray) -> bytes | None:
    """A 128-bit name of the set; None for the empty set."""
    if not len(shingles):
        return None
    return np.array([shingles.sum(), mix(shingles ^ _STEP).sum()], np.uint64).tobytes()


def _bands(shingles: np.ndarray) -> np.ndarray:
    values = (shingles >> np.uint64(32)).astype(np.uint32) * _MULTIPLY + _ADD
    signature = np.concatenate([values.min(1), values.max(1)]).astype(np.uint64)
    # A band takes its minima and maxima from permutations of its own.
    signature = signature.reshape(2, BANDS, ROWS // 2).transpose(1, 0, 2).reshape(BANDS, ROWS)
    out = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        out = mix(out * _STEP + signature[:, k])
    return out.view(np.int64)


def _scan(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, names, bands = [], [], []
        for s in shingle_sets(batch.column(1), width):
            sizes.append(len(s))
            names.append(_content(s))
            bands.append(_bands(s) if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "content", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(shingle_sets(batch.column(0), width))
        yield pa.RecordBatch.from_arrays(
            [pa.array([_content(s) for s in found], pa.binary()), pa.array([s.tobytes() for s in found], pa.binary())],
            names=["content", "shingles"],
        )


class _Sets:
    """Sets of one task side by side, so that one pass compares a set with all of them."""

    def __init__(self, packed: list[bytes]):
        each = [np.frombuffer(x, np.uint64) for x in packed]
        self.sizes = np.array([len(x) for x in each])
        self.starts = np.concatenate(([0], np.cumsum(self.sizes)[:-1])).astype(np.int64)
        self.values, self.numbers = np.unique(np.concatenate(each), return_inverse=True)
        self.marked = np.zeros(len(self.values) + 1, bool)

    def like(self, other: np.ndarray, percent: int) -> np.ndarray:
        """Which sets have at least ``percent`` similarity with ``other``."""
        at = np.searchsorted(self.values, other)
        at = at[(at < len(self.values)) & (self.values[np.minimum(at, len(self.values) - 1)] == other)]
        self.marked[at] = True
        common = np.add.reduceat(self.marked[self.numbers], self.starts, dtype=np.int64)
        self.marked[at] = False
        return 100 * common >= percent * (self.sizes + len(other) - common)


def _link_within(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect the group's sets exactly as all their links would.

    A set is compared with all others, unless the sets not yet taken already hang together.
    """
    group = group.drop_duplicates("content").sort_values("content")
    names, packed = group["content"].tolist(), group["shingles"].tolist()
    sets = _Sets(packed)
    label = np.arange(len(names))
    open_ = np.ones(len(names), bool)
    links = []
    while True:
        left = np.flatnonzero(open_)
        kinds, counts = np.unique(label[left], return_counts=True)
        if len(kinds) < 2:
            break
        pick = left[label[left] == kinds[counts.argmin()]][0]
        open_[pick] = False
        near = np.flatnonzero(sets.like(np.frombuffer(packed[pick], np.uint64), percent))
        kinds, where = np.unique(label[near], return_index=True)
        links += [(names[pick], names[near[k]]) for k in where if near[k] != pick]
        label[np.isin(label, kinds)] = kinds.min()
    return pd.DataFrame(links, columns=["a", "b"])


def _link_visitors(members: pd.DataFrame, visitors: pd.DataFrame, percent: int) -> pd.DataFrame:
    """For each visitor, one link to every other component it touches among the members."""
    if members.empty or visitors.empty:
        return pd.DataFrame({"a": [], "b": []}, dtype=object)
    sets, names, label = _Sets(members["shingles"].tolist()), members["content"].to_numpy(), members["label"].to_numpy()
    links = []
    for name, own, packed in zip(visitors["visitor"], visitors["own"], visitors["set"]):
        near = np.flatnonzero(sets.like(np.frombuffer(packed, np.uint64), percent))
        touched = {label[k]: names[k] for k in near if label[k] != own}
        links += [(name, other) for other in touched.values()]
    return pd.DataFrame(links, columns=["a", "b"], dtype=object)


def _candidate_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    few = ids.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if few else ids, "doc_id", "left_semi").select("text")


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, block_sets: int = BLOCK_SETS
) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) whose shingle sets are at least ``percent`` alike.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the
    set), ``component_id`` (smallest ``doc_id`` that links reach, its own
    included) and ``kept`` (whether it is that document).

    Words are runs of non-blank bytes with A-Z in lower case; a shingle is
    ``width`` words in a row. Null and blank texts have no shingles and stay
    alone. Repeated rows stay repeated. Rows without ``doc_id`` are grouped
    like others, but are kept only if no row of their group has an id.
    """
    docs = docs.select("doc_id", "text")
    scanned = save_table(
        docs.mapInArrow(partial(_scan, width=width), "doc_id bigint, n_shingles bigint, content binary, bands array<bigint>"),
        "signatures",
    )
    nodes = save_table(
        scanned.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.min("bands").alias("bands")),
        "shingle-sets",
    )
    banded = nodes.select("content", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.min("content").alias("hub"), F.count("*").alias("n")).where("n > 1")
    shared = save_table(banded.join(buckets, "bucket"), "buckets")
    clusters = connected_components(shared.select(F.col("content").alias("a"), F.col("hub").alias("b"))).select(
        F.col("node").alias("content"), F.col("component").alias("cluster")
    )
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("size"))
    clusters = save_table(clusters.join(sizes, "cluster"), "clusters")
    ids = nodes.join(clusters, "content", "left_semi").where("doc_id is not null").select("doc_id")
    unnamed = nodes.join(clusters, "content", "left_semi").where("doc_id is null")
    texts = _candidate_texts(docs, ids)
    if not unnamed.isEmpty():
        texts = texts.union(docs.where("doc_id is null").select("text"))
    sets = texts.mapInArrow(partial(_sets, width=width), "content binary, shingles binary").join(clusters, "content")
    sets = save_table(sets, "candidate-sets")
    link = "a binary, b binary"
    links = sets.where(F.col("size") <= block_sets).groupBy("cluster").applyInPandas(partial(_link_within, percent=percent), link)
    large = sets.where(F.col("size") > block_sets)
    if not large.isEmpty():
        links = links.union(_link_large(large.dropDuplicates(["content"]), shared, percent, block_sets))
    joined = connected_components(links)
    least = nodes.select("content", "doc_id").join(joined.withColumnRenamed("node", "content"), "content")
    smallest = least.groupBy("component").agg(F.min("doc_id").alias("group_id"))
    grouped = least.join(smallest, "component").select("content", "group_id")
    alone = nodes.join(grouped, "content", "left_anti").select("content", F.col("doc_id").alias("group_id"))
    owner = save_table(grouped.union(alone), "groups")
    out = scanned.select("doc_id", "n_shingles", "content").join(owner, "content", "left")
    component = F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("group_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def _link_large(sets: DataFrame, shared: DataFrame, percent: int, block_sets: int) -> DataFrame:
    """Links inside clusters too large for one task, by band bucket and block.

    Each bucket deals its sets into blocks anew, so a set meets others in every
    band, and most true groups are whole after the blocks. Sets outside the
    largest component of a bucket then visit all blocks of that bucket.
    """
    members = shared.join(sets.select("content", "shingles"), "content")
    count = F.ceil(F.col("n") / block_sets).cast("int")
    members = members.withColumn("blocks", count).withColumn("block", F.pmod(F.xxhash64("content", "bucket"), "blocks").cast("int"))
    members = save_table(members.select("bucket", "block", "blocks", "content", "shingles"), "blocks")
    link = "a binary, b binary"
    within = members.groupBy("bucket", "block").applyInPandas(partial(_link_within, percent=percent), link)
    within = save_table(within, "block-links")
    labels = connected_components(within.union(members.select("content", "content").distinct().toDF("a", "b")))
    split = members.where("blocks > 1").join(labels.select(F.col("node").alias("content"), F.col("component").alias("label")), "content")
    split = save_table(split, "split-buckets")
    main = split.groupBy("bucket", "label").agg(F.count("*").alias("n")).groupBy("bucket").agg(F.max_by("label", "n").alias("main"))
    visitors = split.join(main, "bucket").where("label <> main")
    visitors = visitors.select(
        F.col("bucket").alias("to_bucket"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("to_block"),
        F.col("content").alias("visitor"),
        F.col("label").alias("own"),
        F.col("shingles").alias("set"),
    )
    across = split.groupBy("bucket", "block").cogroup(visitors.groupBy("to_bucket", "to_block")).applyInPandas(
        partial(_link_visitors, percent=percent), link
    )
    return within.union(across)


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each near-duplicate group; all columns stay.

    The row with the smallest ``doc_id`` of a group stays. Rows with null or
    blank text are no copies of each other and all stay.
    """
    found = near_duplicates(docs, width, percent)
    drop = save_table(found.where("not kept and doc_id is not null").select("doc_id").distinct(), "dropped-ids")
    few = drop.count() <= BROADCAST_IDS
    left = docs.join(F.broadcast(drop) if few else drop, "doc_id", "left_anti")
    repeated = save_table(found.where("kept and n_shingles > 0").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_anti")
    return once.unionByName(left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
