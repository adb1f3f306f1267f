"""The prefix tree of conversations, built from balanced parentheses over sorted runs of conversations.

Conversations that start with the same turns share a path from the root, so the
tree shows what could be stored or encoded once. A conversation becomes the
string of its turns' digests; equal conversations are one string with a count.
The strings are range-partitioned in order, which lays out every subtree side by
side, and each run of them is a shard with a tree of its own. A shard writes its
tree as parentheses: "(" enters a node, ")" leaves it. The matching ")" delimits a
subtree, counting "()" pairs gives its leaves, and differences of cumulative
arrays give its sums.

Only the first and the last path of a shard can go on in another one. They leave
the shard as partial sums, and one small pass merges them: it reads two rows a
shard, whatever the number of conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobvault.session import save_table

#: Bytes of a turn's digest.
DIGEST = 16

#: Turns after which a shard ends; it bounds a task's memory and the number of merged paths.
SHARD_TURNS = 200_000

#: Parentheses of a block, whose least excess is kept for finding matches.
BLOCK = 64

_NOBODY = np.iinfo(np.int64).max
_NO_ENDS = hashlib.sha256().hexdigest()


# --------------------------------------------------------------- parentheses
class Parentheses:
    """A tree as balanced parentheses, its nodes numbered in the order of their "("."""

    def __init__(self, opens: np.ndarray):
        self.opens = opens
        self.excess = np.cumsum(np.where(opens, 1, -1))
        self.starts = np.flatnonzero(opens)
        # Excess minima over blocks, then over pairs of blocks, pairs of pairs and so on.
        padded = np.full(-(-len(opens) // BLOCK) * BLOCK, _NOBODY)
        padded[: len(opens)] = self.excess
        self.inside = padded.reshape(-1, BLOCK)
        self.levels = [self.inside.min(axis=1)]
        while len(self.levels[-1]) > 1:
            low = self.levels[-1]
            self.levels.append(np.minimum(low[::2], np.append(low[1::2], [_NOBODY] * (len(low) % 2))))

    def _first_below(self, block: np.ndarray, after: np.ndarray, level: np.ndarray) -> np.ndarray:
        """First position behind ``after`` in each block whose excess is under ``level``, or -1."""
        out = np.empty(len(block), np.int64)
        for k in range(0, len(block), 4096):
            part = slice(k, k + 4096)
            hit = (self.inside[block[part]] < level[part, None]) & (np.arange(BLOCK) > after[part, None])
            out[part] = np.where(hit.any(axis=1), hit.argmax(axis=1), -1)
        return out

    def find_close(self) -> np.ndarray:
        """Position of the ")" that matches each "("."""
        level = self.excess[self.starts]
        block, at = np.divmod(self.starts, BLOCK)
        found = self._first_below(block, at, level)
        far = np.flatnonzero(found < 0)
        if far.size:
            node, want, depth = block[far] + 1, level[far], np.zeros(far.size, np.int64)
            # Up while the excess stays at or above the level, then down to the first block below it.
            up = np.ones(far.size, bool)
            while up.any():
                for k in np.unique(depth[up]):
                    here = np.flatnonzero(up & (depth == k))
                    low = self.levels[k]
                    inside = node[here] < len(low)
                    fits = inside & (low[np.minimum(node[here], len(low) - 1)] < want[here])
                    up[here[fits]] = False
                    rest = here[~fits]
                    # An even node's parent covers its unseen sibling, an odd one goes on to the right.
                    node[rest] = np.where(node[rest] % 2 == 0, node[rest], node[rest] + 1) // 2
                    depth[rest] += 1
            for k in range(int(depth.max()), 0, -1):
                here = np.flatnonzero(depth == k)
                node[here] *= 2
                node[here] += self.levels[k - 1][node[here]] >= want[here]
                depth[here] -= 1
            block[far] = node
            found[far] = self._first_below(node, np.full(far.size, -1), want)
        return block * BLOCK + found

    def rank(self) -> tuple[np.ndarray, np.ndarray]:
        """Number of "(" and of "()" pairs before each position, one longer than the parentheses."""
        pairs = self.opens & ~np.append(self.opens[1:], True)
        return np.concatenate(([0], np.cumsum(self.opens))), np.concatenate(([0], np.cumsum(pairs)))


class Tree:
    """The prefix tree of sorted, distinct paths; node 0 is the root and every node precedes its children."""

    def __init__(self, paths: list[bytes]):
        sizes = np.array([len(p) // DIGEST for p in paths], np.int64)
        starts = np.cumsum(sizes) - sizes
        steps = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, DIGEST // 8)
        row = np.repeat(np.arange(len(paths)), sizes)
        depth = np.arange(len(steps)) - starts[row]
        # Turns shared with the path before: the first differing one ends them.
        before = np.concatenate(([0], sizes[:-1]))
        other = np.maximum(starts[row] - before[row] + depth, 0)
        same = (depth < before[row]) & (steps == steps[np.minimum(other, max(0, len(steps) - 1))]).all(axis=1)
        shared = sizes.copy()
        differs = np.flatnonzero(~same)
        np.minimum.at(shared, row[differs], depth[differs])
        self.sizes, self.shared = sizes, shared
        new = depth >= shared[row]
        self.depth = np.concatenate(([0], depth[new] + 1))
        self.step_row, self.step = np.concatenate(([-1], row[new])), np.concatenate(([-1], depth[new]))
        # Each path closes what it does not share with the one before, then opens its own turns.
        closed, opened = np.append(before - shared, sizes[-1] + 1), np.append(sizes - shared, 0)
        opened[0] += 1
        closed[0] = 0
        self.shape = Parentheses(np.repeat(np.tile([False, True], len(closed)), np.column_stack((closed, opened)).ravel()))
        self.close = self.shape.find_close()
        self.open_rank, self.pair_rank = self.shape.rank()
        self.n = len(self.depth)
        self.end = self.open_rank[self.close]
        self.last = np.cumsum(sizes - shared)  # node at which each path ends
        deeper = self.depth * (self.n + 1) + np.arange(self.n)
        order = np.argsort(deeper, kind="stable")
        above = np.searchsorted(deeper[order], deeper - (self.n + 1)) - 1
        self.parent = np.where(self.depth > 0, order[np.maximum(above, 0)], -1)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum of ``values`` over every node's subtree."""
        below = np.concatenate(([0], np.cumsum(values)))
        return below[self.end] - below[:-1]

    def least(self, values: np.ndarray) -> np.ndarray:
        """Smallest of ``values`` in every node's subtree, from minima over runs of 1, 2, 4 ... nodes."""
        size = self.end - np.arange(self.n)
        power = np.frexp(size)[1] - 1
        out, runs = np.empty(self.n, np.int64), values.copy()
        for k in range(int(power.max()) + 1):
            here = np.flatnonzero(power == k)
            out[here] = np.minimum(runs[here], runs[self.end[here] - (1 << k)])
            runs = np.minimum(runs, np.append(runs[1 << k :], np.full(min(self.n, 1 << k), _NOBODY)))
        return out

    def leaves(self) -> np.ndarray:
        """Childless nodes in every node's subtree."""
        return self.pair_rank[self.close + 1] - self.pair_rank[self.shape.starts]

    def line(self, node: int) -> np.ndarray:
        """The nodes from the root to ``node``."""
        up = [node]
        while self.parent[up[-1]] >= 0:
            up.append(int(self.parent[up[-1]]))
        return np.array(up[::-1])


# ------------------------------------------------------------- equal conversations
_CLASS = "path binary, costs array<bigint>, first bigint, n bigint, ids string"
_PATH = "path binary, costs array<bigint>, conv_id bigint, n bigint, ends string"


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joined ids of equal conversations, which arrive side by side and in order of their ids."""
    for batch in batches:
        keys = batch.column("key").to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
        ids = batch.column("conv_id").cast(pa.string()).to_pylist()
        ends = np.append(starts[1:], len(keys))
        at = pa.array(starts)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("key").take(at),
                batch.column("path").take(at),
                batch.column("costs").take(at),
                batch.column("conv_id").take(at),
                pa.array(ends - starts),
                pa.array([",".join(ids[a:b]) for a, b in zip(starts, ends)], pa.string()),
            ],
            names=["key", "path", "costs", "first", "n", "ids"],
        )


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct conversation with the checksum of its ids; the pieces arrive in order."""
    names = ["path", "costs", "conv_id", "n", "ends"]
    kinds = [pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string()]
    held, key, digest = None, None, None

    def done(rows: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    for batch in batches:
        out = []
        for k, path, costs, first, n, ids in zip(*(batch.column(c).to_pylist() for c in ("key", "path", "costs", "first", "n", "ids"))):
            if held is not None and k == key:
                held[3] += n
                digest.update(b"," + ids.encode())
                continue
            if held is not None:
                out.append([*held, digest.hexdigest()])
            held, key, digest = [path, costs, first, n], k, hashlib.sha256(ids.encode())
        if out:
            yield done(out)
    if held is not None:
        yield done([[*held, digest.hexdigest()]])


# --------------------------------------------------------------------- shards
_NODE_FIELDS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends"]
_SPINE_FIELDS = ["least", "convs", "leaves", "savings", "children"]
_SHARD = (
    "shard string, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved bigint, "
    "ends string, from_last boolean, path binary, costs array<bigint>, is_last boolean, "
    "least array<bigint>, convs array<bigint>, leaves array<bigint>, savings array<bigint>, children array<bigint>, path_ends array<string>"
)
_MERGED = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved bigint, ends string, "
    "shard string, is_last boolean, ids array<bigint>"
)


def _record(schema: str, columns: dict, n: int) -> pa.RecordBatch:
    """A batch with all columns of a schema, null where none is given."""
    kinds = {"bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
    fields = [f.strip().split(" ", 1) for f in schema.split(",")]
    return pa.RecordBatch.from_arrays([pa.array(columns[c], kinds[t]) if c in columns else pa.nulls(n, kinds[t]) for c, t in fields], names=[c for c, _ in fields])


def _shard(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """The finished nodes of a shard, and its first and last path with what is known of their nodes."""
    paths = rows.column("path").to_pylist()
    tree = Tree(paths)
    flat = np.concatenate(([0], rows.column("costs").combine_chunks().flatten().to_numpy(zero_copy_only=False))).astype(np.int64)
    first = np.cumsum(tree.sizes) - tree.sizes
    cost = np.where(tree.step_row >= 0, flat[1 + first[tree.step_row] + tree.step], 0) if len(flat) > 1 else np.zeros(tree.n, np.int64)
    here, member = np.zeros(tree.n, np.int64), np.full(tree.n, _NOBODY)
    here[tree.last] = rows.column("n").to_numpy()
    member[tree.last] = rows.column("conv_id").to_numpy()
    ends = np.full(tree.n, _NO_ENDS, object)
    ends[tree.last] = rows.column("ends").to_pylist()

    convs, least = tree.total(here), tree.least(member)
    lines = [tree.line(tree.last[0]), tree.line(tree.last[-1])]
    inner = np.ones(tree.n, bool)
    inner[np.concatenate(lines)] = False
    saved = tree.total(np.where(inner, (convs - 1) * cost, 0))
    leaf = tree.end - np.arange(tree.n) == 1
    leaves = tree.leaves() - tree.total(leaf & ~inner)
    children = np.bincount(tree.parent[inner], minlength=tree.n)

    name = hashlib.md5(paths[0] + b"|" + paths[-1]).hexdigest()
    done = np.flatnonzero(inner)
    up = tree.parent[done]
    columns = {
        "conv_id": least[done],
        "depth": tree.depth[done],
        "parent_conv_id": pa.array(least[up], mask=~inner[up]),
        "n_convs": convs[done],
        "n_children": children[done],
        "n_leaves": leaves[done],
        "saved": saved[done],
        "ends": ends[done],
        "from_last": ~np.isin(up, lines[0]),
    }
    yield _record(_SHARD, columns | {"shard": [name] * len(done)}, len(done))
    shared = int((lines[0][: len(lines[1])] == lines[1][: len(lines[0])]).sum())
    for last in range(1 + (len(paths) > 1)):
        line = lines[last]
        known = dict(zip(_SPINE_FIELDS, (least[line], convs[line], leaves[line], saved[line], children[line])))
        own_ends = ends[line]
        if last:  # nodes of both paths count with the first one
            for f, x in known.items():
                known[f] = np.concatenate((np.full(shared, _NOBODY if f == "least" else 0), x[shared:]))
            own_ends = np.concatenate((np.full(shared, _NO_ENDS, object), own_ends[shared:]))
        row = {f: [x] for f, x in known.items()}
        costs = rows.column("costs")[len(paths) - 1 if last else 0].as_py()
        yield _record(_SHARD, row | {"shard": [name], "path": [paths[-1 if last else 0]], "costs": [costs], "is_last": [bool(last)], "path_ends": [list(own_ends)]}, 1)


def _shards(batches: Iterator[pa.RecordBatch], turns: int) -> Iterator[pa.RecordBatch]:
    """Cut the sorted distinct conversations into shards and build their trees."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        at = 0
        reach = np.cumsum(1 + np.diff(batch.column("costs").offsets.to_numpy())) if len(batch) else np.zeros(0, np.int64)
        while at < len(batch):
            before = reach[at - 1] if at else 0
            end = min(len(batch), int(np.searchsorted(reach, before + turns - size)) + 1)
            held.append(batch.slice(at, end - at))
            size += int(reach[end - 1] - before)
            at = end
            if size >= turns:
                yield from _shard(pa.Table.from_batches(held))
                held, size = [], 0
    if held:
        yield from _shard(pa.Table.from_batches(held))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the first and last paths of all shards, which arrive in order, into finished nodes."""
    rows = [r for batch in batches for r in batch.to_pylist()]
    if not rows:
        return
    paths = sorted({r["path"] for r in rows})
    tree = Tree(paths)
    lines = {p: tree.line(int(tree.last[k])) for k, p in enumerate(paths)}
    least, ends = np.full(tree.n, _NOBODY), np.full(tree.n, _NO_ENDS, object)
    sums = {f: np.zeros(tree.n, np.int64) for f in _SPINE_FIELDS[1:]}
    cost = np.zeros(tree.n, np.int64)
    for r in rows:
        line = lines[r["path"]]
        least[line] = np.minimum(least[line], r["least"])
        cost[line[1:]] = r["costs"]
        for f in sums:
            sums[f][line] += r[f]
        own = np.array(r["path_ends"], object)
        ends[line] = np.where(own == _NO_ENDS, ends[line], own)
    children = sums["children"] + np.bincount(tree.parent[1:], minlength=tree.n)
    saved = tree.total((sums["convs"] - 1) * cost) + sums["savings"]
    leaves = tree.total(children == 0) + sums["leaves"]
    parent = pa.array(least[tree.parent], mask=tree.parent < 0)
    yield _record(_MERGED, dict(zip(_NODE_FIELDS, (least, tree.depth, parent, sums["convs"], children, leaves, saved, ends))), tree.n)
    yield _record(_MERGED, {"shard": [r["shard"] for r in rows], "is_last": [r["is_last"] for r in rows], "ids": [least[lines[r["path"]]] for r in rows]}, len(rows))


# --------------------------------------------------------------------- operator
def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, cost: Column | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node of the prefix tree of all conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or
    text is an empty one, a null turn comes first, and turns of equal number
    follow by their content. Rows without ``conv_id`` are left out.
    ``conversations`` may name further ids (``conv_id``) that have no turn and end
    at the root. Returns the smallest member ``conv_id`` and ``depth``, which
    name a node, ``parent_conv_id`` (null for the root), ``n_convs`` members,
    ``n_children``, ``n_leaves`` (childless nodes below, itself included),
    ``saved``: the ``cost`` of turns that storing shared ones once would spare
    in the subtree (default: bytes of text), and ``ends``: the SHA-256 of the
    comma-joined ids of conversations that end at the node, in ascending order.
    No conversations give no rows. A conversation's digests, 24 bytes a turn,
    have to fit in one task; texts of any length and any number of equal
    conversations do not.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    each = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", F.substring(content, 1, 2 * DIGEST).alias("digest"), F.coalesce(F.octet_length(text) if cost is None else cost, F.lit(0)).cast("long").alias("cost")).alias("t"),
    )
    if conversations is not None:
        each = each.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    whole = each.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    path = F.unhex(F.array_join("t.digest", ""))
    whole = save_table(whole.select("conv_id", path.alias("path"), F.col("t.cost").alias("costs"), F.sha2(path, 256).alias("key")), "conversations")
    # A very frequent conversation is split over tasks by id: each joins its share of the ids, and one task hashes the shares in turn.
    pieces = whole.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(_pieces, f"key string, {_CLASS}")
    distinct = pieces.repartition("key").sortWithinPartitions("key", "first").mapInArrow(_classes, _PATH)
    distinct = save_table(distinct, "distinct-conversations")
    shards = distinct.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(partial(_shards, turns=shard_turns), _SHARD)
    shards = save_table(shards, "shards")
    spines = shards.where("path is not null").select("shard", "path", "costs", "is_last", *_SPINE_FIELDS, "path_ends")
    merged = save_table(spines.repartition(1).mapInArrow(_merge, _MERGED), "merged-paths")
    ids = merged.where("ids is not null").select("shard", F.col("is_last").alias("from_last"), "ids")
    inner = shards.where("path is null").join(ids, ["shard", "from_last"], "left")
    # A parent on a shard's edge has its smallest member only after the merge.
    parent = F.coalesce("parent_conv_id", F.get("ids", F.col("depth").cast("int") - 1))
    inner = inner.select(*(parent.alias(f) if f == "parent_conv_id" else f for f in _NODE_FIELDS))
    return inner.unionByName(merged.where("ids is null").select(*_NODE_FIELDS))
