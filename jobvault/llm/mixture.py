"""Mixing overlapping sources to target weights by a min-cost flow.

Documents that belong to the same set of sources form one pattern. Words flow
from patterns to the sources' targets. A pattern's first copy costs nothing,
each further copy more than the one before, so documents are repeated only
where a target needs it. The flow is solved on the aggregated patterns; then
each pattern's share is taken from its documents in a seeded order.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobvault.session import save_table

WORD = r"[^\x20\x09-\x0D]+"

#: A pattern's documents are dealt into two to this power parts before one is cut document by document.
PART_BITS = 14


def targets(sizes: dict, weights: dict, total: float, least: float, most: float) -> dict:
    """Shares of ``total`` by weight, each between ``least`` and ``most`` times its source's size.

    What a bound takes or gives is shared again among the others by weight.
    """
    low, high = {s: least * n for s, n in sizes.items()}, {s: most * n for s, n in sizes.items()}
    total = min(max(total, sum(low.values())), sum(high.values()))
    at, top = 0.0, max((high[s] / weights[s] for s in sizes), default=0.0)
    for _ in range(200):
        middle = (at + top) / 2
        if sum(min(max(middle * weights[s], low[s]), high[s]) for s in sizes) < total:
            at = middle
        else:
            top = middle
    out = {s: min(max(top * weights[s], low[s]), high[s]) for s in sizes}
    free = [s for s in sizes if low[s] < out[s] < high[s]]
    if free:
        rest = total - sum(n for s, n in out.items() if s not in free)
        share = rest / sum(weights[s] for s in free)
        out |= {s: min(max(share * weights[s], low[s]), high[s]) for s in free}
    return out


def route(patterns: dict[tuple, int], wanted: dict, most: int) -> dict[tuple, int]:
    """Words taken from each pattern, repeats counted, so that sources reach what they want at the least cost.

    Successive shortest paths: the cheapest pattern with words left feeds an
    open source, if need be by moving words that others took from it.
    """
    names = ["start", *patterns, *(("source", s) for s in wanted), "end"]
    number = {x: k for k, x in enumerate(names)}
    edges: list[list] = []  # target, capacity left, cost; the reverse edge is next to it
    leaving: list[list[int]] = [[] for _ in names]

    def connect(a, b, capacity: int, cost: int) -> None:
        for x, y, c, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            leaving[number[x]].append(len(edges))
            edges.append([number[y], c, price])

    for p, size in patterns.items():
        for copy in range(most):
            connect("start", p, size, copy * copy)
        for s in p:
            connect(p, ("source", s), most * size, 0)
    for s, n in wanted.items():
        connect(("source", s), "end", round(n), 0)
    height = [0] * len(names)
    while True:
        cost, via = [float("inf")] * len(names), [-1] * len(names)
        cost[0], heap = 0, [(0, 0)]
        while heap:
            c, x = heapq.heappop(heap)
            if c > cost[x]:
                continue
            for e in leaving[x]:
                y, capacity, price = edges[e]
                if capacity > 0 and c + price + height[x] - height[y] < cost[y]:
                    cost[y], via[y] = c + price + height[x] - height[y], e
                    heapq.heappush(heap, (cost[y], y))
        if cost[-1] == float("inf"):
            break
        height = [h + c if c < float("inf") else h for h, c in zip(height, cost)]
        path, x = [], len(names) - 1
        while x:
            path.append(via[x])
            x = edges[via[x] ^ 1][0]
        flow = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= flow
            edges[e ^ 1][1] += flow
    taken = dict.fromkeys(patterns, 0)
    for e in leaving[0]:
        taken[names[edges[e][0]]] += edges[e ^ 1][1]
    return taken


@dataclass
class Mixture:
    """The plan: size and target of each source, and words to take from each pattern of sources."""

    sizes: dict
    targets: dict
    taken: dict[tuple, int]
    patterns: dict[tuple, int]


def plan(sized: DataFrame, weights: tuple[int, ...], share: float, least: int, most: int) -> Mixture:
    """Plan over ``sized`` (``sources``, ``size``). Sources are few: their patterns fit on one machine.

    Sources take the ``weights`` in turn, by code point with null last.
    """
    rows = sized.groupBy("sources").agg(F.sum("size").alias("size")).collect()
    patterns = {tuple(r["sources"]): r["size"] for r in rows if r["sources"]}
    sizes: dict = {}
    for p, n in patterns.items():
        for s in p:
            sizes[s] = sizes.get(s, 0) + n
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    wanted = targets({s: sizes[s] for s in order}, weight, share * sum(patterns.values()), least, most)
    taken = route(patterns, wanted, most)
    return Mixture(sizes, wanted, {p: max(taken[p], least * n) for p, n in patterns.items()}, patterns)


def _lookup(of: Column, table: dict, value_type: str) -> Column:
    """Value of a small dictionary for arrays of sources."""
    spot = F.concat_ws("", F.transform(of, lambda s: F.coalesce(F.concat(F.length(s).cast("string"), F.lit(":"), s), F.lit("-"))))
    key = lambda p: "".join("-" if s is None else f"{len(s)}:{s}" for s in p)
    entries = [x for p, v in table.items() for x in (F.lit(key(p)), F.lit(v).cast(value_type))]
    return F.create_map(*entries)[spot] if entries else F.lit(None).cast(value_type)


def mix_sources(
    docs: DataFrame, sources: Column, weights: tuple[int, ...] = (1, 2, 3), share: float = 1.0, least: int = 0, most: int = 3, seed: int = 11
) -> DataFrame:
    """``docs`` with ``size`` in words, ``source_size`` and ``target`` of the first source, and ``copies`` to take.

    ``sources`` is the array of sources a row belongs to; an element may be
    null. The mix takes ``share`` of all words, each source's part by weight but
    within ``least`` to ``most`` times its own size, and every row 0 to ``most``
    times. A source misses its target by half a document at most where sources
    do not overlap. Null and blank texts have size 0. Reruns choose the same
    rows. Columns of ``docs`` with the new names are replaced.
    """
    new = ("size", "source_size", "target", "copies")
    rest = [c for c in docs.columns if c not in new]
    sized = docs.select(
        *rest,
        F.array_sort(F.array_distinct(sources)).alias("_s"),
        F.xxhash64(F.lit(seed), "doc_id").alias("_o"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    narrow = save_table(sized.select("_s", "_o", "size"), "sizes")
    mix = plan(narrow.select(F.col("_s").alias("sources"), "size"), weights, share, least, most)
    whole = {p: mix.taken[p] // n if n else least for p, n in mix.patterns.items()}
    extra = {p: mix.taken[p] - whole[p] * n for p, n in mix.patterns.items()}
    last, filler = _cut(narrow, extra)
    s, o = F.col("_s"), F.col("_o")
    more = (o <= _lookup(s, last, "long")) | (o == _lookup(s, filler, "long"))
    first = F.slice(s, 1, 1)
    return sized.select(
        *rest,
        "size",
        _lookup(first, {(k,): v for k, v in mix.sizes.items()}, "long").alias("source_size"),
        _lookup(first, {(k,): v for k, v in mix.targets.items()}, "double").alias("target"),
        F.least(F.lit(most), _lookup(s, whole, "int") + F.coalesce(more, F.lit(False)).cast("int")).alias("copies"),
    )


def _cut(narrow: DataFrame, extra: dict[tuple, int]) -> tuple[dict, dict]:
    """For each pattern the last place in the seeded order whose rows still fit, and one later place that fills the gap best.

    The order is dealt into parts of equal range. Only the part in which the
    words run out is looked at row by row.
    """
    s = F.col("_s")
    dealt = narrow.withColumn("part", F.shiftright("_o", 64 - PART_BITS))
    parts = dealt.groupBy("_s", "part").agg(F.sum("size").alias("n"), F.max("_o").alias("_o"))
    upto = F.sum("n").over(Window.partitionBy("_s").orderBy("part")) - F.col("n")
    parts = save_table(parts.withColumn("before", upto).withColumn("extra", _lookup(s, extra, "long")), "mix-parts")
    broken = parts.where("before < extra and before + n > extra").select("_s", "part", "before", "extra")
    inside = dealt.join(F.broadcast(broken), ["_s", "part"])  # a part per pattern at most
    inside = inside.withColumn("upto", F.col("before") + F.sum("size").over(Window.partitionBy("_s").orderBy("_o")))
    fits = parts.where("before + n <= extra and extra > 0").select("_s", "_o", (F.col("before") + F.col("n")).alias("upto"))
    fits = fits.union(inside.where("upto <= extra").select("_s", "_o", "upto"))
    rows = fits.groupBy("_s").agg(F.max(F.struct("_o", "upto")).alias("last")).collect()
    last = {tuple(r["_s"]): r["last"]["_o"] for r in rows}
    gap = extra | {tuple(r["_s"]): extra[tuple(r["_s"])] - r["last"]["upto"] for r in rows}
    left = dealt.where(F.col("_o") > F.coalesce(_lookup(s, last, "long"), F.lit(-(1 << 63)))).withColumn("gap", _lookup(s, gap, "long"))
    miss = F.abs(F.col("size") - F.col("gap"))
    rows = left.where(miss < F.col("gap")).groupBy("_s").agg(F.min(F.struct(miss.alias("miss"), "_o")).alias("best")).collect()
    return last, {tuple(r["_s"]): r["best"]["_o"] for r in rows}


def repeat_to_mix(docs: DataFrame, share: float = 1.5) -> DataFrame:
    """``docs`` as a training mix: every row stays at least once, and rows of wanted sources come up to three times.

    ``copy`` numbers a row's copies from 1, and ``copies`` tells how many there are.
    """
    mixed = mix_sources(docs, F.array("source"), share=share, least=1)
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*(c for c in docs.columns if c not in ("copy", "copies")), "copy", "copies")
