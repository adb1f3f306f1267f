"""Removal of long byte strings that occur more than once, by a hash-compared suffix sort.

A repeated string of ``length`` bytes repeats every part of it, so only texts
around shared parts need a closer look. From each run of ``length`` bytes the
part of ``GRAM`` bytes with the smallest hash becomes an anchor: equal runs
choose equal anchors, and about one position in sixty is one. The runs that
choose an anchor lie next to each other and together are its surroundings, so
every run is looked at once, and a long shared passage leaves only the
surroundings over its two ends to compare. Anchors that
occur once are dropped. Where an anchor occurs again with the same
surroundings, by two independent hashes, all of them are repeated. The other
surroundings of one anchor meet in a task, which sorts the suffixes that start at
the anchor, and the reversed ones that end there. The mergesort compares two
suffixes by a binary search for their common extension on prefix hashes, and
checks the extensions found against the bytes. Two surroundings share a run if
they fall in one class of either order.

An anchor with very many surroundings is split until each part fits in a task.
Runs that reach far to its left have more bytes before the anchor in common, the
others more bytes behind it, so each half groups by a longer string.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobvault.llm.carried import carried
from jobvault.llm.textbytes import blocks, mix, prefix_hash, span_hash, string_hash, window_hash
from jobvault.session import save_table

#: Bytes of an anchor.
GRAM = 64

#: Bytes of text scanned at once: small enough for the arrays to stay in a core's cache.
BLOCK = 1 << 18

#: Most surroundings sorted together; an anchor with more is split by the bytes next to it.
SORT_LIMIT = 10_000

#: Places or bytes of text turned into Python objects at once.
PLACES, TEXT_BYTES = 2048, 1 << 21

#: Most places or spans (16 bytes each) sent to every executor; beyond it the texts are joined by shuffle.
BROADCAST_ITEMS = 1_000_000


# ------------------------------------------------------------------ anchors
def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every run of ``width`` values."""
    rows = -(-len(x) // width)
    padded = np.full(rows * width, np.iinfo(x.dtype).max, x.dtype)
    padded[: len(x)] = x
    padded = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(x) - width + 1], ahead[width - 1 : len(x)])


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, position in the text, hash of the anchor, two hashes of its surroundings, and how far before it the last and the first run that chose it begin."""
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none, none, none
    prefix = prefix_hash(data)
    gram = mix(window_hash(prefix, GRAM))
    # Of equal hashes in a run the last one counts, so that each run has one anchor.
    order = (gram & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(gram), dtype=np.uint64)[::-1]
    least = _least(order, length - GRAM + 1)
    anchor = len(gram) - 1 - (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    for end in offsets[1:-1]:  # runs that cross into the next text
        anchor[max(0, end - length + 1) : end] = -1
    first = np.flatnonzero(np.diff(anchor, prepend=-2))
    last = np.append(first[1:], len(anchor)) - 1
    inside = anchor[first] >= 0
    first, last = first[inside], last[inside]
    chosen = anchor[first]
    row = np.searchsorted(offsets, chosen, "right") - 1
    place = mix(((last - first) * 65536 + chosen - first).astype(np.uint64))
    around = [mix(span_hash(p, first, last + length) + place).view(np.int64) for p in (prefix, prefix_hash(data ^ 0x55))]
    return row, chosen - offsets[row], gram[chosen].view(np.int64), *around, chosen - last, chosen - first


def _scan(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, _, data, offsets in blocks(batch.column(1), BLOCK):
            row, pos, gram, around, again, low, high = _anchors(data, offsets, length)
            places = [pa.array(x.astype(np.int32)) for x in (pos, low, high)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram), pa.array(around), pa.array(again), batch.column(0).take(pa.array(i + row)), *places],
                names=["gram", "around", "around_again", "text_key", "pos", "low", "high"],
            )


# -------------------------------------------------------------- suffix sort
class Suffixes:
    """Suffixes of strings laid end to end, compared through prefix hashes."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data = np.concatenate([data, np.zeros(1, np.uint8)])
        self.starts, self.sizes = starts, ends - starts
        self.prefix = string_hash(data, starts, self.sizes)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bytes that suffixes ``a`` and ``b`` share from their start, pair by pair."""
        low, high = np.zeros(len(a), np.int64), np.minimum(self.sizes[a], self.sizes[b])
        x, y = self.starts[a], self.starts[b]
        while (low < high).any():
            mid = (low + high + 1) // 2
            same = self.prefix[x + mid] - self.prefix[x] == self.prefix[y + mid] - self.prefix[y]
            low, high = np.where(same, mid, low), np.where(same, high, mid - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts before or level with ``b``, pair by pair."""
        n = self.common(a, b)
        ended = (n == self.sizes[a]) | (n == self.sizes[b])
        return np.where(ended, self.sizes[a] <= self.sizes[b], self.data[self.starts[a] + n * ~ended] < self.data[self.starts[b] + n * ~ended])

    def sort(self, group: np.ndarray) -> np.ndarray:
        """Order of the suffixes within each run of equal ``group`` values, which must lie together.

        A bottom-up mergesort: all merges of a level are done at once. Each
        suffix finds its place in the neighbouring run by binary search.
        """
        n = len(self.starts)
        first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))) if n else np.zeros(0, np.int64)
        sizes = np.diff(np.concatenate((first, [n])))
        begin, inside = np.repeat(first, sizes), np.arange(n) - np.repeat(first, sizes)
        end = np.repeat(first + sizes, sizes)
        order, run = np.arange(n), 1
        while run < (sizes.max() if n else 0):
            own = inside // run
            left = own % 2 == 0
            other = np.minimum(begin + np.where(left, own + 1, own - 1) * run, end)
            low, high = other.copy(), np.minimum(other + run, end)
            while (open_ := np.flatnonzero(low < high)).size:
                mid = (low[open_] + high[open_]) // 2
                mine, theirs = order[open_], order[mid]
                # Level suffixes of the left run come first.
                passed = np.where(left[open_], ~self.before(mine, theirs), self.before(theirs, mine))
                low[open_] = np.where(passed, mid + 1, low[open_])
                high[open_] = np.where(passed, high[open_], mid)
            place = begin + (own - own % 2) * run + inside % run + low - other
            merged = np.empty_like(order)
            merged[place] = order
            order, run = merged, run * 2
        return order

    def neighbours(self, order: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Common bytes of each suffix and the one before it in ``order``; -1 at the start of a group.

        Each value is checked on the bytes themselves, so a hash collision cannot lengthen it.
        """
        out = np.full(len(order), -1, np.int64)
        pair = np.flatnonzero(group[order][1:] == group[order][:-1]) + 1
        a, b = order[pair - 1], order[pair]
        n = self.common(a, b)
        for k in range(0, len(pair), 4096):
            part = slice(k, k + 4096)
            step = np.arange(max(1, n[part].max()))
            inside = step < n[part, None]
            wrong = inside & (
                self.data[np.where(inside, self.starts[a[part], None] + step, 0)]
                != self.data[np.where(inside, self.starts[b[part], None] + step, 0)]
            )
            bad = wrong.any(1)
            n[part] = np.where(bad, wrong.argmax(1), n[part])
        out[pair] = n
        return out


def _reversed(data: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Strings laid end to end, each turned around."""
    inside = np.arange(len(data)) - np.repeat(ends - sizes, sizes)
    return data[np.repeat(ends - 1, sizes) - inside]


def shared_reach(group: np.ndarray, lefts: pa.Array, rights: pa.Array, low: np.ndarray, high: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far to the left and right of its anchor each text lies in runs that another text of its group has too.

    ``lefts`` hold the bytes before the anchor, ``rights`` those from its start
    on. Runs have ``length`` bytes, contain the anchor and begin between ``low``
    and ``high`` bytes before it, which is one range for each group. Without
    such a run both values are -1.
    """
    n = len(group)

    def ranked(parts: pa.Array, turn: bool) -> tuple[np.ndarray, np.ndarray]:
        _, _, data, offsets = next(blocks(parts, 1 << 62))
        ends, sizes = offsets[1:], np.diff(offsets)
        suffixes = Suffixes(_reversed(data, ends, sizes) if turn else data, offsets[:-1], ends)
        order = suffixes.sort(group)
        return order, suffixes.neighbours(order, group)

    right_order, right_common = ranked(rights, False)
    left_order, left_common = ranked(lefts, True)
    most, least = np.full(n, -1, np.int64), np.full(n, -1, np.int64)
    right_class, left_class = np.empty(n, np.int64), np.empty(n, np.int64)
    for left in range(int(low.min()), int(high.max()) + 1):
        right_class[right_order] = np.cumsum(right_common < length - left)
        left_class[left_order] = np.cumsum(left_common < left)
        both = right_class * (n + 1) + left_class
        order = np.argsort(both)
        level = both[order][1:] == both[order][:-1]
        hit = np.concatenate((order[1:][level], order[:-1][level]))
        hit = hit[(low[hit] <= left) & (left <= high[hit])]
        most[hit] = left
        least[hit[least[hit] < 0]] = left
    return most, np.where(least < 0, -1, length - least)


def _sorted_groups(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs shared by the surroundings of each anchor; rows arrive sorted by anchor, text and place."""
    held: list[pa.RecordBatch] = []

    def found(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks()
        name, key, at = (rows.column(c) for c in ("name", "text_key", "pos"))
        if len(rows) > 1:  # copies of a row in the table give the same place again
            again = pc.and_(pc.equal(key[1:], key[:-1]), pc.and_(pc.equal(at[1:], at[:-1]), pc.equal(name[1:], name[:-1])))
            rows = rows.filter(pa.concat_arrays([pa.array([True]), pc.invert(again).combine_chunks()])).combine_chunks()
        group, low, high, pos = (rows.column(c).to_numpy() for c in ("name", "low", "high", "pos"))
        left, right = shared_reach(group, rows.column("left"), rows.column("right"), low, high, length)
        hit = np.flatnonzero(left >= 0)
        return pa.RecordBatch.from_arrays(
            [
                rows.column("text_key").combine_chunks().take(pa.array(hit)),
                pa.array((pos[hit] - left[hit]).astype(np.int32)),
                pa.array((pos[hit] + right[hit]).astype(np.int32)),
            ],
            names=["text_key", "start", "end"],
        )

    for batch in batches:
        for k in range(0, len(batch), PLACES):
            rows = batch.slice(k, PLACES)
            names = rows.column("name").to_numpy()
            cut = int(np.searchsorted(names, names[-1]))
            if held and (cut or held[-1].column("name")[-1].as_py() != names[0]):
                yield found([*held, rows.slice(0, cut)])
                held = []
            elif cut:
                yield found([rows.slice(0, cut)])
            held.append(rows.slice(cut))
    if held:
        yield found(held)


# ------------------------------------------------------------------- texts
def _few(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most ``TEXT_BYTES`` in a column or one row, which bounds what becomes Python objects at once."""
    for batch in batches:
        for i, j, _, _ in blocks(batch.column(column), TEXT_BYTES):
            yield batch.slice(i, j - i)


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Stretches of the data as binary values."""
    sizes = ends - starts
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    inside = np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[np.repeat(starts, sizes) + inside])])


def _surroundings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, places = batch.column("text_key"), batch.column("places")
        begin = places.offsets.to_numpy()
        gram, pos, low, high = (places.flatten().field(k) for k in range(4))
        for i, j, data, offsets in blocks(batch.column("text"), TEXT_BYTES):
            for k in range(begin[i] - begin[0], begin[j] - begin[0], PLACES):
                part = slice(k, min(k + PLACES, begin[j] - begin[0]))
                row = np.searchsorted(begin - begin[0], np.arange(part.start, part.stop), "right") - 1
                at = offsets[row - i] + pos[part].to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [
                        gram[part],
                        keys.take(pa.array(row)),
                        pos[part],
                        _strings(data, at - high[part].to_numpy(), at),
                        _strings(data, at, at + length - low[part].to_numpy()),
                    ],
                    names=["gram", "text_key", "pos", "left", "right"],
                )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join overlapping and touching spans of each text."""
    for batch in batches:
        merged = []
        for spans in batch.column(1).to_pylist():
            out: list[dict] = []
            for span in sorted(spans, key=lambda x: x["start"]):
                if out and span["start"] <= out[-1]["end"]:
                    out[-1]["end"] = max(out[-1]["end"], span["end"])
                else:
                    out.append(span)
            merged.append(out)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(merged, kind)], names=["text_key", "spans"])


def _cut(batches: Iterator[pa.RecordBatch], as_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in _few(batches, "text"):
        *rest, texts, spans = batch.columns
        kept, removed, count = [], [], []
        for text, cuts in zip(texts.to_pylist(), spans.to_pylist()):
            data, parts, at = (text or "").encode(), [], 0
            for cut in cuts or ():
                parts.append(data[at : cut["start"]])
                at = min(cut["end"], len(data))
            parts.append(data[at:])
            left = b"".join(parts)
            removed.append(len(data) - len(left))
            count.append(len(cuts or ()))
            kept.append((None if text is None else left.decode("utf-8", "ignore")) if as_text else left)
        yield pa.RecordBatch.from_arrays(
            [*rest, pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(removed, pa.int64()), pa.array(count, pa.int64())],
            names=[*batch.schema.names[:-2], "kept", "n_removed", "n_spans"],
        )


def _join_texts(texts: DataFrame, items: DataFrame, column: str, on: list[str], how: str) -> DataFrame:
    """Join a table with one array per text: by broadcast if it is small, else by shuffle."""
    total = items.agg(F.sum(F.size(column))).first()[0] or 0
    return texts.join(F.broadcast(items) if total <= BROADCAST_ITEMS else items, on, how)


def _split(parts: DataFrame, length: int, limit: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Surroundings of frequent anchors in groups of at most ``limit`` that are still to be compared, and runs found on the way.

    ``low`` and ``high`` say how far before its anchor a run may begin. All runs
    of a group hold the ``low`` bytes before the anchor and ``length - high``
    from it on; halving the range makes both longer, until they are whole runs.
    Surroundings that share these bytes with no others hold no repeated run in
    that range and are not looked at again.
    """
    small, runs = [], []
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    ranges = F.array(F.struct(F.col("low").alias("low"), middle.alias("high")), F.struct((middle + 1).alias("low"), F.col("high").alias("high")))
    before = F.expr("substring(left, octet_length(left) - low + 1, low)")
    shared = F.concat(before, F.expr(f"substring(right, 1, {length} - high)"))
    while not parts.isEmpty():
        halves = parts.withColumn("r", F.explode(ranges)).where("r.low <= r.high")
        halves = halves.withColumn("low", F.col("r.low")).withColumn("high", F.col("r.high")).drop("r")
        halves = halves.where((F.octet_length("left") >= F.col("low")) & (F.octet_length("right") >= length - F.col("high")))
        halves = halves.withColumn("name", F.xxhash64("low", "high", shared))
        sizes = save_table(halves.groupBy("name").agg(F.count("*").alias("n")).where("n > 1"), "shared-surroundings")
        halves = save_table(halves.join(sizes, "name"), "split-anchors")
        # Where nothing is left to choose, the string is a run itself, compared byte by byte.
        whole = halves.where("low = high").withColumn("shared", shared)
        twice = save_table(whole.groupBy("low", "shared").agg(F.count("*").alias("n")).where("n > 1").select("low", "shared"), "repeated-runs")
        start = F.col("pos") - F.col("low")
        runs.append(whole.join(twice, ["low", "shared"], "left_semi").select("text_key", start.alias("start"), (start + length).alias("end")))
        halves = halves.where("low < high")
        small.append(halves.where(F.col("n") <= limit).drop("n"))
        parts = halves.where(F.col("n") > limit).drop("n")
    return small, runs


def repeated_spans(docs: DataFrame, length: int = 200, sort_limit: int = SORT_LIMIT) -> DataFrame:
    """The parts of each text covered by strings of ``length`` bytes that also start anywhere else.

    ``docs`` has ``doc_id`` and ``text``. Returns ``text_key`` (the MD5 of the
    text) and ``spans``, the covered ranges as sorted, disjoint ``(start, end)``
    in bytes; the last end may lie beyond the text. Texts without any are left
    out. At most ``sort_limit`` surroundings are sorted together.
    """
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}")
    texts = docs.where(F.octet_length("text") >= length).select(
        F.unhex(F.md5("text")).alias("text_key"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "text"
    )
    anchors = texts.select("text_key", "text").mapInArrow(
        partial(_scan, length=length), "gram bigint, around bigint, around_again bigint, text_key binary, pos int, low int, high int"
    )
    # Written first: the join then reads two plain shuffles, so a very frequent anchor can be split over tasks.
    again = save_table(anchors.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"), "repeated-anchors")
    anchors = save_table(anchors.join(again, "gram", "left_semi"), "anchors")
    around = ["gram", "around", "around_again"]
    kinds = anchors.groupBy(around).agg(F.count("*").alias("n"), F.min(F.struct("text_key", "pos", "low", "high")).alias("at"))
    kinds = save_table(kinds, "surroundings")
    whole = anchors.join(kinds.where("n > 1").select(around), around, "left_semi")
    spans = whole.select("text_key", (F.col("pos") - F.col("high")).alias("start"), (F.col("pos") - F.col("low") + length).alias("end"))
    sizes = save_table(kinds.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1"), "compared-anchors")
    owners = save_table(texts.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")), "distinct-texts")

    def surroundings(grams: DataFrame) -> DataFrame:
        """One place of each of an anchor's surroundings, which is enough to compare it with the others."""
        places = kinds.join(grams.select("gram"), "gram", "left_semi").groupBy("at.text_key").agg(F.collect_list(F.struct("gram", "at.pos", "at.low", "at.high")).alias("places"))
        places = save_table(places.join(owners, "text_key"), "places")
        parts = _join_texts(texts, places, "places", ["text_key", "doc_id"], "inner").select("text_key", "text", "places")
        parts = parts.mapInArrow(partial(_surroundings, length=length), "gram bigint, text_key binary, pos int, left binary, right binary")
        return parts.select(F.col("gram").alias("name"), "text_key", "pos", "left", "right", F.lit(0).alias("low"), F.lit(length - GRAM).alias("high"))

    parts, frequent = surroundings(sizes.where(F.col("kinds") <= sort_limit)), sizes.where(F.col("kinds") > sort_limit)
    if not frequent.isEmpty():
        split, runs = _split(save_table(surroundings(frequent).dropDuplicates(["name", "text_key", "pos"]), "parts"), length, sort_limit)
        parts, spans = reduce(DataFrame.unionByName, split, parts), reduce(DataFrame.union, runs, spans)
    few = parts.repartition("name").sortWithinPartitions("name", "text_key", "pos")
    spans = spans.union(few.mapInArrow(partial(_sorted_groups, length=length), "text_key binary, start int, end int")).distinct()
    lists = spans.groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return lists.mapInArrow(_merge, "text_key binary, spans array<struct<start: int, end: int>>")


def cut_repeats(docs: DataFrame, length: int = 200, as_text: bool = False, sort_limit: int = SORT_LIMIT) -> DataFrame:
    """``docs`` without ``text`` but with what is left of it: ``kept``, ``n_removed`` bytes and ``n_spans`` cuts.

    Every byte goes that lies in a string of ``length`` bytes starting anywhere
    else too, in the same text or another; all copies go, the first included.
    ``kept`` is binary and empty for a null text. With ``as_text`` it is a
    string without the characters that a cut went through, null for a null
    text. Other columns stay; columns of ``docs`` with the new names are replaced.
    """
    spans = save_table(repeated_spans(docs, length, sort_limit), "spans")
    names, columns, schema = carried(docs, ("text", "kept", "n_removed", "n_spans"))
    keyed = docs.select(*columns, "text", F.unhex(F.md5("text")).alias("text_key"))
    total = spans.agg(F.sum(F.size("spans"))).first()[0] or 0
    joined = keyed.join(F.broadcast(spans) if total <= BROADCAST_ITEMS else spans, "text_key", "left")
    cut = joined.drop("text_key").mapInArrow(
        partial(_cut, as_text=as_text),
        ", ".join([*schema, f"kept {'string' if as_text else 'binary'}, n_removed bigint, n_spans bigint"]),
    )
    return cut.toDF(*names, "kept", "n_removed", "n_spans")


def drop_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with strings of ``length`` bytes that occur more than once cut from ``text``; all rows and columns stay."""
    _, columns, _ = carried(docs, ("text",))
    cut = cut_repeats(docs.select("doc_id", "text", F.struct(F.lit(0).alias("nothing"), *columns).alias("rest")), length, as_text=True)
    kept = [F.col("kept") if c.lower() == "text" else F.col(f"rest.carried_{k}") for k, c in enumerate(docs.columns)]
    return cut.select(kept).toDF(*docs.columns)
