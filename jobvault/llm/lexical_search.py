"""Ranked search by words, with exact scores for the few documents whose sketches promise enough.

Every document is folded into a sketch: each of its terms falls on one of
``WIDTH`` coordinates, which keeps the largest impact found there. Looking a
query's terms up in the sketches gives scores that can be too high but never too
low, for many queries and documents in one matrix product. Documents are then
scored exactly in the order of these bounds, until the next bound is below the
last of a query's best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobvault.llm.textbytes import BLOCK, LOWER, blocks, mix, prefix_hash, span_hash, words

#: Coordinates of a sketch.
WIDTH = 1024

#: Queries searched in one pass over the documents.
QUERIES = 512

#: Terms are runs of ASCII letters, digits and all characters beyond ASCII; a blank stands for every other byte.
_TERMS = np.full(256, 0x20, np.uint8)
for _a, _b in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    _TERMS[_a:_b] = LOWER[_a:_b]


def _cuts(data: np.ndarray) -> list[int]:
    """Places that cut data longer than a block between two terms."""
    out = [0]
    while len(data) - out[-1] > BLOCK:
        at = out[-1] + BLOCK
        while at < len(data) and not (gap := _TERMS[data[at : at + 4096]] == 0x20).any():
            at += 4096
        if at >= len(data):
            break
        out.append(at + int(gap.argmax()))
    return [*out, len(data)]


def term_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and number of occurrences of each distinct term of each row, ordered by both."""
    parts = []
    cuts = _cuts(data)
    for a, b in zip(cuts, cuts[1:]):
        part = _TERMS[data[a:b]]
        starts, ends, first = words(part, np.clip(offsets, a, b) - a)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        parts.append(_summed(row, mix(span_hash(prefix_hash(part), starts, ends)), np.ones(len(row), np.int64)))
    return parts[0] if len(parts) == 1 else _summed(*(np.concatenate(x) for x in zip(*parts)))


def _summed(row: np.ndarray, term: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((term, row))
    row, term, n = row[order], term[order], n[order]
    first = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (term[1:] != term[:-1])))) if len(row) else np.zeros(0, np.int64)
    return row[first], term[first], np.add.reduceat(n, first) if len(row) else n


@dataclass
class Queries:
    """Terms of a group of queries: ``terms`` ascend; query ``query[k]`` has term number ``term[k]`` ``times[k]`` times."""

    terms: np.ndarray
    query: np.ndarray
    term: np.ndarray
    times: np.ndarray
    size: int

    @classmethod
    def of(cls, texts: list[str | None]) -> Queries:
        found = [(i + row, term, n) for i, _, data, offsets in blocks(pa.array(texts, pa.string())) for row, term, n in [term_counts(data, offsets)]]
        query, hashes, times = (np.concatenate(x) for x in zip(*found))
        terms, term = np.unique(hashes, return_inverse=True)
        return cls(terms, query, term, times, len(texts))


def _known(terms: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``found`` hashes are among the ascending ``terms``, and at which place."""
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
    hit = np.flatnonzero(terms[at] == found)
    return hit, at[hit]


def _statistics(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents with each of the ``terms``; as terms -1 and -2 the documents with any, and the length of all."""
    holding, documents, length = np.zeros(len(terms), np.int64), 0, 0
    for batch in batches:
        for _, _, data, offsets in blocks(batch.column("text")):
            row, term, n = term_counts(data, offsets)
            holding += np.bincount(_known(terms, term)[1], minlength=len(terms))
            documents += len(np.unique(row))
            length += int(n.sum())
    some = np.flatnonzero(holding)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(some, [-1, -2])), pa.array(np.append(holding[some], [documents, length]))], names=["term", "n"])


class Best:
    """The best ``k`` documents of each query so far: highest score first, then smallest id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.floor = np.zeros(queries, np.int64)
        self.query, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        query, doc, score = np.append(self.query, query), np.append(self.doc, doc), np.append(self.score, score)
        order = np.lexsort((doc, -score, query))
        query, doc, score = query[order], doc[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        keep = (place < self.k) & (score > 0)
        last = (place == self.k - 1) & keep
        self.floor[query[last]] = score[last]
        self.query, self.doc, self.score = query[keep], doc[keep], score[keep]


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, weight: np.ndarray, documents: int, length: int, k: int, width: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a partition for each query."""
    best = Best(queries.size, k)
    worth = weight[queries.term] * queries.times
    lookup = np.zeros((width, queries.size))
    np.add.at(lookup, ((queries.terms[queries.term] % np.uint64(width)).astype(np.int64), queries.query), worth)
    begin = np.searchsorted(queries.query, np.arange(queries.size + 1))
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for i, j, data, offsets in blocks(batch.column("text")):
            row, term, n = term_counts(data, offsets)
            size = np.bincount(row, n, minlength=j - i).astype(np.int64)
            damping = 25 + 75 * size * documents // max(1, length)
            impact = 10**9 * n // (1000 * n + 8 * damping[row])
            sketch = np.zeros((j - i, width))
            np.maximum.at(sketch, (row, (term % np.uint64(width)).astype(np.int64)), impact)
            bound = (sketch @ lookup).T * (1 + 1e-9)

            hit, known = _known(queries.terms, term)
            entry = row[hit] * len(queries.terms) + known
            order = np.argsort(entry)
            entry, value = np.append(entry[order], -1), np.append(impact[hit][order], 0)

            def exact(query: np.ndarray, doc: np.ndarray) -> np.ndarray:
                """Scores of pairs, from the impacts of the query's terms in the document."""
                count = begin[query + 1] - begin[query]
                pair = np.repeat(np.arange(len(query)), count)
                item = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count) + begin[query][pair]
                wanted = doc[pair] * len(queries.terms) + queries.term[item]
                at = np.searchsorted(entry[:-1], wanted)
                out = np.zeros(len(query), np.int64)
                np.add.at(out, pair, np.where(entry[at] == wanted, value[at] * worth[item], 0))
                return out

            step = k
            while True:
                bound[bound < np.maximum(best.floor, 1)[:, None]] = 0
                if not bound.any():
                    break
                # The next documents in the order of their bounds, for all queries at once.
                step = min(step, j - i)
                ahead = np.argpartition(-bound, step - 1, axis=1)[:, :step]
                query = np.repeat(np.arange(queries.size), step)
                doc = ahead.ravel()
                open_ = bound[query, doc] > 0
                query, doc = query[open_], doc[open_]
                best.add(query, ids[i + doc], exact(query, doc))
                bound[query, doc] = 0
                step *= 2
    yield pa.RecordBatch.from_arrays([pa.array(best.query), pa.array(best.doc), pa.array(best.score)], names=["query", "doc_id", "score"])


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10, width: int = WIDTH, at_once: int = QUERIES) -> DataFrame:
    """The ``k`` documents that score highest for each item's text.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Terms are runs of letters, digits and characters beyond ASCII, of which only
    A-Z are lower-cased. A term weighs ``floor(1000 * ln((2N+2) / (2df+1)))``,
    with ``N`` documents that have any term and ``df`` that have this one. In a
    document of ``n`` terms it counts ``10^9 tf // (1000 tf + 8m)`` times its
    weight, with ``m = 25 + 75 n N // L`` and ``L`` terms in all. Repeated
    terms of an item count again.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; ties go to
    the smaller ``doc_id``, and scores of 0 are left out. A null text has no
    terms. Rows without ``doc_id`` are not searched; other rows are documents of
    their own, even if they repeat an id. Repeated items are searched once. A
    text is read in pieces, so memory holds its distinct terms, not its words.
    ``width`` coordinates make a sketch, and each pass over the documents serves
    ``at_once`` items.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for group in batched(items.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator(), at_once):
        queries = Queries.of([r["text"] for r in group])
        counted = texts.select("text").mapInArrow(partial(_statistics, terms=queries.terms), "term bigint, n bigint")
        known = {r["term"]: r["n"] for r in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}  # one row per term of the queries
        documents, length = known.get(-1, 0), known.get(-2, 0)
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * known.get(t, 0) + 1))) for t in range(len(queries.terms))], np.int64)
        search = partial(_search, queries=queries, weight=weight, documents=documents, length=length, k=k, width=width)
        names = docs.sparkSession.createDataFrame([(n, r["item_id"]) for n, r in enumerate(group)], f"query bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
        part = texts.mapInArrow(search, "query bigint, doc_id bigint, score bigint")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        part = part.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        part = part.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")  # at most ``at_once`` names
        found = part if found is None else found.unionByName(part)
    if found is None:
        kind = items.schema["item_id"].dataType.simpleString()
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    return found
