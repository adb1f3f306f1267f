"""Near duplicates and repeated strings against brute force on small texts made up for the tests."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobvault.llm.near_duplicates import drop_near_duplicates, near_duplicates
from jobvault.llm.repeated_spans import Suffixes, _scan, cut_repeats, drop_repeated_passages

ROWS = "doc_id long, text string, source string, kept string"


def _texts() -> list[tuple]:
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 7)))
    base = [word() for _ in range(120)]
    rows = []
    for k in range(30):
        words = list(base)
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = word()
        rows.append((k, " ".join(words), "a", "x"))
    passage = " ".join(word() for _ in range(60))
    rows += [(100 + k, f"{word()} {word()} é {passage} {word()} {word()}", None, "y") for k in range(4)]
    rows += [(200, None, "a", None), (201, "", "a", None), (202, " \n ", "b", None), (203, "One two", "b", None), (204, "one  TWO", "b", None)]
    rows += [(205, "ab " * 3000, "b", None), (None, " ".join(base), "c", None), rows[3], (7, " ".join(word() for _ in range(50)), "d", None)]
    return rows


def _components(rows: list[tuple], width: int) -> list:
    def shingles(text):
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
        return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()

    sets = [shingles(r[1]) for r in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    least = {x: min((r[0] for r, y in zip(rows, label) if y == x and r[0] is not None), default=None) for x in label}
    return sorted(((r[0] is None, r[0] or 0, len(s), least[x]) for r, s, x in zip(rows, sets, label)), key=str)


@pytest.mark.parametrize("block_sets", [4096, 8])
def test_groups_equal_those_of_all_pairs(spark, block_sets):
    rows = _texts()
    found = near_duplicates(spark.createDataFrame(rows, ROWS), 4, 80, block_sets).collect()
    assert sorted(((r[0] is None, r[0] or 0, r[1], r[2]) for r in found), key=str) == _components(rows, 4)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_one_row_of_a_group_stays_with_all_columns(spark):
    docs = spark.createDataFrame(_texts(), ROWS)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    ids = [r["doc_id"] for r in left.collect()]
    assert {200, 201, 202, 203, 205} <= set(ids) and ids.count(3) <= 1


def _covered(texts: list[bytes], length: int) -> list[bytes]:
    seen: dict[bytes, int] = {}
    for t in texts:
        for k in range(len(t) - length + 1):
            seen[t[k : k + length]] = seen.get(t[k : k + length], 0) + 1
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                gone[k : k + length] = True
        out.append(bytes(b for b, g in zip(t, gone) if not g))
    return out


@pytest.mark.parametrize("sort_limit", [100_000, 2])
def test_cuts_equal_those_of_all_windows(spark, sort_limit):
    rows = _texts()
    want = [hashlib.sha256(t).hexdigest() for t in _covered([(r[1] or "").encode() for r in rows], 100)]
    cut = cut_repeats(spark.createDataFrame(rows, ROWS), 100, sort_limit=sort_limit)
    got = cut.select("doc_id", F.sha2("kept", 256).alias("h")).collect()
    assert sorted((str(r[0]), h) for r, h in zip(rows, want)) == sorted((str(r["doc_id"]), r["h"]) for r in got)


def test_each_run_lies_in_the_surroundings_of_one_anchor():
    texts = [(r[1] or "").encode() for r in _texts()]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["text_key", "text"])
    found = pa.Table.from_batches(_scan(iter([batch]), 100)).to_pylist()
    runs = [(r["text_key"], r["pos"] - before) for r in found for before in range(r["low"], r["high"] + 1)]
    assert sorted(runs) == [(k, start) for k, t in enumerate(texts) for start in range(len(t) - 99)]


def test_passages_go_and_rows_stay(spark):
    docs = spark.createDataFrame(_texts(), ROWS)
    left = drop_repeated_passages(docs)
    assert left.columns == docs.columns and left.count() == docs.count()
    texts = {r["doc_id"]: r["text"] for r in left.collect()}
    assert texts[200] is None and len(texts[101]) < 80 and texts[203] == "One two"


def test_columns_with_clashing_names_pass_through(spark):
    docs = spark.createDataFrame([(1, "a" * 300, 2, 3, 4), (2, None, 5, 6, 7)], "doc_id long, text string, spans int, dotted int, text_key int").withColumnRenamed("dotted", "a.b")
    left = drop_repeated_passages(docs)
    assert left.columns == docs.columns and sorted(tuple(r) for r in left.collect()) == [(1, "", 2, 3, 4), (2, None, 5, 6, 7)]


def test_suffixes_sort_like_bytes():
    rng = random.Random(2)
    parts = [bytes(rng.choices(b"ab", k=rng.randint(0, 12))) for _ in range(200)]
    group = np.sort(np.array([rng.randint(0, 5) for _ in parts]))
    ends = np.cumsum([len(p) for p in parts])
    order = Suffixes(np.frombuffer(b"".join(parts), np.uint8), ends - [len(p) for p in parts], ends).sort(group)
    assert [(group[k], parts[k]) for k in order] == sorted(zip(group, parts))


def test_empty_tables(spark):
    none = spark.createDataFrame([], ROWS)
    assert near_duplicates(none).count() == 0 and cut_repeats(none).count() == 0
