"""Ranked search against plain scores of all pairs, on small made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from jobvault.llm import lexical_search
from jobvault.llm.lexical_search import ranked_search, term_counts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [t.translate({c: c + 32 for c in range(65, 91)}) for t in TERM.findall(text or "")]


def plain_search(docs, items, k):
    counts = {d: Counter(terms(t)) for d, t in docs}
    n = sum(bool(c) for c in counts.values())
    length = sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = set()
    for item, text in items:
        scores = []
        for d, c in counts.items():
            m = 25 + 75 * c.total() * n // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, d))
        out |= {(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("width, at_once", [(1024, 512), (4, 5)])
def test_results_equal_scores_of_all_pairs(spark, width, at_once):
    rng = random.Random(2)
    words = ["Straße", "the", "C3PO", "été", "a", "x_y", "日本", "B", "b", "o'clock", *(f"w{n}" for n in range(60))]
    draw = lambda n: " ".join(rng.choice(words) for _ in range(n))
    docs = [(d, draw(rng.choice([1, 5, 40, 300]))) for d in range(150)]
    docs += [(d, docs[3][1]) for d in range(200, 240)]  # many copies, and so ties
    docs += [(300, None), (301, ""), (302, " .,;- ")]
    items = [(i, draw(8)) for i in range(12)] + [(20, None), (21, "nowhere"), (22, "the the THE")]
    rows = [(d, t, "clash") for d, t in docs]
    found = ranked_search(spark.createDataFrame([*rows, (None, "the", "")], "doc_id long, text string, query string"), spark.createDataFrame([*items, items[0]], "item_id long, text string"), width=width, at_once=at_once)
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_search(docs, items, 10)


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = "ab  c ab;déf " * 900 + "g" * 9000 + " ab"
    data = np.frombuffer(text.encode(), np.uint8)
    whole = [x.tolist() for x in term_counts(data, np.array([0, len(data)]))]
    monkeypatch.setattr(lexical_search, "BLOCK", 100)
    assert [x.tolist() for x in term_counts(data, np.array([0, len(data)]))] == whole
    assert sorted(whole[2]) == sorted(Counter(terms(text)).values())


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search(docs, items.limit(0)).count() == 0
    assert ranked_search(docs.limit(0), items).count() == 0
