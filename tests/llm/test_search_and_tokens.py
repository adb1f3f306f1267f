"""Vector searches, source mixture, sampled pieces and token counts against plain computations on small made-up rows."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from jobvault.llm.mixture import mix_sources, repeat_to_mix, route, targets
from jobvault.llm.permutation_index import nearest_neighbours
from jobvault.llm.piece_sampling import load, sample_copies, sample_pieces, sample_segmentations
from jobvault.llm.segment_search import largest_products
from jobvault.llm.token_counts import TokenTree, count_edited
from jobvault.llm.token_counts import load as load_counter

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _vectors(spark):
    gen = np.random.default_rng(3)
    x = gen.standard_normal((300, 12)).astype(np.float32)
    x[50:120] = x[0]
    rows = [(k, v.tolist(), k) for k, v in enumerate(x)]
    odd = [(1000, None, 0), (1050, [float("nan")] * 12, 0), (1100, [0.0] * 12, 0), (None, x[0].tolist(), 0), rows[5]]
    return x.astype(np.float64), spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int")


def test_neighbours_have_good_recall_and_true_distances(spark):
    x, df = _vectors(spark)
    found = nearest_neighbours(df, every=10, k=5).collect()
    hit = 0
    for q in range(0, 300, 10):
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        distance[q] = np.inf
        own = [r for r in found if r["query_id"] == q]
        hit += len({r["vec_id"] for r in own} & set(np.lexsort((np.arange(300), distance))[:5].tolist()))
        assert all(abs(r["score"] - distance[r["vec_id"]]) < 1e-12 for r in own)
    assert hit >= 0.9 * 150 and {r["query_id"] for r in found} == set(range(0, 300, 10))


def test_products_are_exact(spark):
    x, df = _vectors(spark)
    whole = np.vstack([np.floor(256 * x), np.zeros((1, 12))])
    ids = np.append(np.arange(300), 1100)
    found = largest_products(df, every=10, k=5).orderBy("query_id", "rank").collect()
    for q in [*range(0, 300, 10), 300]:
        product = whole @ whole[q]
        product[q] = -np.inf
        best = np.lexsort((ids, -product))[:5]
        assert [(r["vec_id"], r["score"]) for r in found if r["query_id"] == ids[q]] == [(ids[b], int(product[b])) for b in best]


def test_targets_share_again_what_a_bound_cuts():
    assert targets({"a": 100, "b": 10, "c": 90}, {"a": 1, "b": 2, "c": 3}, 200, 0, 3) == {"a": 42.5, "b": 30, "c": 127.5}


def test_flow_repeats_only_where_needed():
    assert route({("a",): 10, ("a", "b"): 10, ("b",): 2}, {"a": 15, "b": 14}, 3) == {("a",): 10, ("a", "b"): 17, ("b",): 2}


def test_mixture_comes_near_its_targets(spark):
    rng = random.Random(1)
    rows = [(k, "w " * rng.randint(0, 30), rng.choice(["x", "y", "é", None])) for k in range(2000)] + [(5000, None, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(df, F.array("source"))
    by = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect()
    assert len(by) == 4 and all(abs(r["taken"] - r["target"]) <= 30 for r in by)
    assert mixed.count() == 2001 and mixed.where("copies not between 0 and 3").isEmpty()


def test_samples_are_distinct_and_restore_the_text(spark):
    texts = ["", " two  blanks ", "line\n\nend ▁ mark", "日本 ∮ text", "x" * 3000, None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sample_pieces(df, MODEL, k=3).collect()
    assert all(r["restored"] and 0 <= r["inclusion"] <= 1 for r in rows) and {r["doc_id"] for r in rows} == set(range(6))
    assert len({(r["doc_id"], tuple(r["pieces"])) for r in rows}) == len(rows)


def test_pieces_reach_over_any_place_of_a_long_run():
    pieces = load(MODEL)
    run = "x" * 960
    ids = [s[0][0] for s in sample_segmentations([run] * 300, list(range(300)), pieces, 1)]
    ends = np.array([np.bincount(np.cumsum([len(pieces.text[k]) for k in x]), minlength=len(run) + 2) for x in ids])
    assert all(pieces.decode(x) == run for x in ids) and ends[:, 3 : len(run)].sum(0).max() < 300
    # Each segmentation's probability is that of its pieces among all ways, also where those are too many to list.
    share = dict(zip(pieces.piece.tolist(), pieces.share.tolist()))
    drawn = [s[0] for s in sample_segmentations([run] * 5, list(range(5)), pieces, 1)]
    total = [log - sum(np.log(share[k]) for k in x.tolist()) for x, log, _ in drawn]
    assert np.ptp(total) < 1e-6


def test_copies_of_a_document_get_samples_of_their_own(spark):
    rows = [(k, text, copy, n) for k, (text, n) in enumerate([("some words to cut", 3), ("", 2), ("other words", 1)]) for copy in range(1, n + 1)]
    found = sample_copies(spark.createDataFrame(rows, "doc_id long, text string, copy int, copies int"), MODEL).collect()
    assert sorted((r["doc_id"], r["sample"]) for r in found) == [(k, copy) for k, _, copy, _ in rows]
    assert len({tuple(r["pieces"]) for r in found if r["doc_id"] == 0}) == 3 and all(r["restored"] for r in found)


def test_training_mix_numbers_its_copies(spark):
    docs = spark.createDataFrame([(k, "w " * 20, "xyz"[k % 3]) for k in range(300)], "doc_id long, text string, source string")
    by = repeat_to_mix(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list("copy")).alias("copy"), F.max("copies").alias("copies")).collect()
    assert len(by) == 300 and all(r["copy"] == list(range(1, r["copies"] + 1)) for r in by) and max(r["copies"] for r in by) > 1


def test_first_samples_follow_the_probabilities():
    pieces = load(MODEL)
    share = {tuple(ids.tolist()): np.exp(log) for ids, log, _ in sample_segmentations(["of it"], [1], pieces, 10_000)[0]}
    assert abs(sum(share.values()) - 1) < 1e-9
    drawn = [tuple(s[0][0].tolist()) for s in sample_segmentations(["of it"] * 4000, list(range(4000)), pieces, 1)]
    for ids, p in sorted(share.items(), key=lambda x: -x[1])[:3]:
        assert abs(drawn.count(ids) / 4000 - p) < 0.03


def test_edited_counts_equal_a_new_encoding(spark):
    counter, rng = load_counter(RANKS), random.Random(6)
    letters = ["a", "b ", " ", "  ", "\n", "'s", "1", "é", "!", "\t", "日"]
    some = lambda n: "".join(rng.choices(letters, k=rng.randint(0, n)))
    for _ in range(400):
        text = some(600)
        tree = TokenTree(text, counter)
        for _ in range(3):
            start = rng.randint(0, len(text))
            end, new = rng.randint(start, min(len(text), start + 300)), some(4)
            tree.replace(start, end, new)
            text = text[:start] + new + text[end:]
            assert tree.text() == text and tree.total == len(counter.encoding.encode_ordinary(text))
    edits = "array<struct<start: int, end: int, new: string>>"
    df = spark.createDataFrame([(1, "one two", [(0, 3, "three"), None]), (2, None, None)], f"doc_id long, text string, edits {edits}")
    assert {r["doc_id"]: r["chars_after"] for r in count_edited(df, RANKS).collect()} == {1: 9, 2: 0}
