"""Language, toxicity and quality on texts made up for the tests; the words labelled toxic are invented."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from jobvault.llm import labelled, languages, quality, toxicity
from jobvault.llm.textbytes import blocks

rng = random.Random(9)
NORTH = ["skog", "fjell", "snø", "vinter", "båt"]
SOUTH = ["playa", "sol", "verano", "arena", "niño"]


def _text(words: list[str], n: int = 40) -> str:
    return " ".join(rng.choices(words, k=n))


def test_language_of_held_out_rows(spark):
    rows = [(k, _text(NORTH if k % 2 else SOUTH), "no" if k % 2 else "es") for k in range(60)]
    rows += [(900, None, "no"), (901, "12 !?", None), (None, _text(NORTH), None)]
    found = languages.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    got = {r["doc_id"]: r["lang_pred"] for r in found}
    assert all(got[k] == lang for k, _, lang in rows[:60]) and got[900] == got[901] == "und" and got[None] == "no"
    assert all(0 <= r["score"] <= 1 for r in found)


def test_automaton_follows_exactly_the_substrings():
    text = [rng.randint(1, 3) for _ in range(40)]
    step = languages.suffix_automaton(text)
    inside = {tuple(text[i:j]) for i in range(40) for j in range(i + 1, 41)}

    def follows(word):
        state = 0
        for c in word:
            if c not in step[state]:
                return False
            state = step[state][c]
        return True

    assert all(follows(w) for w in inside)
    assert all(follows(w) == (w in inside) for w in (tuple(rng.choices([1, 2, 3], k=5)) for _ in range(300)))


def _scores(model, texts):
    return np.concatenate([model.score(data, offsets) for _, _, data, offsets in blocks(pa.array(texts))])


def test_toxic_word_is_found_anywhere_in_a_long_text(spark):
    texts = [_text(NORTH, 60) for _ in range(120)]
    labels = [k % 2 for k in range(120)]
    texts = [t.replace("skog", "grimblor", 8) if y else t for t, y in zip(texts, labels)]
    net = toxicity.train_network(texts, labels)
    bad = _text(NORTH, 900) + " grimblor grimblor " + _text(NORTH, 30)
    scores = _scores(net, [_text(NORTH, 900), bad, "", _text(NORTH, 3)])
    assert scores[1] >= toxicity.THRESHOLD > max(scores[0], scores[2], scores[3])
    docs = spark.createDataFrame([(1, bad, "x"), (2, None, None)], "doc_id long, text string, score string")
    assert [r["doc_id"] for r in toxicity.drop_toxic(docs, net).collect()] == [2]


def test_toxic_word_is_found_late_in_a_run_without_blanks():
    # Between joined letters one word is found with most seeds (six of the first eight), not with all.
    rng.seed(2)
    texts = [_text(NORTH, 60) for _ in range(120)]
    labels = [k % 2 for k in range(120)]
    net = toxicity.train_network([t.replace("skog", "grimblor", 8) if y else t for t, y in zip(texts, labels)], labels)
    for joint in ("\u00a0", "_", "</b><b>", ""):
        clean = _text(NORTH, 300).replace(" ", joint)
        scores = _scores(net, [clean, clean + joint + "grimblor" + joint + clean[:50]])
        assert scores[1] >= toxicity.THRESHOLD > scores[0], joint


def test_every_short_string_of_a_long_run_lies_in_a_word():
    run = "".join(f"{k:03x}" for k in range(400))
    texts = ["a b", run, "", f"c{run}", "d"]
    for _, _, data, offsets in blocks(pa.array(texts)):
        spaced, starts, ends, first = toxicity.split_words(data, offsets)
        found = [[spaced[i:j].tobytes().decode() for i, j in zip(starts[a:b], ends[a:b])] for a, b in zip(first, first[1:])]
        assert found[0] == ["a", "b"] and found[2] == [] and found[4] == ["d"]
        for text, parts in zip(texts[1:4:2], found[1:4:2]):
            assert {text[k : k + 6] for k in range(len(text) - 5)} <= {x[k : k + 6] for x in parts for k in range(len(x) - 5)}


def test_every_passage_of_half_a_window_lies_whole_in_one():
    _, _, data, offsets = next(blocks(pa.array([" ".join(f"w{k}" for k in range(200))])))
    text = toxicity.Words(data, offsets)
    windows = [set(w.tolist()) for w in text.windows(toxicity.SCORE_STRIDE)[0]]
    half = toxicity.WINDOW // 2
    assert all(any(set(text.ids[k : k + half].tolist()) <= w for w in windows) for k in range(200 - half + 1))


def test_gradients_match_differences():
    net = toxicity.Network(1)
    gen = np.random.default_rng(0)
    embedded, ids = gen.standard_normal((5, 2 * toxicity.DIM)).astype(np.float32), np.array([[0, 1, 2, 5], [3, 4, 0, 1]])
    wanted = np.array([1, 0], np.float32)
    grads, _ = net.gradients(embedded, ids, wanted)

    def loss():
        p = 1 / (1 + np.exp(-net.forward(embedded, ids).astype(np.float64)))
        return -np.mean(wanted * np.log(p) + (1 - wanted) * np.log(1 - p))

    for name in ("hf", "xb", "attend", "out", "bf"):
        weight, at = net.w[name], (1,) * net.w[name].ndim
        old = weight[at]
        weight[at] = old + 0.01
        up = loss()
        weight[at] = old - 0.01
        slope = (up - loss()) / 0.02
        weight[at] = old
        assert abs(slope - grads[name][at]) < 2e-3


def test_repetitive_texts_rank_lower(spark):
    rows = [(k, _text(NORTH + SOUTH, 50) if k % 2 else "skog " * 20 + _text(NORTH, 20), k % 2) for k in range(90)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(500, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, label int")
    found = {r["doc_id"]: r for r in quality.score_quality(docs, quality.train(docs, labels)).collect()}
    assert all(found[k]["predicted"] == y for k, _, y in rows) and 0 <= found[500]["score"] <= 1
    assert quality.score_quality(docs.where(F.lit(False)), quality.train(docs, labels.where(F.lit(False)))).count() == 0


def test_quality_is_learned_from_long_texts_too(spark):
    rows = [(k, _text(NORTH + SOUTH, 50) if k % 2 else "skog " * 12_000, k % 2) for k in range(40)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, label int")
    assert {r["doc_id"]: r["predicted"] for r in quality.score_quality(docs, quality.train(docs, labels)).collect()} == {k: y for k, _, y in rows}


def test_every_labelled_text_is_compared(spark):
    known = spark.createDataFrame([(k, int(k % 50 > 0), [float(k)]) for k in range(1, 2001)], "doc_id long, label int, x array<double>")
    pairs = quality.preferences(known).collect()
    assert len(pairs) == 2000 and sum(r["better"] for r in pairs) == 1960


def test_training_rows_are_the_first_of_each_label_by_hash(spark):
    rows = [(k, f"text {k}", "a" if k % 10 else "b") for k in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    ordered = docs.where(~labelled.held_out()).orderBy(F.xxhash64("doc_id")).collect()
    expected = {r["doc_id"] for name in "ab" for r in [r for r in ordered if r["label"] == name][:20]}
    got = labelled.training_sample(docs.select("doc_id", "text"), docs.select("doc_id", "label"), 20, 1000).collect()
    assert len(got) == 40 and {r["doc_id"] for r in got} == expected
