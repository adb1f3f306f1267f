"""Toxicity scores from a small bidirectional gated recurrent network, trained and applied in numpy.

A word enters as an embedding of itself plus the mean embedding of its
character trigrams, so unseen spellings are still read. Long runs without a
blank, as in scripts that write none, are split into several words. Attention
pools the states of both directions over a window of words. Windows overlap and cover the whole text; a text is as toxic as its worst window. Labels
hold for whole texts, so training moves from random windows to those that the
network itself finds worst.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobvault.llm.labelled import held_out, training_sample
from jobvault.llm.textbytes import LOWER, blocks, mix, prefix_hash, span_hash, window_hash, words

#: Words of a window, and from one window's start to the next: in training, and closer together in scoring.
WINDOW = 32
STRIDE = 24
SCORE_STRIDE = 12

#: Bytes of text scored at once: small enough for the arrays to stay in a core's cache.
BLOCK = 1 << 18

#: Longest run of bytes without a blank that is read as one word.
#: Longer parts are read in overlapping pieces of ``PIECE`` bytes, one every ``PIECE_STRIDE``.
LONGEST = 40
PIECE = 9
PIECE_STRIDE = 3

#: ASCII bytes other than letters and digits.
SIGN = np.array([k < 128 and not chr(k).isalnum() for k in range(256)])

WORD_ROWS = 1 << 15
CHAR_ROWS = 1 << 13
DIM = 8
HIDDEN = 8

#: Training documents of each label, and the largest text among them.
SAMPLE_DOCS = 700
SAMPLE_MAX_BYTES = 20_000

THRESHOLD = 0.7


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


def _sum_rows(ids: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """For each id (rows) the sum of its ``values`` in each of their rows (columns)."""
    return np.stack([np.bincount(ids, row, rows) for row in values], axis=1).astype(np.float32)


def _signs(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to punctuation, symbols and blanks of ASCII, Latin-1, general and CJK punctuation."""
    after = np.append(data[1:], 0)
    two, three = data == 0xC2, ((data == 0xE2) | (data == 0xE3)) & (after == 0x80)
    out = SIGN[data] | two | three
    out[1:] |= two[:-1] | three[:-1]
    out[2:] |= three[:-2]
    return out


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of texts, each followed by a blank: bytes, start and end of every word, and the index of each text's first word.

    A run of more than ``LONGEST`` bytes without a blank is split where letters
    and signs meet. Parts that are still longer give overlapping pieces, so
    every byte is read and a short word lies whole in one of them.
    """
    starts, ends, first = words(data, offsets)
    if (ends - starts > LONGEST).any():
        sign = _signs(data)
        meet = np.flatnonzero(sign[1:] != sign[:-1]) + 1
        run = np.maximum(np.searchsorted(starts, meet, "right") - 1, 0)
        meet = meet[(ends[run] - starts[run] > LONGEST) & (meet > starts[run]) & (meet < ends[run])]
        starts, ends = np.sort(np.append(starts, meet)), np.sort(np.append(ends, meet))
        size = ends - starts
        count = np.where(size > LONGEST, 1 - (PIECE - size) // PIECE_STRIDE, 1)
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        long, ends = np.repeat(size > LONGEST, count), np.repeat(ends, count)
        starts = np.repeat(starts, count) + nth * PIECE_STRIDE
        ends = np.where(long, np.minimum(starts + PIECE, ends), ends)
        first = np.searchsorted(starts, offsets)
    room = ends - starts + 1
    at = np.cumsum(room) - room
    spaced = data[np.minimum(np.arange(room.sum()) + np.repeat(starts - at, room), len(data) - 1)]
    spaced[at + room - 1] = 32
    return spaced, at, at + room - 1, first


class Words:
    """The words of a block of texts: for each its place in a list of distinct words and their trigrams."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data, starts, ends, self.first = split_words(LOWER[data], offsets)
        names, at, self.ids = np.unique(span_hash(prefix_hash(data), starts, ends), return_index=True, return_inverse=True)
        self.word = (mix(names) & np.uint64(WORD_ROWS - 1)).astype(np.int64)
        # Trigrams reach over the word's edges, so short words have some too.
        edged = np.concatenate([[32], np.where(data < 33, 32, data), [32]]).astype(np.uint8)
        grams = (mix(window_hash(prefix_hash(edged), 3)) & np.uint64(CHAR_ROWS - 1)).astype(np.int64)
        sizes = ends[at] - starts[at]
        self.gram_starts = np.concatenate(([0], np.cumsum(sizes)))[:-1].astype(np.int64)
        inside = np.arange(sizes.sum()) - np.repeat(self.gram_starts, sizes)
        self.grams, self.sizes = grams[np.repeat(starts[at], sizes) + inside], sizes

    def windows(self, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Word ids of all windows, padded with the number of distinct words, and the text of each window."""
        count = np.diff(self.first)
        per_text = np.where(count > 0, np.maximum(1, 1 - (WINDOW - count) // stride), 0)
        text = np.repeat(np.arange(len(count)), per_text)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        at = (self.first[text] + nth * stride)[:, None] + np.arange(WINDOW)
        inside = at < self.first[text + 1][:, None]
        ids = np.append(self.ids, 0)
        return np.where(inside, ids[np.minimum(at, len(self.ids))], len(self.word)), text


class Network:
    """Weights by name; the forward pass keeps what the backward pass needs only when training."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)

        def new(*shape: int, scale: float = 0.3) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        self.w = {
            "word": new(WORD_ROWS, DIM, scale=0.1),
            "char": new(CHAR_ROWS, DIM, scale=0.1),
            "attend": new(2 * HIDDEN),
            "out": new(2 * HIDDEN),
            "bias": np.zeros(1, np.float32),
        }
        for side in "fb":
            self.w |= {f"x{side}": new(2 * DIM, 3 * HIDDEN), f"h{side}": new(HIDDEN, 3 * HIDDEN), f"b{side}": np.zeros(3 * HIDDEN, np.float32)}

    def embed(self, text: Words) -> np.ndarray:
        chars = np.add.reduceat(self.w["char"][text.grams], text.gram_starts) / text.sizes[:, None]
        return np.concatenate([self.w["word"][text.word], chars], axis=1).astype(np.float32)

    def forward(self, embedded: np.ndarray, ids: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Logit of each window. Arrays have a row for each feature and a column for each window."""
        n, steps = ids.shape
        at = np.ascontiguousarray(ids.T)
        states = np.empty((steps, 2 * HIDDEN, n), np.float32)
        for k, side in enumerate("fb"):
            # Padding keeps the state: its update gate stays shut.
            still = np.r_[np.full(HIDDEN, 30), np.zeros(2 * HIDDEN)].astype(np.float32)
            entering = np.vstack([embedded @ self.w[f"x{side}"] + self.w[f"b{side}"], still]).T.copy()
            h, recur = np.zeros((HIDDEN, n), np.float32), self.w[f"h{side}"].T.copy()
            for t in range(steps) if side == "f" else range(steps - 1, -1, -1):
                x, r = entering.take(at[t], axis=1), recur @ h
                x[: 2 * HIDDEN] += r[: 2 * HIDDEN]
                gates = _sigmoid(x[: 2 * HIDDEN])
                z, open_ = gates[:HIDDEN], gates[HIDDEN:]
                new = np.tanh(x[2 * HIDDEN :] + open_ * r[2 * HIDDEN :])
                if keep is not None:
                    keep[side, t] = (h, z, open_, new, r[2 * HIDDEN :])
                h = new + z * (h - new)
                states[t, k * HIDDEN : (k + 1) * HIDDEN] = h
        score = np.where(at == len(embedded), np.float32(-1e9), self.w["attend"] @ states)
        share = np.exp(score - score.max(0))
        share /= share.sum(0)
        pooled = np.einsum("tn,thn->hn", share, states)
        if keep is not None:
            keep |= {"states": states, "share": share, "pooled": pooled}
        return self.w["out"] @ pooled + self.w["bias"]

    def gradients(self, embedded: np.ndarray, ids: np.ndarray, wanted: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the mean cross entropy: of the weights, and of the embedded words."""
        keep: dict = {}
        error = ((_sigmoid(self.forward(embedded, ids, keep)) - wanted) / len(ids)).astype(np.float32)
        states, share = keep["states"], keep["share"]
        g = {"out": keep["pooled"] @ error, "bias": error.sum(keepdims=True)}
        pooled = self.w["out"][:, None] * error
        along = np.einsum("thn,hn->tn", states, pooled)
        score = share * (along - (share * along).sum(0))
        g["attend"] = np.einsum("tn,thn->h", score, states)
        outer = share[:, None] * pooled + score[:, None] * self.w["attend"][:, None]
        to_words = np.zeros_like(embedded)
        at = np.ascontiguousarray(ids.T)
        for k, side in enumerate("fb"):
            recur, gh = self.w[f"h{side}"], np.zeros_like(self.w[f"h{side}"])
            entering = np.empty((3 * HIDDEN, ids.shape[1], len(ids)), np.float32)
            back = np.zeros((HIDDEN, len(ids)), np.float32)
            for t in reversed(range(ids.shape[1])) if side == "f" else range(ids.shape[1]):
                h, z, open_, new, r = keep[side, t]
                back = back + outer[t, k * HIDDEN : (k + 1) * HIDDEN]
                inner = back * (1 - z) * (1 - new**2)
                x = np.concatenate([back * (h - new) * z * (1 - z), inner * r * open_ * (1 - open_), inner])
                x[:, at[t] == len(embedded)] = 0
                entering[:, t] = x
                x[2 * HIDDEN :] *= open_
                gh += h @ x.T
                back = back * z + recur @ x
            by_word = _sum_rows(at.ravel(), entering.reshape(3 * HIDDEN, -1), len(embedded) + 1)[:-1]
            g |= {f"x{side}": embedded.T @ by_word, f"h{side}": gh, f"b{side}": by_word.sum(0)}
            to_words += by_word @ self.w[f"x{side}"].T
        return g, to_words

    def logits(self, parts: list[tuple[Words, np.ndarray]]) -> np.ndarray:
        return np.concatenate([self.forward(self.embed(text), ids) for text, ids in parts])

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Worst window of each text as a probability; texts without words get that of an empty pool."""
        out = np.full(len(offsets) - 1, -np.inf)
        text = Words(data, offsets) if len(data) else None
        if text is not None and len(text.ids):
            ids, owner = text.windows(SCORE_STRIDE)
            np.maximum.at(out, owner, self.forward(self.embed(text), ids))
        return _sigmoid(np.where(np.isinf(out), min(0.0, self.w["bias"][0]) - 3, out))


class _Adam:
    """Adam steps on the rows of the weights that have a gradient."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}

    def update(self, name: str, grad: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        mean, square = self.moments[name]
        mean[rows] = m = 0.9 * mean[rows] + 0.1 * grad
        square[rows] = v = 0.99 * square[rows] + 0.01 * grad**2
        self.weights[name][rows] -= self.rate * (m / (1 - 0.9**self.step)) / (np.sqrt(v / (1 - 0.99**self.step)) + 1e-8)


def train_network(texts: list[str], labels: list[int], epochs: int = 9, batch: int = 128, rate: float = 0.02, seed: int = 7) -> Network:
    """Fit on whole texts with labels 0 and 1; the same texts give the same network.

    The first epochs take windows at random. Later ones take each text's worst
    window and, from texts labelled 0, the next two and one at random. Every
    fifth text is spared for setting the bias: the threshold comes to lie
    midway between the worst windows of both labels.
    """
    net, rng = Network(seed), np.random.default_rng(seed)
    _, _, data, offsets = next(blocks(pa.array(texts, pa.string()), 1 << 40), (0, 0, np.zeros(0, np.uint8), np.zeros(1, np.int64)))
    text = Words(data, offsets) if len(data) else None
    if text is None or not len(text.ids):
        return net
    ids, owner = text.windows(STRIDE)
    wanted = np.asarray(labels, np.float32)
    spare = owner % 5 == 4
    spare_owner = owner[spare]
    ids, owner = ids[~spare], owner[~spare]
    first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    size = np.diff(np.r_[first, len(owner)])
    # The same windows in blocks, with fewer distinct words each, for scoring them all.
    parts = [(part, part.windows(STRIDE)[0]) for _, _, x, at in blocks(pa.array(texts, pa.string()), BLOCK) if len((part := Words(x, at)).ids)]
    adam = _Adam(net.w, rate)
    for epoch in range(epochs):
        if epoch < epochs // 3:
            pick = np.concatenate([first + rng.integers(0, size) for _ in range(4)])
        else:
            logits = net.logits(parts)[~spare]
            harmless = wanted[owner[first]] == 0
            worst = np.lexsort((-logits, owner))
            also = [worst[first + np.minimum(k, size - 1)][harmless] for k in (1, 2)]
            pick = np.concatenate([worst[first], *also, (first + rng.integers(0, size))[harmless]])
        rng.shuffle(pick)
        for k in range(0, len(pick), batch):
            part = pick[k : k + batch]
            near, local = np.unique(ids[part], return_inverse=True)
            near = near[near < len(text.word)]
            sizes = text.sizes[near]
            place = np.repeat(np.arange(len(near)), sizes)
            inside = np.arange(len(place)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            grams = text.grams[text.gram_starts[near][place] + inside]
            chars = np.add.reduceat(net.w["char"][grams], np.cumsum(sizes) - sizes) / sizes[:, None]
            embedded = np.concatenate([net.w["word"][text.word[near]], chars], 1).astype(np.float32)
            grads, back = net.gradients(embedded, local.reshape(ids[part].shape), wanted[owner[part]])
            adam.step += 1
            for name, grad in grads.items():
                adam.update(name, grad)
            for name, rows, values in (
                ("word", text.word[near], back[:, :DIM]),
                ("char", grams, (back[:, DIM:] / sizes[:, None])[place]),
            ):
                touched, at = np.unique(rows, return_inverse=True)
                adam.update(name, _sum_rows(at, values.T, len(touched)), touched)
    worst = np.full(len(texts), -np.inf)
    np.maximum.at(worst, spare_owner, net.logits(parts)[spare])
    toxic, clean = (worst[(wanted == k) & np.isfinite(worst)] for k in (1, 0))
    if len(toxic) and len(clean):
        middle = (np.quantile(toxic, 0.02) + np.quantile(clean, 0.98)) / 2
        net.w["bias"] += np.float32(np.log(THRESHOLD / (1 - THRESHOLD)) - middle)
    return net


def train(docs: DataFrame, labels: DataFrame) -> Network:
    """Fit on a bounded sample of ``docs`` with ``labels`` (``doc_id``, ``label``) that is not held out."""
    rows = training_sample(docs.select("doc_id", "text"), labels, SAMPLE_DOCS, SAMPLE_MAX_BYTES).select("label", "text").collect()
    return train_network([r["text"] for r in rows], [r["label"] for r in rows])


def score_toxicity(docs: DataFrame, model: Network) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for every row of ``docs``, by its text alone.

    Null and blank texts have no windows and get a low score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.concatenate([shared.value.score(data, offsets) for _, _, data, offsets in blocks(batch.column(2), BLOCK)] or [np.zeros(0)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(scores, pa.float64()), pa.array((scores >= THRESHOLD).astype(np.int32))],
                names=["doc_id", "held_out", "score", "predicted"],
            )

    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        run, "doc_id bigint, held_out boolean, score double, predicted int"
    )


def drop_toxic(docs: DataFrame, model: Network) -> DataFrame:
    """``docs`` without the rows whose text scores at or above the threshold; all columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in blocks(batch.column(place), BLOCK):
                yield batch.slice(i, j - i).filter(pa.array(shared.value.score(data, offsets) < THRESHOLD))

    return docs.mapInArrow(run, docs.schema)
