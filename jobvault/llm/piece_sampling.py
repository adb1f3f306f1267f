"""Sampled segmentations of texts into SentencePiece pieces, without replacement, and their decoding.

All segmentations of a text form a lattice. Each has the probability that its
pieces give it, with the logarithm perturbed by Gumbel noise; the ``k`` largest
perturbed values are a sample without replacement. An A-star search finds them
without listing the lattice: a set of segmentations is known by its total
probability, which bounds its best member, and splits at the piece where they
part. In place of a perturbed value ``g`` the search keeps the arrival time
``exp(-g)``, so the first arrival wins and a set's next one comes an exponential
wait later.

Pieces never reach over the start of a word, so the lattice is a chain of small
ones. Those of a block of texts are built together, one for each distinct word,
and all words of the block are drawn at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobvault.llm.textbytes import mix

#: The visible blank of the vocabulary, and the code that stands for that very character in a text.
SPACE = 0x2581
LITERAL = 0x110000

#: Words of more characters are cut where no piece of the vocabulary reaches over.
LONGEST = 48

#: Characters of text drawn at once; a worker holds about 250 bytes for each.
BLOCK_CHARS = 1 << 18

#: Rows turned into Python objects at once.
ROWS = 1000


class Pieces:
    """The vocabulary of a model file as a trie, with a probability for each piece by its place in the order of frequency."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(k) for k in range(model.vocab_size())]
        self.byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        plain = [k for k in range(len(names)) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]
        # Merge order follows frequency, and frequency falls about as the inverse of the rank.
        plain.sort(key=lambda k: -model.get_score(k))
        share = 1 / np.arange(20, 20 + len(plain))
        share /= share.sum()
        self.unknown = float(share[-1] / 8)
        self.text = [x.replace(chr(SPACE), " ") for x in names]
        for b, k in enumerate(self.byte[:128]):
            self.text[k] = chr(b)
        self.high = np.zeros(len(names), bool)
        self.high[self.byte[128:]] = True
        number = {"": 0}
        for k in plain:
            for n in range(1, len(names[k]) + 1):
                number.setdefault(names[k][:n], len(number))
        letters = sorted({c for x in number if len(x) > 1 for c in x})
        self.kind = np.zeros(LITERAL + 1, np.int16)
        self.kind[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.start = np.zeros(LITERAL + 1, np.int32)
        self.child = np.zeros((len(number), len(letters) + 1), np.int32)
        for x, node in number.items():
            if len(x) == 1:
                self.start[ord(x)] = node
            elif x:
                self.child[number[x[:-1]], self.kind[ord(x[-1])]] = node
        self.piece, self.share = np.full(len(number), -1, np.int32), np.zeros(len(number))
        for k, p in zip(plain, share):
            self.piece[number[names[k]]], self.share[number[names[k]]] = k, p
        self.depth = max(map(len, number))

    def free(self, codes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Which of these places (ascending) no piece from an earlier one of them reaches over."""
        reach, at, node = places + 1, np.arange(len(places)), self.start[codes[places]]
        for depth in range(1, self.depth):
            on = (node > 0) & (places[at] + depth < len(codes))
            at, node = at[on], node[on]
            node = self.child[node, self.kind[codes[places[at] + depth]]]
            whole = self.piece[node] >= 0
            reach[at[whole]] = places[at[whole]] + depth + 1
        return np.append(0, np.maximum.accumulate(reach)[:-1]) <= places

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """Replace characters without a piece (negative) by the pieces of their bytes."""
        if not (ids < 0).any():
            return ids
        out: list[int] = []
        for k in ids.tolist():
            out += [k] if k >= 0 else self.byte[list(chr(SPACE if k == -LITERAL - 1 else -k - 1).encode())].tolist()
        return np.array(out, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a segmentation, blank for blank."""
        if not self.high[ids].any():
            return "".join(map(self.text.__getitem__, ids.tolist()))[1:]
        value = {int(k): bytes([b]) for b, k in enumerate(self.byte)}
        return b"".join(value.get(k) or self.text[k].encode() for k in ids.tolist())[1:].decode()


@lru_cache(maxsize=2)
def load(path: str) -> Pieces:
    return Pieces(path)


class Lattices:
    """The words of a block of texts and one lattice for each distinct word.

    State 0 is the end of every word. Edges from a state lie together, longest
    piece first, with the probability of going on that way.
    """

    def __init__(self, texts: list[str], pieces: Pieces):
        codes = np.frombuffer("".join(" " + t for t in texts).encode("utf-32-le"), np.uint32).astype(np.int64)
        codes = np.where(codes == SPACE, LITERAL, np.where(codes == 32, SPACE, codes))
        size = np.array([len(t) + 1 for t in texts], np.int64)
        text_start = np.cumsum(size) - size
        blank, line = codes == SPACE, codes == 10
        begins = (blank & ~np.roll(blank, 1)) | line | np.roll(line, 1)
        begins[text_start] = True
        at = np.flatnonzero(begins)
        length = np.diff(np.append(at, len(codes)))
        long = np.flatnonzero(np.repeat(length > LONGEST, length))
        if len(long):
            begins[long[pieces.free(codes, long)]] = True
            at = np.flatnonzero(begins)
        length = np.diff(np.append(at, len(codes)))
        self.first_word = np.append(np.searchsorted(at, text_start), len(at))
        inside = (np.arange(len(codes)) - np.repeat(at, length)).astype(np.uint64)
        name = np.add.reduceat(mix(codes.astype(np.uint64) + (inside << np.uint64(32))), at)
        _, one, same = np.unique(name, return_index=True, return_inverse=True)
        start = np.cumsum(length[one]) - length[one]
        self.words = start[same] + 1
        left = np.repeat(start + length[one], length[one]) - np.arange(length[one].sum())
        self._connect(codes[np.repeat(at[one] - start, length[one]) + np.arange(len(left))], left, pieces)

    def _connect(self, codes: np.ndarray, left: np.ndarray, pieces: Pieces) -> None:
        n = len(codes)
        share, piece = np.zeros((pieces.depth, n)), np.zeros((pieces.depth, n), np.int32)
        kind, at, node = pieces.kind[codes], np.arange(n), pieces.start[codes]
        for depth in range(pieces.depth):
            on = node > 0
            at, node = at[on], node[on]
            share[depth, at], piece[depth, at] = pieces.share[node], pieces.piece[node]
            on = left[at] > depth + 1
            at, node = at[on], node[on]
            node = pieces.child[node, kind[at + depth + 1]]
        alone = np.flatnonzero(share[0] == 0)
        share[0, alone] = pieces.unknown
        piece[0, alone] = np.where(codes[alone] < 128, pieces.byte[np.minimum(codes[alone], 127)], -codes[alone] - 1)
        # Total probability of all ways from each place to the word's end, from the last character on.
        ahead = np.ones(n + 1)
        order = np.argsort(left.astype(np.min_scalar_type(left.max(initial=0))), kind="stable")
        ends = np.cumsum(np.bincount(left, minlength=LONGEST + 1))
        for r in range(1, LONGEST + 1):
            rows = order[ends[r - 1] : ends[r]]
            if len(rows):
                total = np.zeros(len(rows))
                for depth in range(min(r, pieces.depth)):
                    total += share[depth, rows] * (ahead[rows + depth + 1] if depth + 1 < r else 1)
                ahead[rows] = total
        ahead = np.log(ahead)
        # Of longer words the probability itself would be too small for a float.
        deep = np.arange(pieces.depth)[:, None]
        for r in range(LONGEST + 1, len(ends)):
            rows = order[ends[r - 1] : ends[r]]
            if len(rows):
                near = ahead[np.minimum(rows + 1 + deep, n)]
                ways = np.where(deep < r, share[:, rows] * np.exp(np.where(deep < r, near - near[0], 0)), 0)
                ahead[rows] = near[0] + np.log(ways.sum(0))
        back, row = np.nonzero(share[::-1] > 0)
        order = np.argsort(row, kind="stable")
        row, depth = row[order], pieces.depth - 1 - back[order]
        done = depth + 1 == left[row]
        self.to = np.where(done, 0, row + depth + 2)
        on = share[depth, row] * np.exp(np.where(done, 0, ahead[row + depth + 1]) - ahead[row])
        start = np.searchsorted(row, np.arange(n + 1))
        # Rounding must not leave a chance for another way where there is only one.
        self.share = on / np.repeat(np.add.reduceat(on, start[:-1]), np.diff(start))
        self.log = np.log(self.share)
        self.ids = piece[depth, row]
        self.first = np.concatenate(([0], start))
        self.state = row + 1

    def draw(self, seeds: list[int], turn: int) -> tuple[np.ndarray, np.ndarray]:
        """A random way through every word: the edges word by word, and where each word's edges start.

        The numbers drawn depend on the text's seed, the word's place in it and the turn, not on other texts.
        """
        words, taken, at, state = [], [], np.arange(len(self.words)), self.words
        count = np.diff(self.first_word)
        place = np.arange(len(at)) - np.repeat(self.first_word[:-1], count)
        key = mix(np.repeat(mix(np.array(seeds, np.int64).view(np.uint64)), count) + ((place << 32) + turn).astype(np.uint64))
        while len(at):
            edge, last = self.first[state], self.first[state + 1] - 1
            left = (mix(key[at] + np.uint64(len(taken))) >> np.uint64(11)) * 2.0**-53 - self.share[edge]
            more = np.flatnonzero((left >= 0) & (edge < last))
            while len(more):
                edge[more] += 1
                left[more] -= self.share[edge[more]]
                more = more[(left[more] >= 0) & (edge[more] < last[more])]
            words.append(at)
            taken.append(edge)
            state = self.to[edge]
            at, state = at[state > 0], state[state > 0]
        word = np.concatenate(words)
        order = np.argsort(word, kind="stable")
        return np.concatenate(taken)[order], np.append(0, np.cumsum(np.bincount(word, minlength=len(self.words))))


def _wait(rng: np.random.Generator, arrival: float, log_mass: np.ndarray) -> np.ndarray:
    """Logarithm of the first arrival after ``arrival`` in sets with these log probabilities."""
    return np.logaddexp(arrival, np.log(rng.standard_exponential(len(log_mass))) - log_mass)


def _search(net: Lattices, rounds: list, text: int, k: int, rng: np.random.Generator) -> tuple[list[tuple[np.ndarray, float]], float]:
    """The first ``k`` arrivals of one text with their log probability, and the log time of the next one."""
    lo, hi = net.first_word[text], net.first_word[text + 1]
    # A waiting set: log arrival, edges before it, edges already used at its state, word after it, log probability so far.
    waiting = [(math.log(rng.standard_exponential()), np.zeros(0, np.int64), (), lo, 0.0)]
    found: list[tuple[np.ndarray, float]] = []
    while waiting:
        nearest = min(range(len(waiting)), key=lambda n: waiting[n][0])
        arrival, before, used, word, log = waiting.pop(nearest)
        if len(found) == k:
            return found, arrival
        head: list[int] = []
        if used:
            state = net.state[used[0]]
            choice = [e for e in range(net.first[state], net.first[state + 1]) if e not in used]
            share = net.share[choice]
            head.append(choice[min(len(choice) - 1, int(np.searchsorted(np.cumsum(share), rng.random() * share.sum(), "right")))])
            rest = share.sum() - net.share[head[0]]
            if len(choice) > 1 and rest > 0:
                waiting.append((float(_wait(rng, arrival, np.array([log + math.log(rest)]))[0]), before, (*used, head[0]), word, log))
            while state := net.to[head[-1]]:
                e, left = net.first[state], rng.random()
                while (left := left - net.share[e]) >= 0 and e + 1 < net.first[state + 1]:
                    e += 1
                head.append(e)
        edges, starts = rounds[len(found)]
        new = np.concatenate([np.array(head, np.int64), edges[starts[word] : starts[hi]]])
        upto = log + np.cumsum(net.log[new])
        found.append((np.concatenate([before, new]), float(upto[-1])))
        # Whatever parts from this path at a later piece waits for its own first arrival.
        skip = 1 if used else 0
        share = net.share[new[skip:]]
        part = np.flatnonzero(share < 1 - 1e-12) + skip
        if len(part):
            wait = _wait(rng, arrival, np.where(part > 0, upto[part - 1], log) + np.log1p(-net.share[new[part]]))
            near = np.argpartition(wait, k)[: k + 1] if len(wait) > k + 1 else np.arange(len(wait))
            for w, j in zip(wait[near].tolist(), part[near].tolist()):
                after = word if j < len(head) else int(np.searchsorted(starts, starts[word] + j - len(head), "right"))
                waiting.append((w, found[-1][0][: len(before) + j], (int(new[j]),), after, float(upto[j - 1]) if j else log))
    return found, math.inf


def sample_segmentations(texts: list[str], seeds: list[int], pieces: Pieces, k: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``k`` distinct segmentations in order of arrival: piece ids, log probability, inclusion score.

    The inclusion score is the probability that the sample holds this
    segmentation, given the first arrival that it does not hold. A text with no
    more than ``k`` segmentations gives them all, each with score 1.
    """
    net = Lattices(texts, pieces)
    rounds = [net.draw(seeds, turn) for turn in range(k)]
    out = []
    for text, seed in enumerate(seeds):
        found, following = _search(net, rounds, text, k, np.random.default_rng(seed & 0xFFFFFFFFFFFFFFFF))
        out.append([(pieces.spell(net.ids[path]), log, -math.expm1(-math.exp(min(700.0, log + following)))) for path, log in found])
    return out


def sample_copies(docs: DataFrame, model_path: str, seed: int = 5) -> DataFrame:
    """:func:`sample_pieces` for rows repeated as ``copy`` 1 to ``copies``: copy ``n`` gets the text's sample ``n``.

    Copies of a text with fewer segmentations than copies take them in turn.
    """
    return _sample(docs.where("copy = 1"), model_path, F.col("copies"), seed, fill=True)


def sample_pieces(docs: DataFrame, model_path: str, k: int = 2, seed: int = 5) -> DataFrame:
    """``k`` sampled segmentations of every text: ``doc_id``, ``sample`` from 1, ``pieces``, ``log_prob``, ``inclusion``, ``restored``.

    The draws depend on ``doc_id``, the text and ``seed`` alone, so reruns
    agree. ``restored`` tells whether decoding the pieces gives the text again.
    A null text counts as empty; an empty text is one blank mark.
    """
    return _sample(docs, model_path, F.lit(k), seed, fill=False)


def _sample(docs: DataFrame, model_path: str, k: Column, seed: int, fill: bool) -> DataFrame:
    """``k`` segmentations of each row's text; with ``fill``, those of a text that has fewer are repeated."""
    seeds = F.xxhash64(F.lit(seed), "doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model_path)
        for batch in (b.slice(k, ROWS) for b in batches for k in range(0, len(b), ROWS)):
            # Texts with as many samples are drawn together.
            batch = batch.take(pa.array(np.argsort(batch.column(3).to_numpy(), kind="stable")))
            ids, keys, texts, counts = (c.to_pylist() for c in batch.columns)
            texts = [t or "" for t in texts]
            at = 0
            while at < len(texts):
                end, size = at, 0
                while end < len(texts) and counts[end] == counts[at] and (end == at or size + len(texts[end]) <= BLOCK_CHARS):
                    size += len(texts[end])
                    end += 1
                drawn = sample_segmentations(texts[at:end], keys[at:end], pieces, counts[at])
                if fill:
                    drawn = [[samples[m % len(samples)] for m in range(counts[at])] for samples in drawn]
                rows = [
                    (ids[at + n], m + 1, log, inclusion, pieces.decode(found) == texts[at + n])
                    for n, samples in enumerate(drawn)
                    for m, (found, log, inclusion) in enumerate(samples)
                ]
                flat = [found for samples in drawn for found, _, _ in samples]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum([len(x) for x in flat])), pa.int32()), pa.array(np.concatenate(flat), pa.int32())
                )
                kinds = (pa.int64(), pa.int32(), pa.float64(), pa.float64(), pa.bool_())
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(
                    [*columns[:2], lists, *columns[2:]], names=["doc_id", "sample", "pieces", "log_prob", "inclusion", "restored"]
                )
                at = end

    return docs.select("doc_id", seeds, "text", k.alias("k")).mapInArrow(
        run, "doc_id bigint, sample int, pieces array<int>, log_prob double, inclusion double, restored boolean"
    )
