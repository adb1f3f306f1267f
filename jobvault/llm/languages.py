"""Language identification by cross-parsing: which language's sample covers a text in the fewest phrases.

Each language has a suffix automaton of labelled text. A text is cut greedily
into the longest phrases that occur in that sample; text of the same language
needs fewer phrases. The automata are tables, so many texts step through all of
them at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobvault.llm.labelled import held_out, training_sample

UNKNOWN = "und"

#: Characters of labelled text per language, from at most so many documents.
SAMPLE_CHARS = 24_000
SAMPLE_DOCS = 200
SAMPLE_MAX_BYTES = 20_000

#: Characters parsed in a row; the next stretch starts a new phrase.
STRETCH = 512

#: Characters of text parsed side by side.
BLOCK_CHARS = 1 << 21


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """For every code point its lower-case letter, or a space for what is no letter."""
    out = np.full(0x110000, 32, np.uint32)
    for c in range(0x110000):
        x = chr(c)
        if x.isalpha():
            low = x.lower()
            out[c] = ord(low) if len(low) == 1 else c
    return out


def fold(text: str) -> np.ndarray:
    """Lower-case letters of ``text``, with one space for each stretch of anything else."""
    points = _folded()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    return points[(points != 32) | np.concatenate(([True], points[:-1] != 32))] if len(points) else points


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that follows every substring of ``codes``; state 0 is the start."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in step[at]:
            step[at][code] = new
            at = link[at]
        if at >= 0:
            target = step[at][code]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                twin = len(step)
                step.append(dict(step[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and step[at].get(code) == target:
                    step[at][code] = twin
                    at = link[at]
                link[target] = link[new] = twin
        last = new
    return step


class PhraseModel:
    """Automata of all languages as one table.

    An entry holds the next state's row and, in its lowest bit, whether the
    character began a new phrase. Code 0 stands for letters in no sample, the
    last code for padding, which changes nothing.
    """

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        folded = {x: np.concatenate([fold(t) for t in samples[x]] or [np.zeros(0, np.uint32)])[:SAMPLE_CHARS] for x in self.languages}
        self.letters = np.unique(np.concatenate([*folded.values(), np.array([32], np.uint32)]))
        self.width = 1 << int(len(self.letters) + 1).bit_length()
        tables, self.roots, rows = [], [], 0
        for name in self.languages:
            steps = suffix_automaton((np.searchsorted(self.letters, folded[name]) + 1).tolist())
            root = np.full(self.width, rows * self.width + 1, np.int64)
            for code, to in steps[0].items():
                root[code] = (rows + to) * self.width + 1
            table = np.tile(root, (len(steps), 1))
            table[:, -1] = (rows + np.arange(len(steps))) * self.width
            for state, known in enumerate(steps):
                if state and known:
                    table[state, list(known)] = (rows + np.fromiter(known.values(), np.int64, len(known))) * self.width
            tables.append(table)
            self.roots.append(rows * self.width)
            rows += len(steps)
        if rows * self.width >= 1 << 31:
            raise ValueError("the samples of all languages together are too large for one table")
        self.table = np.concatenate(tables).astype(np.int32).ravel() if tables else np.zeros(0, np.int32)
        # A larger sample matches longer phrases by chance, in proportion to the logarithm of its size.
        self.scale = np.array([np.log(max(2, len(folded[x]))) for x in self.languages])

    def codes(self, text: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.letters, text), len(self.letters) - 1)
        return np.where(self.letters[at] == text, at + 1, 0).astype(np.int32)

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Normalised number of phrases of each folded text (rows) in each language (columns)."""
        stretches = np.array([-(-len(x) // STRETCH) for x in texts], np.int64)
        ends = np.cumsum(stretches)
        grid = np.full(ends[-1] * STRETCH, self.width - 1, np.int32)
        for text, end, n in zip(texts, ends, stretches):
            grid[(end - n) * STRETCH : (end - n) * STRETCH + len(text)] = self.codes(text)
        grid = np.ascontiguousarray(grid.reshape(-1, STRETCH).T)
        row = ~np.int32(self.width - 1)
        state = np.repeat(np.array(self.roots, np.int32)[:, None], ends[-1], axis=1)
        count = np.zeros(state.shape, np.int32)
        for codes in grid:
            state = self.table[(state & row) + codes]
            count += state & 1
        total = np.concatenate([np.zeros((len(self.languages), 1)), np.cumsum(count, axis=1)], axis=1)
        return (total[:, ends] - total[:, ends - stretches]).T * self.scale

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and certainty of each text: near 1 if every other language needs many more phrases."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        folded = [fold(x or "") for x in texts]
        known = [k for k, x in enumerate(folded) if (x != 32).any()]
        if not known or not self.languages:
            return names, scores
        counts = self.phrases([folded[k] for k in known]) / self.scale.mean()
        behind = counts - counts.min(1, keepdims=True)
        for k, best, share in zip(known, counts.argmin(1), 1 / np.exp(-0.5 * behind).sum(1)):
            names[k], scores[k] = self.languages[best], share
        return names, scores


def train(docs: DataFrame) -> PhraseModel:
    """Fit on a bounded sample of the documents with a known ``lang`` that are not held out."""
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    rows = training_sample(docs.select("doc_id", "text"), labels, SAMPLE_DOCS, SAMPLE_MAX_BYTES).select("label", "text").toLocalIterator()
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row["label"], []).append(row["text"])
    return PhraseModel(samples)


def identify_languages(docs: DataFrame, model: PhraseModel | None = None) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``.

    Only the text decides. Null texts and texts without a letter are ``und``
    with score 0; so are all texts if no document has a usable label. Equal
    phrase counts go to the language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or train(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, names, scores, part, size = batch.column(2).to_pylist(), [], [], [], 0
            for k, text in enumerate(texts):
                part.append(text)
                size += len(text or "")
                if size >= BLOCK_CHARS or k == len(texts) - 1:
                    found, certain = shared.value.predict(part)
                    names += found
                    scores.append(certain)
                    part, size = [], 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                names=["doc_id", "held_out", "lang_pred", "score"],
            )

    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        run, "doc_id bigint, held_out boolean, lang_pred string, score double"
    )
