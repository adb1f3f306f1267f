"""Token counts of edited texts without encoding them anew.

A text is kept as its pre-tokens (the runs that byte-pair merges never cross)
with the number of tokens of each, in chunks under a tree of sums. An edit finds
its chunks through the tree, splits only the touched stretch and a little before
it again, and stops as soon as an old boundary comes back. Then the sums above
the changed chunks are updated.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The public split pattern of these byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pre-tokens of a chunk when a text is first read.
CHUNK = 128

#: Pre-tokens whose counts a worker remembers.
REMEMBERED = 500_000


class Counter:
    """Splits texts into pre-tokens and counts the tokens of each, with a memory for those seen."""

    def __init__(self, path: str):
        import tiktoken

        lines = Path(path).read_bytes().splitlines()
        ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(PATTERN)
        self.known: dict[str, int] = {}

    def counts(self, parts: list[str]) -> list[int]:
        known = self.known
        new = [x for x in set(parts) if x not in known]
        if new:
            if len(known) > REMEMBERED:
                known.clear()
                new = list(set(parts))
            known.update((x, len(self.encoding.encode_ordinary(x))) for x in new)
        return [known[x] for x in parts]


@lru_cache(maxsize=2)
def load(path: str) -> Counter:
    return Counter(path)


class TokenTree:
    """One text: chunks of pre-tokens as leaves, and sums of characters and tokens above them."""

    def __init__(self, text: str, counter: Counter):
        self.counter = counter
        parts = counter.split.findall(text)
        counts = counter.counts(parts)
        self.parts = [parts[k : k + CHUNK] for k in range(0, len(parts), CHUNK)] or [[]]
        self.counts = [counts[k : k + CHUNK] for k in range(0, len(counts), CHUNK)] or [[]]
        self.size = 1 << (len(self.parts) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.size), [0] * (2 * self.size)
        for k in range(len(self.parts)):
            self.chars[self.size + k] = sum(map(len, self.parts[k]))
            self.tokens[self.size + k] = sum(self.counts[k])
        for k in range(self.size - 1, 0, -1):
            self._add_up(k)
        self.encoded = 0

    def _add_up(self, k: int) -> None:
        self.chars[k] = self.chars[2 * k] + self.chars[2 * k + 1]
        self.tokens[k] = self.tokens[2 * k] + self.tokens[2 * k + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def text(self) -> str:
        return "".join(x for chunk in self.parts for x in chunk)

    def _find(self, at: int) -> tuple[int, int]:
        """Chunk that holds character ``at`` (the last one for the end of the text), and where it starts."""
        k, start = 1, 0
        while k < self.size:
            k *= 2
            if at >= start + self.chars[k] and self.chars[k + 1]:
                start += self.chars[k]
                k += 1
        return k - self.size, start

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of characters ``start`` to ``end``; positions beyond the text mean its end."""
        start = max(0, min(start, self.chars[1]))
        end = max(start, min(end, self.chars[1]))
        chunk, at = self._find(start)
        # A match looks at most two characters past its end, so earlier pre-tokens cannot change.
        while chunk and at + 2 >= start:
            chunk -= 1
            at -= self.chars[self.size + chunk]
        place = 0
        while place < len(self.parts[chunk]) and at + len(self.parts[chunk][place]) + 2 <= start:
            at += len(self.parts[chunk][place])
            place += 1
        old, last, over = [], chunk, at
        following = self._from(chunk, place)
        for last, x in following:
            old.append(x)
            over += len(x)
            if over >= end:
                break
        text = "".join(old)
        text = text[: start - at] + new + text[end - at :]
        made: list[str] = []
        edited = start - at + len(new)
        while True:
            # Further pre-tokens join until a boundary after the edit is one of before, with the text behind it unchanged.
            more = next(following, None)
            ahead = text + (more[1] if more else "")
            made, reached = [], 0
            for match in self.counter.split.finditer(ahead):
                if more and reached >= edited and reached == len(text):
                    break
                made.append(match.group())
                reached = match.end()
            if not more or reached == len(text):
                break
            text, last = ahead, more[0]
            old.append(more[1])
        self.encoded += sum(map(len, made))
        self._store(chunk, place, last, len(old), made)

    def _from(self, chunk: int, place: int) -> Iterator[tuple[int, str]]:
        for k in range(chunk, len(self.parts)):
            for x in self.parts[k][place if k == chunk else 0 :]:
                yield k, x

    def _store(self, chunk: int, place: int, last: int, gone: int, made: list[str]) -> None:
        """Put pre-tokens ``made`` in place of ``gone`` ones from ``place`` of ``chunk`` on, up to chunk ``last``."""
        counts = self.counter.counts(made)
        for k in range(chunk, last + 1):
            at = place if k == chunk else 0
            n = min(gone, len(self.parts[k]) - at)
            self.parts[k][at : at + n] = made if k == chunk else []
            self.counts[k][at : at + n] = counts if k == chunk else []
            gone -= n
        for k in range(chunk, last + 1):
            node = self.size + k
            self.chars[node], self.tokens[node] = sum(map(len, self.parts[k])), sum(self.counts[k])
            while node := node // 2:
                self._add_up(node)


def count_edited(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token counts before and after the ``edits`` of each row of ``docs``.

    ``edits`` is an array of ``(start, end, new)`` applied in order, each to the
    text as the ones before left it, in characters. Returns ``doc_id``,
    ``tokens_before``, ``tokens_after``, ``chars_after`` and ``chars_encoded``,
    the characters that the edits made it encode. Null texts count as empty,
    null edits and null parts of an edit as nothing to do there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load(ranks_path)
        for batch in batches:
            rows = []
            for doc_id, text, edits in zip(*(c.to_pylist() for c in batch.columns)):
                tree = TokenTree(text or "", counter)
                before = tree.total
                for edit in edits or ():
                    if edit and edit["start"] is not None:
                        end = edit["end"] if edit["end"] is not None else edit["start"]
                        tree.replace(edit["start"], end, edit["new"] or "")
                rows.append((doc_id, before, tree.total, tree.chars[1], tree.encoded))
            names = ["doc_id", "tokens_before", "tokens_after", "chars_after", "chars_encoded"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5, names=names)

    kind = "array<struct<start: int, end: int, new: string>>"
    return docs.select("doc_id", "text", F.col("edits").cast(kind)).mapInArrow(run, ", ".join(
        f"{n} bigint" for n in ("doc_id", "tokens_before", "tokens_after", "chars_after", "chars_encoded")
    ))
