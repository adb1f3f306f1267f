"""Document quality from pairwise preferences by the Bradley-Terry model.

Each document has a strength, linear in measures of its text. The better
document of a pair wins with the logistic of the difference of the two
strengths. Weights are learned from pairs of a good and a poor document, in
which every labelled document takes part; the threshold is the quantile of all
their strengths at which as many documents fail as were labelled poor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobvault.llm.labelled import PARTS, held_out
from jobvault.llm.textbytes import LOWER, blocks, prefix_hash, span_hash, words
from jobvault.session import save_table

MEASURES = 18
BLOCK = 1 << 18
THRESHOLD = 0.5

#: Byte classes: lower case, upper case, digit, blank, sentence mark, other mark, start of a longer character.
_CLASS = np.full(256, 5, np.uint8)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 0, 1, 2
_CLASS[[9, 10, 11, 12, 13, 32]] = 3
_CLASS[[33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63]] = 4
_CLASS[128:192], _CLASS[192:] = 7, 6


def measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Measures of each text: a row per text, all zero for a text without words."""
    n = len(offsets) - 1
    kind, low = _CLASS[data], LOWER[data]
    starts, ends, first = words(data, offsets)
    count = np.diff(first)
    if not len(starts):
        return np.zeros((n, MEASURES))

    def total(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0.0], np.cumsum(flags, dtype=np.float64)))
        return sums[at[1:]] - sums[at[:-1]]

    size, many = np.maximum(1, np.diff(offsets)), np.maximum(1, count)
    shares = [total(kind == k, offsets) / size for k in range(7)]
    name = span_hash(prefix_hash(low), starts, ends)
    owner = np.repeat(np.arange(n), count)

    def again(gap: int) -> np.ndarray:
        same = np.zeros(len(name), bool)
        same[gap:] = (name[gap:] == name[:-gap]) & (owner[gap:] == owner[:-gap])
        return same

    repeat = again(1)
    order = np.lexsort((name, owner))
    fresh = np.ones(len(name), bool)
    fresh[1:] = (name[order][1:] != name[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    capital = kind[starts] == 1
    shouted = capital & (kind[np.minimum(starts + 1, ends - 1)] == 1)
    odd_end = (kind[ends - 1] == 5) | ((data[ends - 1] == 33) & (ends - starts > 2) & (data[np.maximum(ends - 2, 0)] == 33))
    out = [
        *shares,
        total(repeat, first) / many,
        total(repeat & again(2), first) / many,
        total(fresh, first) / many,
        total(capital, first) / many,
        total(shouted, first) / many,
        total(odd_end, first) / many,
        total(ends - starts, first) / many / 10,
        total((ends - starts) > 20, first) / many,
        total(kind[ends - 1] == 4, first) / many,
        np.log1p(count) / 10,
        1 / np.sqrt(many),
    ]
    return np.stack(out, axis=1) * (count > 0)[:, None]


def _expand(x: np.ndarray) -> np.ndarray:
    """The measures and their square roots, which tell small shares apart."""
    return np.concatenate([x, np.sqrt(np.maximum(x, 0))], axis=1)


@dataclass
class Ranking:
    """Strength is ``expanded measures @ weights``; the score is its logistic distance from the threshold."""

    weights: np.ndarray
    threshold: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        strength = _expand(measures(data, offsets)) @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(strength, -30, 30)))


def known_measures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``label`` and expanded measures ``x`` of every document with a text and a label that is not held out.

    An id with several labels or texts is taken once, with its largest ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, 2 * MEASURES)), *(_expand(measures(data, offsets)) for _, _, data, offsets in blocks(batch.column(1), BLOCK))]
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * 2 * MEASURES
            x = pa.ListArray.from_arrays(ends, np.concatenate(found).ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), x], names=["doc_id", "x"])

    known = labels.where(~held_out()).where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    texts = docs.where(~held_out()).where("doc_id is not null and octet_length(text) > 0").select("doc_id", "text")
    measured = texts.mapInArrow(run, "doc_id bigint, x array<double>")
    return measured.join(known, "doc_id").groupBy("doc_id", "label").agg(F.max("x").alias("x"))


def preferences(known: DataFrame) -> DataFrame:
    """A pair for every document and one of the other label: whether the document is the better one, and how far it is ahead in each measure.

    Within parts of a label documents have numbers, by which others choose them.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    placed = known.withColumn("part", part).withColumn("place", F.row_number().over(Window.partitionBy("label", "part").orderBy("doc_id")))
    sizes = placed.groupBy("label", "part").agg(F.max("place").alias("size"))
    # At most PARTS entries for each label.
    parts = sizes.groupBy((1 - F.col("label")).alias("label")).agg(F.sort_array(F.collect_list(F.struct("part", "size"))).alias("parts"))
    chosen = F.get("parts", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.size("parts")).cast("int"))
    choice = known.join(F.broadcast(parts), "label").withColumn("chosen", chosen)
    choice = choice.select("label", "x", F.col("chosen.part").alias("part"), (F.pmod(F.xxhash64("doc_id", F.lit("place")), F.col("chosen.size")) + 1).cast("int").alias("place"))
    others = placed.select((1 - F.col("label")).alias("label"), "part", "place", F.col("x").alias("other"))
    return choice.join(others, ["label", "part", "place"]).select(F.col("label").cast("double").alias("better"), F.zip_with("x", "other", lambda a, b: a - b).alias("ahead"))


def train(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Fit on all of ``docs`` with ``labels`` (``doc_id``, ``label`` 0 or 1) that are not held out.

    Without texts of both labels nothing can be compared, and every text passes.
    """
    known = save_table(known_measures(docs, labels), "quality-measures")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return Ranking(np.zeros(2 * MEASURES), 0.0)
    pairs = save_table(preferences(known), "quality-pairs").select("better", array_to_vector("ahead").alias("ahead"))
    model = LogisticRegression(featuresCol="ahead", labelCol="better", fitIntercept=False, regParam=1e-4, maxIter=60).fit(pairs)
    weights = model.coefficients.toArray()
    products = F.zip_with("x", F.array(*(F.lit(float(w)) for w in weights)), lambda a, b: a * b)
    strength = known.select(F.aggregate(products, F.lit(0.0), lambda a, b: a + b).alias("strength"))
    # Half way between the strongest text that should fail and the next one.
    last = strength.agg(F.percentile_approx("strength", (counts[0] - 0.5) / sum(counts.values()), 100_000)).first()[0]
    following = strength.where(F.col("strength") > last).agg(F.min("strength")).first()[0]
    return Ranking(weights, last if following is None else (last + following) / 2)


def score_quality(docs: DataFrame, model: Ranking) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for every row of ``docs``, by its text alone.

    Null and blank texts have all measures at zero and are scored like that.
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
