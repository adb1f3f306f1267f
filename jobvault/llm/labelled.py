"""The split of labelled documents into training and held-out rows, and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of each label from which training rows are chosen side by side.
PARTS = 256


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training: a third of all ids, by their checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, rows: int, max_bytes: int) -> DataFrame:
    """At most ``rows`` documents of each label with their ``label`` and ``text``, the same ones in every run.

    ``labels`` has ``doc_id`` and ``label``; held-out documents, null labels
    and texts that are null, blank or longer than ``max_bytes`` are not taken.
    An id with several rows is taken once, with its largest label.
    """
    sized = docs.where(F.octet_length("text").between(1, max_bytes) & ~held_out() & F.col("doc_id").isNotNull())
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    ids = sized.select("doc_id").distinct().join(known, "doc_id").withColumn("part", F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(PARTS)))
    # First within the parts of a label, then among what they leave: one label may hold most documents.
    for group in (["label", "part"], ["label"]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id")
        ids = ids.withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows)
    ids = ids.select("doc_id", "label")
    # The ids are bounded by ``rows`` for each label.
    picked = sized.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    return picked.groupBy("doc_id").agg(F.first("label").alias("label"), F.min("text").alias("text")).orderBy("label", F.xxhash64("doc_id"))
