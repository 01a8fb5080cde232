"""Bounded labelled samples for training classifiers, and splitting off held-out documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardscope.llm.tables import id_remainder


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether an id belongs to the part that is never learnt from."""
    return id_remainder(key, parts) == part


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, parts: int, part: int, size: int) -> DataFrame:
    """Texts and labels of at most ``size`` documents for each label value, 0 and 1.

    Documents are taken in the order of a hash of their id, so the sample is random but
    stable. Those held out and those without a label or text are never in it. Returns text
    and label.
    """
    usable = labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id"), parts, part)).select(
        F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
    order = F.xxhash64(F.lit(5), "_id")
    chosen = usable.where("label = 0").orderBy(order).limit(size).union(usable.where("label = 1").orderBy(order).limit(size))
    # At most 2 * size ids: small enough to send to every task.
    return docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).where("text is not null").select("text", "label")
