"""Bounded training samples, chosen by a hash of the ID and not by place or time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_class(rows: DataFrame, label: str, limit: int) -> DataFrame:
    """All rows of a label with up to ``limit`` of them, else about ``limit``: ``doc_id`` and the label.

    A row is drawn when the hash of its ID falls below the label's share, so
    only the counts of the labels are shuffled and no label gathers in one
    task. Rows without ID or label are left out.
    """
    known = rows.select("doc_id", label).dropna()
    counts = known.groupBy(label).agg(F.count("*").alias("size"))
    draw = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5  # from 0 to 1
    return known.join(F.broadcast(counts), label).where(draw * F.col("size") <= limit).select("doc_id", label)
