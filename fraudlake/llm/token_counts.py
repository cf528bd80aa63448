"""Exact token totals, quantiles and truncation costs for every context length."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.llm.bpe import encoder, read_model
from fraudlake.llm.words import Texts, map_texts

BLOCK = 128


def length_histogram(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Documents by exact encoded length: ``n_tokens, documents``.

    A null or empty text has length 0. Every input row counts, repeated or not.
    The histogram is checkpointed: it is small, and reading it again must not
    encode the corpus again.
    """
    model = documents.sparkSession.sparkContext.broadcast(read_model(tokenizer))

    def compute(part: pa.RecordBatch, texts: Texts) -> list[pa.Array]:
        ids = encoder(model.value).encode([t or "" for t in part.column("text").to_pylist()])
        return [pa.array([len(i) // 4 for i in ids], pa.int64())]

    lengths = map_texts(documents, "n_tokens long", compute, keep=())
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("documents")).checkpoint()


def length_totals(histogram: DataFrame) -> DataFrame:
    """What each length means as a context limit, one row for each length that occurs.

    ``documents_longer`` and ``tokens_longer`` are suffix sums over greater
    lengths. ``tokens_kept`` is what the corpus holds when every document is
    cut to ``n_tokens``, and ``share_whole`` the share of documents that fit,
    so the q-quantile is the first row whose share reaches q. The sums run
    inside blocks of lengths and over the blocks' totals, never over all
    lengths in one task. An empty table gives no rows.
    """
    rows = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    blocks = rows.groupBy("block").agg(
        F.sum("documents").alias("d"), F.sum(F.col("n_tokens") * F.col("documents")).alias("t")
    )
    every = Window.orderBy(F.desc("block"))
    above = every.rowsBetween(Window.unboundedPreceding, -1)
    whole = every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(above), F.lit(0)).alias("d_above"),
        F.coalesce(F.sum("t").over(above), F.lit(0)).alias("t_above"),
        F.sum("d").over(whole).alias("d_all"),
        F.sum("t").over(whole).alias("t_all"),
    )
    inside = (
        Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = rows.join(blocks, "block").select(
        "n_tokens",
        "documents",
        (F.col("d_above") + F.coalesce(F.sum("documents").over(inside), F.lit(0))).alias("documents_longer"),
        (
            F.col("t_above") + F.coalesce(F.sum(F.col("n_tokens") * F.col("documents")).over(inside), F.lit(0))
        ).alias("tokens_longer"),
        "d_all",
        "t_all",
    )
    return sums.select(
        "n_tokens",
        "documents",
        "documents_longer",
        "tokens_longer",
        (F.col("t_all") - F.col("tokens_longer") + F.col("n_tokens") * F.col("documents_longer")).alias("tokens_kept"),
        (1 - F.col("documents_longer") / F.col("d_all")).alias("share_whole"),
    )


def tokens_at_limit(totals: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut to ``limit``, for any limit.

    Between two lengths that occur, the total grows by the number of longer
    documents for each token of the limit.
    """
    shorter = totals.where(F.col("n_tokens") <= limit).orderBy(F.desc("n_tokens")).first()
    if shorter:
        return shorter.tokens_kept + (limit - shorter.n_tokens) * shorter.documents_longer
    return limit * (totals.agg(F.sum("documents")).first()[0] or 0)
