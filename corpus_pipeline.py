"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. All but
the last return the columns of ``docs``, extra ones included. ``run`` writes
each result to the cluster's shared folder and reads it back, so a lost
executor never reaches further back than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.llm.bpe import encode_texts
from fraudlake.llm.contamination import find_contamination
from fraudlake.llm.language import UNDETERMINED, identify_languages, train_identifier
from fraudlake.llm.minhash import near_duplicates
from fraudlake.llm.queries import read, word_tokenizer
from fraudlake.llm.substrings import remove_repeats
from fraudlake.session import run_dir, shared_dir


def _apart(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but ID and text under names that no result has, and the way back."""
    names = {c: f"own_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    return docs.withColumnsRenamed(names), [F.col(names.get(c, c)).alias(c) for c in docs.columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without letters."""
    network = train_identifier(docs)
    if network is None:  # no labels to learn from
        return docs.where(F.col("text").rlike(r"[A-Za-z]|[^\x00-\x7F]"))
    rows, back = _apart(docs)
    found = identify_languages(rows, network, tuple(rows.columns))
    return found.where(F.col("lang_pred") != UNDETERMINED).select(*back)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID of each group of near duplicates."""
    shared_dir(spark)
    extra = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop documents of which nothing is left."""
    rows, back = _apart(docs)
    left = remove_repeats(rows, keep=tuple(rows.columns)).where("n_removed = 0 or n_removed < n_words")
    size = {"n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return left.select(*back).withColumns(size)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    rows, back = _apart(docs)
    found = find_contamination(rows, read(spark, sf_dir, "benchmark"), keep=tuple(rows.columns))
    return found.where("n_hit = 0").select(*back)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to, in place of its text."""
    return encode_texts(docs, word_tokenizer(), keep=tuple(c for c in docs.columns if c != "text"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark contamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
