"""The corpus jobs over a folder of tables, one function for each job.

Each takes ``(spark, sf_dir)``, reads ``<table>.parquet`` in that folder and
returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.llm import (
    bpe,
    contamination,
    exact_copies,
    html_text,
    language,
    minhash,
    phrases,
    quality,
    rules,
    substrings,
    token_counts,
    toxicity,
)
from fraudlake.session import shared_dir


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    shared_dir(spark)  # checkpoints go to the cluster's shared folder
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def word_tokenizer() -> str:
    """The tokenizer file with word ends in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def digest(text: str) -> Column:
    """SHA-256 of a column's bytes in lower-case hex."""
    return F.sha2(F.col(text), 256)


def fold(folds: int) -> Column:
    """A fixed split of documents into folds, by their ID."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats 10-word passages of benchmark items, and of which."""
    found = contamination.find_contamination(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of each document's ids and of the text decoded from them."""
    encoded = bpe.encode_texts(read(spark, sf_dir, "documents"), word_tokenizer())
    return encoded.select(
        "doc_id", "n_tokens", digest("token_ids").alias("ids_sha256"), digest("decoded").alias("decoded_sha256")
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their 5-word shingles; one of each is kept."""
    return minhash.near_duplicates(read(spark, sf_dir, "documents"))


def exact_copy_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with identical texts; the one with the largest ID is kept."""
    return exact_copies.exact_copies(read(spark, sf_dir, "documents"))


def corpus_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of two to four words in each language of the documents."""
    return phrases.collocations(read(spark, sf_dir, "documents"))


def context_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every encoded length means as a context limit: documents that fit, tokens that stay."""
    histogram = token_counts.length_histogram(read(spark, sf_dir, "documents"), word_tokenizer())
    return token_counts.length_totals(histogram)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without 13-word windows that an earlier document holds."""
    cut = substrings.remove_repeats(read(spark, sf_dir, "documents"))
    words = F.trim(F.regexp_replace("text", r"[ \t-\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    documents = read(spark, sf_dir, "documents")
    held_out = fold(4) == 2
    net = language.train_identifier(documents.where(~held_out))
    found = language.identify_languages(documents, net)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_shares")


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule measurements and failure bits of each document, and the verdict of the filter policy."""
    rows = rules.ledger(read(spark, sf_dir, "documents"))
    return rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        rules.rejects(rules.BASE).alias("base_failed"),
        (~rules.rejects(rules.FILTER)).alias("kept"),
        "failures",
    )


def quality_rule_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each rule of the filter policy: documents that fail it, and those that no other rule rejects."""
    return rules.ablation(rules.ledger(read(spark, sf_dir, "documents")), rules.FILTER)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of each web page as plain text blocks."""
    return html_text.extract_pages(read(spark, sf_dir, "pages"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from two thirds of the labelled ones."""
    documents, held_out = read(spark, sf_dir, "documents"), fold(3) == 1
    model = toxicity.train_toxicity(documents, read(spark, sf_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from four fifths of the labelled ones."""
    documents, held_out = read(spark, sf_dir, "documents"), fold(5) == 0
    model = quality.train_quality(documents, read(spark, sf_dir, "labels").where(~held_out))
    return quality.score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
