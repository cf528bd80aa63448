"""Learned models at work on the stream: fitted once on history, stored, and loaded by the stream job."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fraudlake.operators.models import flag_weight_model, weighted_score
from fraudlake.streaming.jobs import live_scores, start

WEIGHTS = "term string, weight double, log_likelihood double"
PROBABILITIES = "sequence_number long, transaction_id string, fraud_risk_band string, fraud_probability double"


def store_flag_weights(features: DataFrame, path: str) -> None:
    """Fit the flag weights on scored payments and store them at ``path``, which must not exist yet.

    A fit that fails stores nothing. A model is never replaced: a stream that
    loads it gives the same probabilities after every restart. To use a newer
    one, store it beside the old and start a query on it.
    """
    flag_weight_model(features.sparkSession, features).coalesce(1).write.mode("error").parquet(path)


def has_model(spark: SparkSession, path: str) -> bool:
    """Whether a whole model is stored at ``path``."""
    try:
        return not spark.read.schema(WEIGHTS).parquet(path).where("term = 'intercept'").isEmpty()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def load_flag_weights(spark: SparkSession, path: str) -> dict[str, float]:
    """The stored weight of each term: the intercept and the flags that the model kept."""
    if not has_model(spark, path):
        raise ValueError(f"no fraud model is stored at {path}")
    return {row["term"]: row["weight"] for row in spark.read.schema(WEIGHTS).parquet(path).collect()}


def score_with_model(
    records: DataFrame, model: str, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Appends the fraud probability of each scorable record, from its own flags and the model stored at ``model``.

    Labels in the stream play no part, and a payment put twice is scored twice.
    """
    probability = weighted_score(load_flag_weights(records.sparkSession, model))
    rows = live_scores(records).select(
        "sequence_number", "transaction_id", "fraud_risk_band", probability.alias("fraud_probability")
    )
    return start(rows.writeStream.format("parquet"), checkpoint, trigger, path)
