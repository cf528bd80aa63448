"""A stored model on the stream: probabilities by hand, restarts, and labels that must not matter."""

import math

import pytest
from pyspark.sql import functions as F

from fraudlake.operators.models import flag_weight_model
from fraudlake.plans import streams
from fraudlake.plans.zones import feature_rows
from fraudlake.schemas import FLAG_COLUMNS
from fraudlake.sources.tables import read_table
from fraudlake.streaming import models
from fraudlake.streaming.records import stream_source

DRAIN = {"availableNow": True}


def test_probabilities_follow_from_the_flags(spark, sf001):
    weights = {r["term"]: r["weight"] for r in flag_weight_model(spark, feature_rows(spark, sf001, "is_fraud")).collect()}
    flags = {r["sequence_number"]: r for r in streams.stream_score_live(spark, sf001).collect()}
    found = streams.score_stream_with_model(spark, sf001).collect()
    assert len(found) == len(flags)
    for row in found:
        own = flags[row["sequence_number"]]
        eta = weights["intercept"] + sum(weights.get(c, 0.0) * own[c] for c in FLAG_COLUMNS)
        assert math.isclose(row["fraud_probability"], 1 / (1 + math.exp(-eta)), rel_tol=1e-9)
        assert row["fraud_risk_band"] == own["fraud_risk_band"]


def test_restarts_keep_the_model_and_labels_do_not_matter(spark, sf0001, sf001, scratch):
    models.store_flag_weights(feature_rows(spark, sf001, "is_fraud"), f"{scratch}/model")
    with pytest.raises(Exception, match="already exists|ALREADY_EXISTS"):
        models.store_flag_weights(feature_rows(spark, sf001, "is_fraud"), f"{scratch}/model")
    records = read_table(spark, sf0001, "stream_records")
    turned = records.withColumn("data", F.regexp_replace("data", r'"is_fraud":\s*\w+', '"is_fraud": true'))
    for name, table in (("plain", records), ("turned", turned)):
        for half in (0, 1, 1):  # the last part arrives twice, as after a restart of the bus
            table.where(F.col("sequence_number") % 2 == half).write.mode("append").parquet(f"{scratch}/{name}/in")
            stream = stream_source(spark, f"{scratch}/{name}/in")
            models.score_with_model(stream, f"{scratch}/model", f"{scratch}/{name}/out", f"{scratch}/{name}/cp", DRAIN).awaitTermination()
    plain, other = (sorted(map(tuple, spark.read.parquet(f"{scratch}/{n}/out").collect())) for n in ("plain", "turned"))
    assert plain == other and len({row[0] for row in plain}) == len(plain)


def test_a_failed_fit_stores_and_scores_nothing(spark, sf0001, scratch):
    unlabelled = feature_rows(spark, sf0001, "is_fraud").withColumn("is_fraud", F.lit(None).cast("boolean"))
    with pytest.raises(ValueError):
        models.store_flag_weights(unlabelled, f"{scratch}/model")
    assert not models.has_model(spark, f"{scratch}/model")
    with pytest.raises(ValueError):
        models.score_with_model(stream_source(spark, sf0001 + "/stream_records.parquet"), f"{scratch}/model", "out", "cp")
