"""Payment-fraud analytics on Spark.

Cleans landed payments into a processed zone, scores them with rule-based
risk flags into a feature zone, checks data quality against master data,
lands and scores the transaction stream, and injects labelled anomalies for
back-testing, all as DataFrame and Structured Streaming operators.
"""

__version__ = "0.1.0"
