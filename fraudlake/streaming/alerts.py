"""Fraud alerts: a customer's suspicious payments gathered into cases while the stream runs.

Three queries work hand in hand, each with its own checkpoint. The first keeps
the earliest record of every payment, the second the payments of each customer
and day with the runs of suspicious ones among them, the third the cases that
a customer's runs form. Each passes on what changed. Only runs meet in one
place, so a busy customer's payments are spread over the days. A late payment
may open a case, widen it or join two; every change is delivered once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from fraudlake.streaming.jobs import changelog_writer, scored_records, start
from fraudlake.streaming.records import decode_records

PAYMENTS_PER_MINUTE = 5
_MINUTE = 60_000_000  # times are microseconds
_DAY = 24 * 60 * _MINUTE

FIRST_PAYMENTS = (
    "transaction_id string, first struct<arrival_ts: timestamp, sequence_number: long, customer_id: string, ts: long, "
    "high: boolean, score: int>, places array<struct<customer_id: string, day: long>>, batch long"
)
_RUNS = "starts array<long>, ends array<long>, payments array<long>, highs array<long>, scores array<int>"
DAY_RUNS = f"customer_id string, day long, {_RUNS}, batch long"
ALERTS = (
    "customer_id string, opened_ts timestamp, last_ts timestamp, payments long, high_band long, max_score int, "
    "email string, kyc_status string, version long"
)


def first_payments(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keeps the earliest scorable record of each payment; appends the changed ones to a changelog.

    ``places`` lists every customer and day that copies of the payment named,
    so that a payment that moves to an earlier copy is also taken away.
    """
    scored = scored_records(decode_records(records)).where("customer_id <> ''")
    ts = F.unix_micros("transaction_ts")
    payment = F.struct(
        "arrival_ts",
        "sequence_number",
        "customer_id",
        ts.alias("ts"),
        (F.col("fraud_risk_band") == "HIGH").alias("high"),
        F.col("fraud_risk_score").alias("score"),
    )
    place = F.struct("customer_id", F.floor(ts / _DAY).alias("day"))
    state = scored.groupBy("transaction_id").agg(F.min(payment).alias("first"), F.collect_set(place).alias("places"))
    writer = state.writeStream.outputMode("update").foreachBatch(changelog_writer(path))
    return start(writer, checkpoint, trigger)


Run = tuple[int, int, int, int, int]  # start, end, payments, high ones, highest score


def join_runs(runs: Iterable[Run], gap: int) -> list[Run]:
    """Runs in order of time, with those joined that lie at most ``gap`` apart."""
    joined: list[Run] = []
    for run in sorted(runs):
        if joined and run[0] - joined[-1][1] <= gap:
            last = joined.pop()
            run = (last[0], max(last[1], run[1]), last[2] + run[2], last[3] + run[3], max(last[4], run[4]))
        joined.append(run)
    return joined


def suspicious_runs(payments: Iterable[tuple[int, bool, int]], gap: int) -> list[Run]:
    """Runs of the suspicious payments among one day's ``(time, high band, score)``.

    A payment is suspicious when its band is HIGH or when its minute holds
    ``PAYMENTS_PER_MINUTE`` or more.
    """
    payments = list(payments)
    minutes = Counter(ts // _MINUTE for ts, _, _ in payments)
    found = (p for p in payments if p[1] or minutes[p[0] // _MINUTE] >= PAYMENTS_PER_MINUTE)
    return join_runs(((ts, ts, 1, int(high), score) for ts, high, score in found), gap)


def _columns(rows: Iterable[tuple], width: int) -> tuple[list, ...]:
    """Rows of ``width`` values as one list for each column."""
    return tuple(map(list, zip(*rows, strict=True))) or tuple([] for _ in range(width))


def _day_runs(gap: int):
    """The suspicious runs of one customer and day, as one row; none when the day never had any.

    Of a payment's copies, which come in order, the first one counts. A day
    from which a copy was taken away may have lost its runs, and says so.
    """

    def runs(copies: list) -> list[tuple]:
        first = {}
        for copy in copies:
            first.setdefault(copy["transaction_id"], copy)
        held = [(copy["ts"], copy["high"], copy["score"]) for copy in first.values() if copy["here"]]
        found = suspicious_runs(held, gap)
        return [_columns(found, 5)] if found or len(held) < len(copies) else []

    return runs


def _customer_cases(gap: int):
    """State of one customer: the runs of each day. Cases that are new, changed or joined to others go out."""

    def update(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        version, held = (state.get[0], list(zip(*state.get[1:], strict=True))) if state.exists else (0, [])
        before = join_runs((run[1:] for run in held), gap)
        for frame in frames:
            for row in frame.sort_values("batch").itertuples():
                held = [run for run in held if run[0] != row.day]
                held += [(row.day, *run) for run in zip(row.starts, row.ends, row.payments, row.highs, row.scores, strict=True)]
        held = [tuple(map(int, run)) for run in held]
        state.update((version + 1, *_columns(held, 6)))
        after = join_runs((run[1:] for run in held), gap)
        opened = {run[0] for run in after}
        gone = [(run[0], run[1], 0, 0, 0) for run in before if run[0] not in opened]
        changed = gone + [run for run in after if run not in before]
        if changed:
            frame = pd.DataFrame(changed, columns=["opened", "last", "payments", "high_band", "max_score"])
            yield frame.assign(customer_id=key[0], version=version + 1)

    return update


def daily_runs(
    changes: DataFrame, path: str, checkpoint: str, gap_seconds: int = 3600, trigger: dict | None = None
) -> StreamingQuery:
    """Appends the runs of suspicious payments of each customer and day, whenever its payments change.

    ``changes`` streams the changelog of ``first_payments``. A run holds
    payments that are each at most ``gap_seconds`` after the one before.

    Few days hold a suspicious payment. Spark keeps the payments of each day
    and tells which days may: those with a HIGH band or enough payments for a
    busy minute. Only these are searched for runs.
    """
    place, day = F.col("place"), F.floor(F.col("first.ts") / _DAY)
    here = (F.col("first.customer_id") == place["customer_id"]) & (day == place["day"])
    # A payment only ever moves to an earlier copy, so the order of the copies tells which one holds.
    copy = F.struct("transaction_id", "first.arrival_ts", "first.sequence_number", "first.customer_id", "first.ts", "first.high", "first.score", here.alias("here"))
    placed = changes.withColumn("place", F.explode("places")).select("place.customer_id", "place.day", copy.alias("copy"))
    days = placed.groupBy("customer_id", "day").agg(F.collect_set("copy").alias("copies"))
    possible = days.where((F.size("copies") >= PAYMENTS_PER_MINUTE) | F.exists("copies", lambda copy: copy["high"]))
    search = F.udf(_day_runs(gap_seconds * 1_000_000), f"array<struct<{_RUNS}>>")
    runs = possible.select("customer_id", "day", F.inline(search(F.sort_array("copies"))))
    return start(runs.writeStream.outputMode("update").foreachBatch(changelog_writer(path)), checkpoint, trigger)


def fraud_alerts(
    runs: DataFrame,
    customers: DataFrame,
    path: str,
    checkpoint: str,
    gap_seconds: int = 3600,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Delivers each new or changed case, with the customer's contact details.

    ``runs`` streams what ``daily_runs`` appends. A case joins runs at most
    ``gap_seconds`` apart. One that has become part of another goes out once
    more with no payments; ``current_cases`` reads what holds now.
    """
    cases = runs.groupBy("customer_id").applyInPandasWithState(
        _customer_cases(gap_seconds * 1_000_000),
        "opened long, last long, payments long, high_band long, max_score int, customer_id string, version long",
        f"version long, days array<long>, {_RUNS}",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    # The projection comes first: Spark cannot shuffle the rows of a stateful Python function as they are.
    cases = cases.select(
        "customer_id",
        F.timestamp_micros("opened").alias("opened_ts"),
        F.timestamp_micros("last").alias("last_ts"),
        *("payments", "high_band", "max_score", "version"),
    )
    rows = cases.join(customers.select("customer_id", "email", "kyc_status"), "customer_id", "left")
    return start(rows.writeStream.format("parquet"), checkpoint, trigger, path)


def current_cases(delivered: DataFrame) -> DataFrame:
    """The latest state of every delivered case, without those that became part of another."""
    values = ["last_ts", "payments", "high_band", "max_score", "email", "kyc_status"]
    latest = delivered.groupBy("customer_id", "opened_ts").agg(F.max_by(F.struct(*values), "version").alias("now"))
    return latest.select("customer_id", "opened_ts", "now.*").where("payments > 0")
