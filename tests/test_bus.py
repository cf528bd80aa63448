"""The message bus source: whole ranges, new shards, and restarts from a checkpoint."""

import json
import os

import pyarrow as pa

from fraudlake.sources.bus import MessageBusReader, register_bus
from fraudlake.streaming import jobs
from fraudlake.streaming.records import stream_source

COLUMNS = {"sequence_number": "Number", "shard_id": "Shard", "data": "CAST(Body AS STRING)", "arrival_ts": "Arrived"}
DRAIN = {"availableNow": True}


def letters():
    """The client class; made here, Spark sends its code along to the tasks."""

    class Letters:
        """A made-up bus whose shards' lengths stand in a file; message n of a shard names its place."""

        schema = "Body binary, Shard string, Number long, Arrived timestamp"

        def __init__(self, options):
            self.path = options["lengths"]

        def first(self, shard):
            return 2 if shard == "old" else 0

        def ends(self):
            with open(self.path) as file:
                return json.load(file)

        def read(self, shard, start, end):
            places = range(start, end)
            body = [f'\n{{"transaction_id":\n"{shard}{n}"}} \r\n'.encode() if n % 5 else b'{"a":1}{"b":2}' for n in places]
            number = [1000 * ord(shard[0]) + n for n in places]
            arrived = pa.array([(n + 480_000) * 3_600_000_000 for n in places], pa.timestamp("us", "UTC"))
            yield pa.RecordBatch.from_arrays([pa.array(body), pa.array([shard] * len(body)), pa.array(number), arrived], ["Body", "Shard", "Number", "Arrived"])

    return Letters


def hash_of(shard):
    return 1000 * ord(shard[0])


def test_ranges_cover_every_message_once(scratch):
    path = os.path.join(scratch, "lengths")
    with open(path, "w") as file:
        json.dump({"a": 25, "old": 9}, file)
    reader = MessageBusReader(letters()({"lengths": path}), 10)
    start = reader.initialOffset()
    ranges = [(p.shard, p.start, p.end) for p in reader.partitions(start, reader.latestOffset())]
    assert ranges == [("a", 0, 10), ("a", 10, 20), ("a", 20, 25), ("old", 2, 9)]
    assert reader.partitions(reader.latestOffset(), reader.latestOffset()) == []


def test_messages_land_once_across_restarts(spark, scratch):
    path = os.path.join(scratch, "lengths")
    options = {"lengths": path, "messagesPerTask": "4"}
    for lengths in ({"a": 7}, {"a": 12, "b": 6}, {"a": 12, "b": 6}):
        with open(path, "w") as file:
            json.dump(lengths, file)
        records = stream_source(spark, fmt=register_bus(spark, letters()), options=options, columns=COLUMNS)
        jobs.land_messages(records, f"{scratch}/raw", f"{scratch}/cp/raw", DRAIN).awaitTermination()
        jobs.quarantine_errors(records, f"{scratch}/errors", f"{scratch}/cp/errors", DRAIN).awaitTermination()
    landed = jobs.read_messages(spark, f"{scratch}/raw").collect()
    places = [(s, n) for s, end in lengths.items() for n in range(end)]
    assert sorted((r["sequence_number"], r["value"]) for r in landed) == sorted(
        (hash_of(s) + n, f'{{"transaction_id":\n"{s}{n}"}}') for s, n in places if n % 5
    )
    assert {(r["year"], r["month"], r["day"]) for r in landed} == {("2024", "10", "04")}
    assert spark.read.parquet(f"{scratch}/errors").count() == sum(n % 5 == 0 for _, n in places)
