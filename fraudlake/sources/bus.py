"""A streaming source for message buses whose shards number their messages.

Spark asks the source for offsets and ranges only, so any bus with positions
can be read through a small ``BusClient``. The checkpoint holds the position
reached in each shard; after a stop the same ranges are read again. The tasks
of a batch share the ranges of all shards.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

FORMAT = "message_bus"
RANGE = 100_000  # messages that one task reads


class BusClient(Protocol):
    """What the source needs to know about a bus. Spark sends clients to its tasks, so they can be pickled."""

    schema: str
    """Columns of a message, as DDL and under the bus's own names."""

    def first(self, shard: str) -> int:
        """The position of the oldest message that the shard still holds."""

    def ends(self) -> dict[str, int]:
        """For each shard the position after its latest message."""

    def read(self, shard: str, start: int, end: int) -> Iterator[pa.RecordBatch]:
        """The messages from ``start`` up to ``end``, the same ones every time."""


@dataclass
class ShardRange(InputPartition):
    shard: str
    start: int
    end: int


class MessageBusReader(DataSourceStreamReader):
    """Plans the ranges between two offsets; each offset holds a position for every shard."""

    def __init__(self, client: BusClient, step: int = RANGE):
        self.client = client
        self.step = step

    def initialOffset(self) -> dict:
        return {"shards": json.dumps({shard: self.client.first(shard) for shard in self.client.ends()})}

    def latestOffset(self) -> dict:
        return {"shards": json.dumps(self.client.ends(), sort_keys=True)}

    def partitions(self, start: dict, end: dict) -> list[ShardRange]:
        before, after = json.loads(start["shards"]), json.loads(end["shards"])
        ranges = []
        for shard, last in sorted(after.items()):
            begin = before[shard] if shard in before else self.client.first(shard)  # a shard may be new
            ranges += [ShardRange(shard, low, min(low + self.step, last)) for low in range(begin, last, self.step)]
        return ranges

    def read(self, partition: ShardRange) -> Iterator[pa.RecordBatch]:
        return self.client.read(partition.shard, partition.start, partition.end)


def register_bus(spark: SparkSession, connect: Callable[[dict], BusClient], name: str = FORMAT) -> str:
    """Make a bus known to the session as a format of that ``name``, which is returned.

    ``connect`` gets the stream's options and returns a client. It runs on
    the driver and in the tasks. ``messagesPerTask`` limits a task's range.
    """

    class MessageBus(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return connect(self.options).schema

        def streamReader(self, schema: StructType) -> MessageBusReader:
            return MessageBusReader(connect(self.options), int(self.options.get("messagesPerTask", RANGE)))

    spark.dataSource.register(MessageBus)
    return name
