"""A folder that stands for a topic, as a streaming source with offsets for each partition.

The folder holds Parquet files of messages (topic_partition, msg_offset, ingest_time, msg_key,
value), and publishing adds files.  A query that has no stored offsets starts at the end of the
topic; later runs go on from the offsets in the query's checkpoint.  Copies of a message are one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from sensorflow.sources.tables import SENSOR_FEED_SCHEMA

FORMAT = "topic_folder"


class Stretch(NamedTuple):
    """Offsets of one partition, from ``first`` up to but not including ``end``."""
    partition: int
    first: int
    end: int


class TopicReader(DataSourceStreamReader):
    """Offsets are a map from the partition to the offset of the next message."""

    def __init__(self, folder: str, most: int) -> None:
        self.folder, self.most = folder, most
        self.reached: dict[str, int] | None = None

    def _messages(self) -> ds.Dataset:
        store, path = fs.FileSystem.from_uri(self.folder) if "://" in self.folder or self.folder.startswith("file:") else (None, self.folder)
        return ds.dataset(path, format="parquet", filesystem=store)

    def _end(self) -> dict[str, int]:
        ends: dict[str, int] = {}
        for batch in self._messages().to_batches(columns=["topic_partition", "msg_offset"]):
            last = pa.table(batch).group_by("topic_partition").aggregate([("msg_offset", "max")])
            for partition, offset in zip(last["topic_partition"].to_pylist(), last["msg_offset_max"].to_pylist()):
                ends[str(partition)] = max(ends.get(str(partition), 0), offset + 1)
        return ends

    def initialOffset(self) -> dict:
        self.reached = self._end()
        return self.reached

    def latestOffset(self) -> dict:
        ends = self._end()
        if self.most and self.reached is not None:
            ends = {partition: min(end, self.reached.get(partition, 0) + self.most) for partition, end in ends.items()}
        return ends

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        self.reached = end
        return [InputPartition(Stretch(int(partition), start.get(partition, 0), last))
                for partition, last in end.items() if last > start.get(partition, 0)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        part, first, end = partition.value
        offset, seen = ds.field("msg_offset"), set()
        for batch in self._messages().to_batches(filter=(ds.field("topic_partition") == part) & (offset >= first) & (offset < end)):
            new = [at for at, number in enumerate(batch["msg_offset"].to_pylist()) if not (number in seen or seen.add(number))]
            if new:
                table = pa.table(batch.take(pa.array(new))).select(SENSOR_FEED_SCHEMA.names)
                when = pc.cast(table["ingest_time"], pa.timestamp("us", "UTC"))
                yield from table.set_column(2, "ingest_time", when).to_batches()


class TopicFolder(DataSource):
    """Options: ``path``, and ``messages_per_run``, the most that each partition gives at a time."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        return SENSOR_FEED_SCHEMA

    def streamReader(self, schema: StructType) -> TopicReader:
        return TopicReader(self.options["path"], int(self.options.get("messages_per_run", "0")))


def read_topic_folder(spark: SparkSession, folder: str, messages_per_run: int = 0) -> DataFrame:
    """Stream the messages that are published to ``folder`` after the query's first start."""
    spark.dataSource.register(TopicFolder)
    return spark.readStream.format(FORMAT).option("messages_per_run", messages_per_run).load(folder)
