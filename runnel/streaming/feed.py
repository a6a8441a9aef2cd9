"""A feed of broker records that is read by offset ranges, through Spark's Python data source API.

Records are appended to the feed in batches of segments: files in the order of (topic,
partition, offset), with an index of the offsets each file holds. A stream over the feed looks
for new index entries at every trigger. Its offsets, which Spark keeps in the checkpoint, are the
number of index entries it knows and the next offset of each partition; a batch's ranges are
planned from the entries added since, so neither history nor single ranges stay on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from runnel.fs import file_uri, read_committed, write_once

SCHEMA = "topic string, partition int, offset long, value binary, timestamp timestamp"
COLUMNS = ["topic", "partition", "offset", "value", "timestamp"]
ADDRESS = ["topic", "partition", "offset"]
ENTRIES = "entries"


def feed_appender(store: str, offsets_per_task: int = 50_000) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer that appends broker records to the feed in the folder ``store``.

    Offsets of a partition must come in rising order from batch to batch, as a broker hands them
    out; records delivered again are dropped here or by the reader. Long partitions are cut into
    ranges of ``offsets_per_task`` offsets, each sorted by a task of its own.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        segments = f"{store}/segments/{batch_id}"
        stretch = F.floor(F.col("offset") / offsets_per_task)
        once = batch.select(*COLUMNS).withColumn("stretch", stretch).dropDuplicates([*ADDRESS, "stretch"])
        write_once(spark, lambda: once.repartition("topic", "partition", "stretch").sortWithinPartitions(*ADDRESS).drop("stretch"), segments)
        held = read_committed(spark, segments).groupBy("topic", "partition", stretch.alias("stretch"), F.col("_metadata.file_path").alias("file"))
        entries = held.agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
        write_once(spark, lambda: entries.coalesce(1), f"{store}/index/{batch_id}")

    return append


@dataclass
class OffsetRange(InputPartition):
    topic: str
    partition: int
    start: int
    stop: int
    files: list[str]


class FeedReader(DataSourceStreamReader):
    def __init__(self, options: dict) -> None:
        self.store, self.index = FileSystem.from_uri(options["path"] + "/index")
        self.known: dict = {ENTRIES: 0}

    def _entries(self, start: int) -> Iterator[tuple[int, pa.Table]]:
        """The finished index entries from number ``start`` on, without gaps."""
        number = start
        while True:
            listed = self.store.get_file_info(FileSelector(f"{self.index}/{number}", allow_not_found=True, recursive=True))
            files = [info.path for info in listed if info.type == FileType.File]
            done = [path.removesuffix("_SUCCESS") for path in files if path.endswith("/_SUCCESS")]
            if not done:
                return
            yield number, ds.dataset([path for path in files if path.startswith(done[0]) and path.endswith(".parquet")], filesystem=self.store).to_table()
            number += 1

    def initialOffset(self) -> dict:
        return {ENTRIES: 0}

    def latestOffset(self) -> dict:
        latest = dict(self.known)
        for number, entries in self._entries(latest[ENTRIES]):
            for row in entries.group_by(["topic", "partition"]).aggregate([("last", "max")]).to_pylist():
                key = f"{row['topic']}|{row['partition']}"
                latest[key] = max(latest.get(key, 0), row["last_max"] + 1)
            latest[ENTRIES] = number + 1
        self.known = latest
        return dict(latest)

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        ranges: dict[tuple, OffsetRange] = {}
        for number, entries in self._entries(start[ENTRIES]):
            if number >= end[ENTRIES]:
                break
            for row in entries.to_pylist():
                first = max(row["first"], start.get(f"{row['topic']}|{row['partition']}", 0))
                if first <= row["last"]:
                    key = (row["topic"], row["partition"], row["stretch"])
                    found = ranges.setdefault(key, OffsetRange(*key[:2], first, row["last"] + 1, []))
                    found.start, found.stop = min(found.start, first), max(found.stop, row["last"] + 1)
                    found.files.append(row["file"])
        return list(ranges.values())

    def read(self, partition: OffsetRange) -> Iterator[pa.RecordBatch]:
        inside = (
            (pc.field("topic") == partition.topic)
            & (pc.field("partition") == partition.partition)
            & (pc.field("offset") >= partition.start)
            & (pc.field("offset") < partition.stop)
        )
        read = pa.array([], pa.int64())
        for file in partition.files:
            store, path = FileSystem.from_uri(file)
            for batch in ds.dataset(path, format="parquet", filesystem=store).to_batches(columns=COLUMNS, filter=inside, batch_size=4096):
                new = batch.filter(pc.invert(pc.is_in(batch["offset"], read))) if len(partition.files) > 1 else batch
                if len(partition.files) > 1:
                    read = pa.concat_arrays([read, new["offset"]])
                if new.num_rows:
                    yield new.set_column(4, "timestamp", new["timestamp"].cast(pa.timestamp("us", tz="UTC")))


class Feed(DataSource):
    """Stream source ``record_feed``; option ``path`` names the folder of the feed."""

    @classmethod
    def name(cls) -> str:
        return "record_feed"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return FeedReader(self.options)


def feed_stream(spark: SparkSession, store: str) -> DataFrame:
    """The records of the feed in ``store``, each once: (topic, partition, offset, value, timestamp)."""
    spark.dataSource.register(Feed)
    return spark.readStream.format("record_feed").load(file_uri(spark, store))
