"""A folder that serves as a document store for streams: a micro-batch is visible whole or not at all.

Tasks write to a folder of drafts. When all tasks of a batch have ended, their files move to the
documents, and the list of these files is stored under the number of the batch; readers take only
listed files. A batch that fails leaves no list, and one that comes again finds its list already
there. The drafts go when the run ends, with whatever failed or late tasks left in them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from runnel.fs import file_uri, path_exists, remove
from runnel.functions import json as J
from runnel.streaming.jobs import run_available

SCHEMA = "collection string, _id string, body string"


@dataclass
class Written(WriterCommitMessage):
    file: str | None  # None for a task without documents


class DocumentWriter(DataSourceStreamArrowWriter):
    def __init__(self, path: str, drafts: str) -> None:
        self.path, self.drafts = path, drafts

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, drafts = FileSystem.from_uri(self.drafts)
        name, writer = f"{uuid.uuid4().hex}.parquet", None
        try:
            for batch in iterator:
                if writer is None:
                    writer = pq.ParquetWriter(f"{drafts}/{name}", batch.schema, filesystem=store)
                writer.write_batch(batch)
        finally:
            if writer is not None:
                writer.close()
        return Written(None if writer is None else name)

    def commit(self, messages: list[Written | None], batchId: int) -> None:
        store, folder = FileSystem.from_uri(self.path)
        _, drafts = FileSystem.from_uri(self.drafts)
        final = f"{folder}/batches/{batchId}.json"
        if store.get_file_info(final).type == FileType.File:
            return
        for part in ("batches", "documents"):
            store.create_dir(f"{folder}/{part}", recursive=True)
        files = [m.file for m in messages if m is not None and m.file]
        for file in files:
            store.move(f"{drafts}/{file}", f"{folder}/documents/{file}")
        draft = f"{drafts}/{uuid.uuid4().hex}.json"
        with store.open_output_stream(draft) as out:
            out.write("".join(json.dumps({"file": file}) + "\n" for file in files).encode())
        store.move(draft, final)

    def abort(self, messages: list[Written | None], batchId: int) -> None:
        """Nothing to do: the drafts go when the run ends."""


class DocumentFolder(DataSource):
    """Stream sink ``document_folder``; option ``path`` names the folder, ``drafts`` an existing one
    on the same file system for unfinished files."""

    @classmethod
    def name(cls) -> str:
        return "document_folder"

    def streamWriter(self, schema: StructType, overwrite: bool) -> DocumentWriter:
        return DocumentWriter(self.options["path"], self.options["drafts"])


def json_documents(records: DataFrame) -> DataFrame:
    """Broker records whose value is one JSON object as documents (collection, _id, body): the
    collection is the topic, the id is made of partition and offset."""
    text = F.try_validate_utf8(F.col("value").cast("string"))
    address = F.concat_ws("-", F.col("partition").cast("string"), F.col("offset").cast("string"))
    return records.select(F.col("topic").alias("collection"), address.alias("_id"), text.alias("body")).where(J.parse_object("body").isNotNull())


def save_documents(documents: DataFrame, checkpoint: str, store: str, fmt: str = "document_folder", options: dict[str, str] | None = None) -> None:
    """Saves a stream of documents with all that has arrived by now. ``store`` is the folder of
    the store, or what option ``path`` means to another format."""
    if fmt != "document_folder":
        run_available(documents, None, checkpoint, fmt, options={"path": store, **(options or {})})
        return
    spark = documents.sparkSession
    spark.dataSource.register(DocumentFolder)
    uri, drafts = file_uri(spark, store), f"drafts-{uuid.uuid4().hex}"
    files, folder = FileSystem.from_uri(f"{uri}/{drafts}")
    files.create_dir(folder, recursive=True)
    try:
        run_available(documents, None, checkpoint, fmt, options={"path": uri, **(options or {}), "drafts": f"{uri}/{drafts}"})
    finally:
        remove(spark, f"{store}/{drafts}")


def read_documents(spark: SparkSession, store: str) -> DataFrame:
    """The documents of all finished batches, each once however often it was delivered."""
    if not path_exists(spark, f"{store}/batches"):
        return spark.createDataFrame([], SCHEMA)
    files = [f"{store}/documents/{row.file}" for row in spark.read.schema("file string").json(f"{store}/batches").collect()]
    found = spark.read.schema(SCHEMA).parquet(*files) if files else spark.createDataFrame([], SCHEMA)
    return found.dropDuplicates(["collection", "_id"])
