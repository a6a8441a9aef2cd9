"""Tables that grow by many small batches and stay quick to read.

Each batch is stored as a run. When there are ``fan_in`` runs of one level, they are merged into
one run of the next level, so a read opens less than ``fan_in`` runs for each level, and a row is
rewritten once a level, however many batches came. How rows of several runs make one is given as
a function; what it returns must not depend on which runs were merged before.

Which runs count, and which batches they hold, is written in a list of its own after every batch.
A batch that breaks off before its list is written has changed nothing, and a batch that is listed
is not applied again. One writer at a time; runs that a merge replaced stay for readers of an
older list.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from runnel.fs import child_names, read_text, write_text


class Runs:
    def __init__(self, spark: SparkSession, folder: str, schema: str, merge: Callable[[DataFrame], DataFrame], fan_in: int = 8) -> None:
        if fan_in < 2:
            raise ValueError("at least two runs are needed for a merge")
        self.spark, self.folder, self.schema, self.merge, self.fan_in = spark, folder, schema, merge, fan_in

    def listed(self) -> tuple[int, dict]:
        """The number of the latest list, and its runs (level, name) and batches."""
        numbers = [int(name.removesuffix(".json")) for name in child_names(self.spark, f"{self.folder}/lists") if name.endswith(".json")]
        if not numbers:
            return 0, {"runs": [], "batches": []}
        return max(numbers), json.loads(read_text(self.spark, f"{self.folder}/lists/{max(numbers)}.json"))

    def _read(self, names: list[str]) -> DataFrame:
        paths = [f"{self.folder}/runs/{name}" for name in names]
        return self.merge(self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema))

    def _store(self, rows: DataFrame) -> str:
        name = uuid.uuid4().hex
        rows.write.parquet(f"{self.folder}/runs/{name}")
        return name

    def apply(self, batch: str, build: Callable[[], DataFrame]) -> None:
        """Adds the rows that ``build`` returns, unless a batch of that name was added before."""
        number, listed = self.listed()
        if batch in listed["batches"]:
            return
        runs = [*map(tuple, listed["runs"]), (0, self._store(self.merge(build())))]
        while full := [level for level, count in Counter(level for level, _ in runs).items() if count >= self.fan_in]:
            merged = [name for level, name in runs if level == full[0]]
            runs = [run for run in runs if run[0] != full[0]] + [(full[0] + 1, self._store(self._read(merged)))]
        write_text(self.spark, f"{self.folder}/lists/{number + 1}.json", json.dumps({"runs": runs, "batches": [*listed["batches"], batch]}))

    def read(self) -> DataFrame:
        return self._read([name for _, name in self.listed()[1]["runs"]])
