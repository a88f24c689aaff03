"""Per-batch outputs of a ``foreachBatch`` job, made visible by commit markers.

Each micro-batch writes its outputs to a fresh folder and then writes a one-row marker
naming that folder. Readers only follow markers, so a batch that failed half-way leaves
nothing visible, and a batch that Structured Streaming runs again after a restart finds
its marker and does nothing. All paths live under one root on the shared file system.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class BatchStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._markers: dict[int, dict] | None = None

    def markers(self) -> dict[int, dict]:
        if self._markers is None:
            self._markers = {}
            try:
                rows = (self.spark.read.option("recursiveFileLookup", "true")
                        .json(f"{self.root}/_commits").collect())
            except AnalysisException:
                rows = []
            for r in rows:
                self._markers[int(r["batch"])] = json.loads(r["info"])
        return self._markers

    def committed(self, batch: int) -> bool:
        return batch in self.markers()

    def last(self) -> dict | None:
        m = self.markers()
        return m[max(m)] if m else None

    def new_folder(self, batch: int) -> str:
        return f"{self.root}/data/{batch:012d}-{uuid.uuid4().hex[:8]}"

    def commit(self, batch: int, info: dict) -> None:
        row = [(batch, json.dumps(info))]
        (self.spark.createDataFrame(row, "batch bigint, info string").coalesce(1)
         .write.mode("errorifexists").json(f"{self.root}/_commits/{batch:012d}"))
        self.markers()[batch] = info

    def read_all(self, name: str, like: DataFrame | None = None) -> DataFrame | None:
        """Union of output ``name`` over all committed batches (None when there is none)."""
        paths = [info["folder"] + "/" + name for _, info in sorted(self.markers().items())
                 if name in info.get("outputs", [])]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def write_parts(self, df: DataFrame, path: str) -> list[int]:
        """Write ``df`` in one folder for each value of its long column ``part``; return these values."""
        df.repartition("part").write.partitionBy("part").parquet(path)
        files = self.spark.read.schema(df.drop("part").schema).parquet(path).inputFiles()
        return sorted({int(file.split("/")[-2].partition("=")[2]) for file in files})

    def read_parts(self, name: str, schema: str, parts: Collection[int] | None = None) -> DataFrame:
        """Output ``name`` of all committed batches, from the folders of ``parts`` only (None: of all).
        The markers' ``parts`` tell which of them each batch wrote."""
        paths = [f"{info['folder']}/{name}/part={part}" for _, info in sorted(self.markers().items())
                 for part in info.get("parts", {}).get(name, []) if parts is None or part in parts]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
