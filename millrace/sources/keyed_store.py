"""A keyed table that takes small commits and stays cheap to read.

Every commit adds a run, a folder of Parquet files sorted by key.  Runs of
like age are merged into one, so there are never more than a few per order of
magnitude, and a row is rewritten as rarely.  A small manifest names the runs
that make up the table.  It is replaced in one step, after all files of a run
are written, so that readers and restarted jobs always see a whole table.
"""

from __future__ import annotations

import json
import uuid

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class KeyedStore:
    """The newest rows of each key.

    Rows have the columns ``key``, ``version`` and those of ``schema``.  All
    rows of a key's highest version are current, so a value may be spread over
    several rows.  A store has one writer at a time and any number of readers.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: str, version: str, fan_in: int = 8) -> None:
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema
        self.key, self.version, self.fan_in = key, version, fan_in
        self.fs, self.place = pafs.FileSystem.from_uri(self.folder)
        self.written: list[str] = []

    # ------------------------------------------------------------ manifest

    def _manifest_files(self) -> list[str]:
        found = self.fs.get_file_info(pafs.FileSelector(f"{self.place}/manifest", allow_not_found=True))
        return sorted(f.path for f in found if f.path.endswith(".json"))

    def manifest(self) -> dict:
        """The runs (oldest first) and the last batch of each writer."""
        files = self._manifest_files()
        if not files:
            return {"number": 0, "runs": [], "batches": {}}
        with self.fs.open_input_file(files[-1]) as file:
            return json.loads(file.read())

    def _switch(self, manifest: dict) -> None:
        """Publish a manifest under the next number; it exists either whole or not at all."""
        manifest["number"] += 1
        self.fs.create_dir(f"{self.place}/manifest", recursive=True)
        path = f"{self.place}/manifest/{manifest['number']:012d}.json"
        with self.fs.open_output_stream(f"{path}.new") as file:
            file.write(json.dumps(manifest).encode())
        self.fs.move(f"{path}.new", path)
        self.written.append(path)
        # A reader may still hold the manifest before this one.
        for old in self.written[:-2]:
            self.fs.delete_file(old)
        self.written = self.written[-2:]

    # ------------------------------------------------------------ reading

    def _rows(self, runs: list[dict]) -> DataFrame:
        """All rows of some runs, each with the number of its run."""
        found = None
        for number, run in enumerate(runs):
            rows = self.spark.read.schema(self.schema).parquet(f"{self.folder}/{run['name']}").withColumn("_run", F.lit(number))
            found = rows if found is None else found.unionByName(rows)
        return self.spark.createDataFrame([], f"{self.schema}, _run int") if found is None else found

    def _newest(self, rows: DataFrame) -> DataFrame:
        """The rows of each key's highest version; of equal versions the one committed last counts."""
        age = F.struct(self.version, "_run")
        newest = rows.withColumn("_newest", F.max(age).over(Window.partitionBy(self.key)))
        return newest.where(age == F.col("_newest")).drop("_newest", "_run")

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """The current rows, of all keys or of those in ``keys`` (one column)."""
        rows = self._rows(self.manifest()["runs"])
        if keys is not None:
            wanted = keys.select(F.col(keys.columns[0]).alias("_wanted"))
            rows = rows.join(wanted, F.col(self.key).eqNullSafe(F.col("_wanted")), "left_semi")
        return self._newest(rows)

    # ------------------------------------------------------------ writing

    def has(self, writer: str, batch: int) -> bool:
        """Whether a writer's batch is already part of the table."""
        return self.manifest()["batches"].get(writer, -1) >= batch

    def _write(self, rows: DataFrame) -> str:
        name = f"run-{uuid.uuid4().hex}"
        rows.sortWithinPartitions(self.key).write.parquet(f"{self.folder}/{name}")
        return name

    def commit(self, rows: DataFrame, writer: str, batch: int) -> None:
        """Add rows as batch number ``batch`` of ``writer``; a batch that is already there changes nothing."""
        if self.has(writer, batch):
            return
        columns = self._rows([]).drop("_run").schema
        name = self._write(rows.select(*(F.col(f.name).cast(f.dataType) for f in columns)).repartition(self.key))
        manifest = self.manifest()
        manifest["runs"].append({"name": name, "level": 0})
        manifest["batches"][writer] = batch
        self._switch(manifest)
        self.merge()

    def merge(self) -> None:
        """Merge the newest runs as long as ``fan_in`` of them have the same level.

        A merge that is cut off leaves files that no manifest names, and the
        table as it was; the next commit merges again.
        """
        while True:
            manifest = self.manifest()
            last = manifest["runs"][-self.fan_in :]
            if len(last) < self.fan_in or len({run["level"] for run in last}) > 1:
                return
            merged = {"name": self._write(self._newest(self._rows(last))), "level": last[0]["level"] + 1}
            manifest["runs"][-self.fan_in :] = [merged]
            self._switch(manifest)

    def unused(self) -> list[str]:
        """Folders of runs that the table no longer needs; delete them once no reader can be using them."""
        used = {run["name"] for run in self.manifest()["runs"]}
        found = self.fs.get_file_info(pafs.FileSelector(self.place, allow_not_found=True))
        return sorted(f.path for f in found if f.base_name.startswith("run-") and f.base_name not in used)
