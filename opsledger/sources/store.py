"""Where jobs write the tables they own.

A `TableStore` is one folder of Parquet tables. Writes never touch earlier data: each `write`
makes a new version of its table, and readers take the newest complete one. Other tables
grow by keyed, idempotent appends (`append_new`), which add only rows whose key is new, so
nothing is booked twice. A fresh store per run keeps earlier runs intact; a second load into the same
store updates its tables.
Tables that belong together are written through a `Load`: readers see none of them until all
are published, by one small file.
Append-only change logs (`append_batch`) carry a batch number so that a replayed
micro-batch rewrites only its own folder, and readers keep the newest version per key.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsledger.session import work_dir


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def new_run(cls, spark: SparkSession, job: str, base: str | None = None) -> "TableStore":
        """A new, empty store for one run of `job` under `base` (default: the shared work folder)."""
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        base = (base or f"{work_dir(spark)}/opsledger").rstrip("/")
        return cls(spark, f"{base}/{job}/{stamp}-{uuid.uuid4().hex[:8]}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _file(self, path: str):
        """The path and its file system, as Hadoop knows them."""
        jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return jpath, jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        jpath, fs = self._file(path)
        return fs.exists(jpath)

    def exists(self, table: str) -> bool:
        return self._exists(self.path(table))

    def _versions(self, table: str) -> list[str]:
        """Folders of the table's versions that exist, oldest first; some may be unfinished."""
        paths, number = [], 1
        while self._exists(path := self.path(table) + (f"@{number}" if number > 1 else "")):
            paths.append(path)
            number += 1
        return paths

    def current(self, table: str) -> str:
        """Folder of the newest complete version.

        Spark leaves a _SUCCESS marker when a write commits; tables of a load have a _LOAD marker naming
        the file that publishes them.
        """
        for path in reversed(self._versions(table)):
            if self._exists(f"{path}/_SUCCESS") or self._published(path):
                return path
        return self.path(table)

    def _published(self, version: str) -> bool:
        marker, fs = self._file(f"{version}/_LOAD")
        if not fs.exists(marker):
            return False
        stream = fs.open(marker)
        try:
            return self._exists(f"{self.root}/_published/{stream.readUTF()}")
        finally:
            stream.close()

    def load(self) -> "Load":
        return Load(self)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.current(table))

    def _next(self, table: str) -> str:
        number = len(self._versions(table)) + 1
        return self.path(table) + (f"@{number}" if number > 1 else "")

    def write(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write `df` as the table's next version and return it read back (which also cuts its lineage).

        Readers take the newest complete version, so a later load replaces what the table holds, may
        itself read the version before, and leaves it as it was if it fails.
        """
        path = self._next(table)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def append_new(self, df: DataFrame, table: str, keys: list[str]) -> None:
        """Append the rows of `df` whose key is not in `table` yet.

        Running the same append twice adds nothing the second time.
        """
        fresh = df.dropDuplicates(keys)
        if self.exists(table):
            fresh = fresh.join(self.read(table).select(*keys), keys, "left_anti")
        fresh.write.mode("append").parquet(self.current(table))

    def append_batch(self, df: DataFrame, table: str, batch_id: int,
                     partition_by: list[str] | None = None) -> None:
        """Write one micro-batch into its own folder; a replay of the batch rewrites that folder."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path(table)}/batch={int(batch_id)}")

    def read_batches(self, table: str, schema: str | None = None) -> DataFrame:
        """All batches of a log; with a `schema`, they may all be empty."""
        reader = self.spark.read.option("basePath", self.path(table))
        return (reader.schema(schema) if schema else reader).parquet(self.path(table))

    def read_latest(self, table: str, keys: list[str], order: list[str] | None = None) -> DataFrame:
        """Merge-on-read of a batch change log: the newest row per key wins."""
        order = order or ["batch"]
        log = self.read_batches(table)
        ranked = log.withColumn(
            "_rn", F.row_number().over(Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])))
        return ranked.filter("_rn = 1").drop("_rn", "batch")


class Load:
    """Tables that become current together, or not at all.

    `write` puts a table aside and returns it, so that it can be checked; `publish` makes
    all of them current at once. A load that fails before leaves every table as it was.
    """

    def __init__(self, store: TableStore):
        self.store = store
        self.name = uuid.uuid4().hex

    def write(self, df: DataFrame, table: str) -> DataFrame:
        path = self.store._next(table)
        df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
        self._create(f"{path}/_LOAD")
        return self.store.spark.read.parquet(path)

    def publish(self) -> None:
        self._create(f"{self.store.root}/_published/{self.name}")

    def _create(self, path: str) -> None:
        jpath, fs = self.store._file(path)
        stream = fs.create(jpath, False)
        stream.writeUTF(self.name)
        stream.close()
