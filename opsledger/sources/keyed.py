"""Tables that are updated part by part, so an update costs what it touches, not what is stored.

A `KeyedTable` is a folder of versions. Each merge reads and rewrites only the parts that new rows fall
into, and then names the newest version of every part in one small file. Readers go by the newest such file, so they
see a merge whole or not at all. One writer at a time.
"""

from __future__ import annotations

import json
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.sources.store import TableStore


class KeyedTable:
    def __init__(self, store: TableStore, name: str, schema: str, part: Column):
        """`schema` lists the columns, and `part` computes from them the text that names a row's part."""
        self.store, self.root = store, store.path(name)
        self.schema, self.part = schema, F.coalesce(part.cast("string"), F.lit("none")).alias("_part")

    def _versions(self) -> list[int]:
        root, fs = self.store._file(self.root)
        return sorted(int(f.getPath().getName().split("=")[1]) for f in fs.listStatus(root)) if fs.exists(root) else []

    def _newest(self) -> dict[str, int]:
        """The version that holds each part."""
        for version in reversed(self._versions()):
            names, fs = self.store._file(f"{self.root}/version={version}/_parts")
            if fs.exists(names):
                stream = fs.open(names)
                try:
                    return json.loads(self.store.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
                finally:
                    stream.close()
        return {}

    def read(self, parts: list[str] | None = None, since: str | None = None) -> DataFrame:
        """All rows, or those of the named parts, or those of the parts from `since` on in order of name."""
        newest = self._newest()
        chosen = [p for p in newest if (parts is None or p in parts) and (since is None or p >= since)]
        if not chosen:
            return self.store.spark.createDataFrame([], self.schema)
        return self.store.spark.read.schema(self.schema).parquet(*[f"{self.root}/version={newest[p]}/_part={p}/" for p in chosen])

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the parts that `rows` fall into by `combine(stored rows of these parts, rows)`."""
        rows = rows.persist()
        try:
            touched = [r[0] for r in rows.select(self.part).distinct().collect()]
            if touched:
                version, newest = max(self._versions(), default=0) + 1, self._newest()
                path = f"{self.root}/version={version}"
                combine(self.read(touched), rows).withColumn("_part", self.part).write.partitionBy("_part").parquet(path)
                names, fs = self.store._file(f"{path}/_parts")
                stream = fs.create(names, False)
                stream.write(bytearray(json.dumps(newest | dict.fromkeys(touched, version)).encode()))
                stream.close()
        finally:
            rows.unpersist()

    def upsert(self, rows: DataFrame, keys: list[str]) -> None:
        """Put `rows` in place of stored ones with equal keys (NULLs are equal), and add the others."""
        same = lambda old, new: [old[k].eqNullSafe(new[k]) for k in keys]
        self.merge(rows, lambda old, new: old.join(new, same(old, new), "left_anti").unionByName(new))
