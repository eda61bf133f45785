"""A table that is changed in place: an upsert rewrites only the key buckets it touches.

Rows lie in a fixed number of buckets by their key's hash. ``<path>/data`` holds one folder per
write with the buckets it rewrote, and ``<path>/manifests`` one small file per write that names
the current folder of every bucket. A write becomes visible when its manifest gets its final
name, so a stop at any point leaves the table as it was, and untouched buckets keep their files.
Folders that no manifest of interest names may be cleared by the store's own retention rules.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BucketedTable:
    """``keys`` identify a row (nulls are equal). The bucket count is fixed by the first write."""

    def __init__(self, spark: SparkSession, path: str, schema: str | T.StructType, keys: list[str], buckets: int = 16):
        self.spark, self.path, self.keys, self.buckets = spark, path.rstrip("/"), keys, buckets
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _file(self, name: str):
        target = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return target.getFileSystem(self.spark._jsc.hadoopConfiguration()), target

    def writes(self) -> list[int]:
        """Ids of the writes that were completed, in order."""
        fs, folder = self._file("manifests")
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))

    def manifest(self, write_id: int | None = None) -> dict:
        """Bucket count and each filled bucket's folder after ``write_id`` (default: the last write)."""
        done = self.writes()
        if not done:
            return {"buckets": self.buckets, "folders": {}}
        fs, file = self._file(f"manifests/{done[-1] if write_id is None else write_id}.json")
        stream = fs.open(file)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _publish(self, write_id: int, manifest: dict) -> None:
        fs, final = self._file(f"manifests/{write_id}.json")
        _, draft = self._file(f"manifests/{write_id}.{uuid.uuid4().hex}.draft")
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps(manifest).encode()))
        stream.close()
        if not fs.rename(draft, final) and not fs.exists(final):
            raise OSError(f"could not publish write {write_id} of {self.path}")

    def _rows(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*[f"{self.path}/{f}" for f in folders]) if folders else self.spark.createDataFrame([], self.schema)

    def read(self, before: int | None = None) -> DataFrame:
        """The table after its last completed write, or the last one ``before`` a write id; empty
        before the first."""
        done = [w for w in self.writes() if before is None or w < before]
        return self._rows(list(self.manifest(done[-1])["folders"].values()) if done else [])

    def _bucket(self, count: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(count)).cast("int")

    def upsert(self, rows: DataFrame, write_id: int) -> None:
        """Put ``rows`` (one per key) in place of those with their keys. A ``write_id`` that was
        completed before is a replay and changes nothing; ids must rise."""
        if write_id in self.writes():
            return
        current = self.manifest()
        changed = rows.select(*self.schema.names).withColumn("bucket", self._bucket(current["buckets"])).persist()
        touched = [str(r.bucket) for r in changed.select("bucket").distinct().collect()]
        old = self._rows([current["folders"][b] for b in touched if b in current["folders"]]).withColumn(
            "bucket", self._bucket(current["buckets"]))
        same = [old[k].eqNullSafe(changed[k]) for k in self.keys]
        folder = f"data/{write_id}-{uuid.uuid4().hex}"
        (old.join(changed, same, "left_anti").unionByName(changed).repartition("bucket")
         .write.partitionBy("bucket").parquet(f"{self.path}/{folder}"))
        changed.unpersist()
        folders = current["folders"] | {b: f"{folder}/bucket={b}" for b in touched}
        self._publish(write_id, {"buckets": current["buckets"], "folders": folders})
