"""Long-lived Parquet tables updated by whole versions.

A merge reads the current version, writes the next one into a folder of its own, and publishes it by
creating a small file that names the folder. Nothing is overwritten, so a failed job leaves the
previous version intact and a reader never sees half a merge. Of two merges that started from the
same version, the second to finish fails, as it would undo the first.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


class ChangedMeanwhileError(Exception):
    """Another merge was published since this one read the table; it can be run again."""


class VersionedTable:
    """A table whose files ``<path>/v-<n>`` name the folder of each version; the highest is current."""

    def __init__(self, spark: SparkSession, path: str, partition_by: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by or []

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf), jvm

    def versions(self) -> list[int]:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(root) if status.getLen() or status.isDirectory()]
        return sorted(int(name[2:]) for name in names if name.startswith("v-"))

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table as of ``version``, by default the current one; None before the first."""
        if version is None:
            version = (self.versions() or [-1])[-1]
        if version < 0:
            return None
        fs, jvm = self._fs()
        named = fs.open(jvm.org.apache.hadoop.fs.Path(f"{self.path}/v-{version}"))
        try:
            folder = named.readUTF()
        finally:
            named.close()
        return self.spark.read.parquet(f"{self.path}/{folder}")

    def commit(self, df: DataFrame, after: int | None = None) -> int:
        """Publish ``df``, which was made from version ``after``, as the next one.

        ``after`` is by default the version that is current now, and -1 before the first.
        """
        version = ((self.versions() or [-1])[-1] if after is None else after) + 1
        folder = f"data-{uuid.uuid4().hex}"
        w = df.write.mode("errorifexists")
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        w.parquet(f"{self.path}/{folder}")
        fs, jvm = self._fs()
        name = jvm.org.apache.hadoop.fs.Path(f"{self.path}/v-{version}")
        if fs.exists(name):
            raise ChangedMeanwhileError(f"version {version} of {self.path} exists already")
        file = fs.create(name, False)  # fails too if the file has come up just now
        file.writeUTF(folder)
        file.close()
        return version


class KeyedReplaceTable:
    """A table whose rows are replaced one key at a time (all frames of a match), cheaply.

    Each commit writes only its incoming rows, as ``<path>/data/commit=<id>/``, and a
    new manifest version ``<path>/manifest/v=<n>/`` holding one ``(key, commit)`` row per live
    key: the incoming keys point at the new commit, every other key keeps its old commit.
    A reader semi-joins the data with the newest published manifest, so a merge costs the size
    of its input plus one row per key, never a rewrite of the whole table; superseded commits
    stay on disk, unread, until a compaction rewrites the table. Keys have no folders of their own,
    since each task would write a file for each of thousands of keys. Commit folders carry a unique
    id, so a failed attempt's files are never reused or overwritten, and stay invisible.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        self.spark = spark
        self.schema = schema
        self.path = path.rstrip("/")
        self.key = key
        self.manifests = VersionedTable(spark, f"{self.path}/manifest")

    def read(self) -> DataFrame | None:
        from pyspark.sql import functions as F

        manifest = self.manifests.read()
        if manifest is None:
            return None
        root = f"{self.path}/data"
        # The table's own schema is used, so that commits without rows can be read too. The live
        # commits (one per merge job that still owns a key, a handful of names, not data) prune
        # superseded commits from the scan.
        schema = StructType([*self.schema.fields, StructField("commit", StringType())])
        live = [r[0] for r in manifest.select("commit").distinct().collect()]
        data = self.spark.read.schema(schema).option("basePath", root).parquet(root).where(F.col("commit").isin(live))
        m = manifest.select(manifest[self.key].alias("_m_key"), manifest["commit"].alias("_m_commit"))
        cond = (data["commit"] == m["_m_commit"]) & data[self.key].eqNullSafe(m["_m_key"])
        return data.join(m, cond, "left_semi").drop("commit")

    def replace(self, df: DataFrame, keys: DataFrame | None = None, after: int | None = None) -> int:
        """Replace the rows of all ``keys`` by those in ``df``; returns the manifest version.

        ``keys`` are by default those that ``df`` has. A key without rows in ``df`` loses its rows.
        ``after`` is the version that ``df`` was made from, if it was.
        """
        from pyspark.sql import functions as F

        from pitchflow.operators.sequence import null_safe_join

        commit = uuid.uuid4().hex
        df.select(self.schema.names).write.mode("errorifexists").parquet(f"{self.path}/data/commit={commit}")
        version = (self.manifests.versions() or [-1])[-1] if after is None else after
        incoming = (df if keys is None else keys).select(F.col(self.key).cast(self.schema[self.key].dataType).alias(self.key)).distinct().withColumn("commit", F.lit(commit))
        current = self.manifests.read(version)
        if current is not None:
            incoming = null_safe_join(current, incoming.select(self.key), [self.key], "left_anti").unionByName(incoming)
        return self.manifests.commit(incoming, version)

    def correct(self, changes: DataFrame, row_key: Sequence[str]) -> bool:
        """Insert, update and delete single rows; returns whether there was anything to do.

        ``changes`` has the table's columns and ``action``, which is ``insert``, ``update`` or ``delete``
        for the row that ``row_key`` names. Only the keys with changes are written anew.
        """
        from pitchflow.operators.sequence import null_safe_join

        if changes.isEmpty():
            return False
        keys, names = changes.select(self.key).distinct(), self.schema.names
        new = changes.where("action != 'delete'").select(*names)
        version = (self.manifests.versions() or [-1])[-1]
        current = self.read()
        if current is not None:
            touched = null_safe_join(current, keys, [self.key], "left_semi")
            new = null_safe_join(touched, changes.select(*row_key), row_key, "left_anti").select(*names).unionByName(new)
        self.replace(new, keys, version)
        return True
