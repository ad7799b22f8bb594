"""Versioned table storage on any Hadoop-compatible file system, and CSV export.

A table is a folder of versions ``<root>/<layer>/<name>/v=<n>``. Each version is written
once by an ordinary Spark write; Spark's job commit adds the ``_SUCCESS`` marker only after
every task's output is in place. Readers take the newest version that has the marker, so a
write that is stopped part way is never seen, a rerun simply writes the next version, and
earlier versions stay readable for audits. Nothing is deleted.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v=(\d+)$")
SUCCESS = "_SUCCESS"


def shared_root(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), which must be set."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return "/".join([base.rstrip("/"), *parts])


def unique_root(spark: SparkSession, prefix: str) -> str:
    """A fresh folder under the shared checkpoint folder, for one run's outputs."""
    return shared_root(spark, f"{prefix}-{uuid.uuid4().hex[:12]}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory()]


class TableStore:
    """Layered, versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _all_versions(self, layer: str, name: str) -> list[int]:
        found = []
        for child in _children(self.spark, self.location(layer, name)):
            m = _VERSION.match(child)
            if m:
                found.append(int(m.group(1)))
        return sorted(found)

    def versions(self, layer: str, name: str) -> list[int]:
        """Committed versions, oldest first."""
        base = self.location(layer, name)
        return [v for v in self._all_versions(layer, name) if _exists(self.spark, f"{base}/v={v:06d}/{SUCCESS}")]

    def version_path(self, layer: str, name: str, version: int) -> str:
        return f"{self.location(layer, name)}/v={version:06d}"

    def next_version(self, layer: str, name: str) -> int:
        """The number that the next write gets, after all versions begun so far."""
        return max(self._all_versions(layer, name), default=0) + 1

    def write(self, df: DataFrame, layer: str, name: str, writer_options: dict[str, str] | None = None, partition_by: str | None = None) -> int:
        """Write ``df`` as the next version of the table, fully replacing what readers see, additions included."""
        version = self.next_version(layer, name)
        path = self.version_path(layer, name, version)
        w = df.write.format(self.fmt).mode("errorifexists")
        if writer_options:
            w = w.options(**writer_options)
        if partition_by:
            w = w.partitionBy(partition_by)
        w.save(path)
        return version

    def add(self, df: DataFrame, layer: str, name: str, batch: str) -> None:
        """Add the rows of a batch to the newest version, or to an empty table; a batch that is there already adds nothing.

        Each batch has a folder of its own beside the version. An attempt that was stopped is never seen.
        """
        newest = (self.versions(layer, name) or [0])[-1]
        if batch not in self.added(layer, name, newest):
            df.write.format(self.fmt).save(f"{self.location(layer, name)}/added={newest:06d}/{batch}/{uuid.uuid4().hex[:12]}")

    def added(self, layer: str, name: str, version: int) -> dict[str, str]:
        """The folder of each batch added to a version: its first finished attempt."""
        base, found = f"{self.location(layer, name)}/added={version:06d}", {}
        for batch in sorted(_children(self.spark, base)):
            done = [f"{base}/{batch}/{a}" for a in sorted(_children(self.spark, f"{base}/{batch}")) if _exists(self.spark, f"{base}/{batch}/{a}/{SUCCESS}")]
            if done:
                found[batch] = done[0]
        return found

    def paths(self, layer: str, name: str, version: int) -> list[str]:
        """All folders that hold rows of a version; 0 stands for a table that was only added to."""
        own = [self.version_path(layer, name, version)] if version else []
        return own + list(self.added(layer, name, version).values())

    def exists(self, layer: str, name: str) -> bool:
        return bool(self.versions(layer, name))

    def read(self, layer: str, name: str, version: int | None = None, reader_options: dict[str, str] | None = None, schema=None) -> DataFrame:
        """Read the newest committed version, or a given one, with what was added to it."""
        committed = self.versions(layer, name) or ([0] if self.added(layer, name, 0) else [])
        if not committed:
            raise FileNotFoundError(f"table {layer}.{name} has no committed version under {self.root}")
        if version is None:
            version = committed[-1]
        elif version not in committed:
            raise FileNotFoundError(f"table {layer}.{name} has no committed version {version}")
        reader = self.spark.read.format(self.fmt)
        if reader_options:
            reader = reader.options(**reader_options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.paths(layer, name, version))

    def name_in_sql(self, layer: str, name: str, version: int | None = None) -> None:
        """Let SQL read a version (by default the newest) as ``layer.name``.

        The name is a view, so it moves to another version at once and holds no data. It belongs to
        the session's catalog: the store that was named last is the one that SQL reads.
        """
        version = version or (self.versions(layer, name) or [0])[-1]
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{self.root}/{layer}'")
        parts = " UNION ALL ".join(f"SELECT * FROM {self.fmt}.`{path}`" for path in self.paths(layer, name, version))
        self.spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS {parts}")

    def read_versions(self, layer: str, name: str, versions: list[int] | None = None) -> DataFrame:
        """The rows of several versions together, by default of all committed ones."""
        wanted = self.versions(layer, name) if versions is None else versions
        return self.spark.read.format(self.fmt).load([self.version_path(layer, name, v) for v in wanted])


# CSV options that keep '' apart from NULL: NULL is written as \N and read back as NULL,
# the empty text is written quoted and read back as ''.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(store: TableStore, df: DataFrame, layer: str, name: str) -> int:
    """Export ``df`` as a new version of a folder of headed CSV parts."""
    csv_store = TableStore(store.spark, store.root, fmt="csv")
    return csv_store.write(df, layer, name, writer_options=CSV_OPTIONS)


def read_csv_export(store: TableStore, layer: str, name: str, schema, version: int | None = None) -> DataFrame:
    """Read an export back with its header and the given column types."""
    csv_store = TableStore(store.spark, store.root, fmt="csv")
    opts = dict(CSV_OPTIONS)
    opts["enforceSchema"] = "false"
    opts["emptyValue"] = ""
    return csv_store.read(layer, name, version=version, reader_options=opts, schema=schema)
