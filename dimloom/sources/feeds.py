"""Reading the raw feeds under their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dimloom.sources.schemas import FEEDS


class SchemaMismatch(ValueError):
    """A feed file does not carry the declared columns and types."""


def feed_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def _check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    found_types = {f.name: f.dataType for f in found.fields}
    missing = [f.name for f in declared.fields if f.name not in found_types]
    if missing:
        raise SchemaMismatch(f"{name}: missing columns {missing}")
    wrong = [(f.name, found_types[f.name].simpleString(), f.dataType.simpleString())
             for f in declared.fields if found_types[f.name] != f.dataType]
    if wrong:
        raise SchemaMismatch(f"{name}: column types differ (found, declared): {wrong}")


# Feed files already checked in this process: (path, size, modification time).
_CHECKED_FILES: set[tuple[str, int, int]] = set()


def _new_files(spark: SparkSession, name: str, path: str) -> dict[tuple[str, int, int], object]:
    """Data files of a feed that were not checked yet, by version, with their file status."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = fs.makeQualified(p).toString()
    versions, files = {}, fs.listFiles(p, True)
    while files.hasNext():
        status = files.next()
        file = status.getPath().toString()
        # Spark reads no files under names that start like this.
        if not any(part.startswith(("_", ".")) for part in file[len(root):].split("/")):
            versions[file, int(status.getLen()), int(status.getModificationTime())] = status
    if not versions:
        raise SchemaMismatch(f"{name}: no data files")
    return {v: status for v, status in versions.items() if v not in _CHECKED_FILES}


def _check_files(spark: SparkSession, name: str, path: str, declared: T.StructType) -> None:
    """Compare the columns of every new file with the declaration.

    The footers are read by parallel threads, and of all files with equal
    columns one is compared, so a feed of many files costs little more than
    one of a single file.
    """
    new = _new_files(spark, name, path)
    if not new:
        return
    jvm = spark.sparkContext._jvm
    statuses = jvm.java.util.ArrayList()
    for status in new.values():
        statuses.add(status)
    footers = jvm.org.apache.parquet.hadoop.ParquetFileReader.readAllFootersInParallel(
        spark.sparkContext._jsc.hadoopConfiguration(), statuses, True)
    by_columns = {f.getParquetMetadata().getFileMetaData().getSchema().toString(): f.getFile().toString()
                  for f in footers}
    for file in by_columns.values():
        reader = spark.read
        if not file.endswith(os.path.basename(path)):
            reader = reader.option("basePath", path)  # columns kept in folder names count too
        _check_schema(f"{name} ({file})", reader.parquet(file).schema, declared)
    _CHECKED_FILES.update(new)


def read_feed(spark: SparkSession, source_dir: str, name: str,
              schema: T.StructType | None = None) -> DataFrame:
    """Read one feed with its declared schema.

    The schema of each of its files (Parquet footers, no data scan) is compared
    with the declaration first, so a dropped or retyped column fails the run
    instead of surfacing as nulls.  A file is checked once per version
    (size and modification time); it is then read under the declared
    schema, so no schema inference runs and column pruning reaches the scan.
    """
    declared = schema or FEEDS[name]
    path = feed_path(source_dir, name)
    _check_files(spark, name, path, declared)
    return spark.read.schema(declared).parquet(path)


@dataclass
class Feeds:
    """Lazily read feeds of one source folder, each read at most once."""

    spark: SparkSession
    source_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_feed(self.spark, self.source_dir, name)
        return self._cache[name]

    @property
    def tariff_plan(self) -> DataFrame:
        return self["tariff_plan"]

    @property
    def network_service(self) -> DataFrame:
        return self["network_service"]

    @property
    def subscriber_feed(self) -> DataFrame:
        return self["subscriber_feed"]

    @property
    def subscription_feed(self) -> DataFrame:
        return self["subscription_feed"]

    @property
    def invoice_feed(self) -> DataFrame:
        return self["invoice_feed"]

    @property
    def cdrs(self) -> DataFrame:
        return self["cdrs"]

    def restricted(self, mark_filter) -> "Feeds":
        """Feeds as they stood at an earlier mark.

        ``mark_filter(name, df)`` returns the rows delivered by then; the
        catalogues are passed whole.
        """
        out = Feeds(self.spark, self.source_dir)
        for name in FEEDS:
            out._cache[name] = mark_filter(name, self[name])
        return out
