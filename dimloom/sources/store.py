"""Versioned warehouse storage with all-or-nothing publication.

Parquet tables cannot be updated in place, and overwriting a path that a
job is reading destroys it.  So every run writes its tables to new folders
and then publishes one small manifest naming them; readers follow the
newest manifest only.  A run that fails or stops before publishing leaves
the previous manifest, and so the previous warehouse, untouched.

Layout under the root::

    _manifests/00000001.json   one per publication, never rewritten
    tables/<table>/<run>/...   table data; partitioned tables keep one
                               folder per month (``part_month=yyyyMM``)

A manifest maps each table to its data folders and row count, and carries
the feed watermarks and load-day marks saved with that publication.  Files
are handled through the Hadoop FileSystem API, so the root may be any
filesystem the cluster reads (HDFS, object stores, local disk in tests).
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.operators.keys import missing_keys
from dimloom.session import scratch_path

# Hidden column carrying the month of partitioned tables (yyyyMM).
MONTH_PARTITION = "part_month"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a temporary file, then rename it into place."""
    jvm = spark.sparkContext._jvm
    fs, target = _jvm_fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, target):
        fs.delete(tmp, False)
        raise RuntimeError(f"could not publish {path}: it exists or the rename failed")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _jvm_fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist)."""
    fs, p = _jvm_fs(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def _all_folders(months: dict[str, list[str]]) -> list[str]:
    return sorted(folder for folders in months.values() for folder in folders)


@dataclass
class TableEntry:
    """Where a published table lives and how many rows it has."""

    paths: list[str]
    n_rows: int | None  # None after a partial rewrite, until counted
    schema_json: str
    partitioned: bool = False
    months: dict[str, list[str]] = field(default_factory=dict)  # yyyyMM -> folders
    max_key: int | None = None  # greatest surrogate key issued so far, where known

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.schema_json))

    def to_json(self) -> dict:
        return {"paths": self.paths, "n_rows": self.n_rows, "schema": self.schema_json,
                "partitioned": self.partitioned, "months": self.months, "max_key": self.max_key}

    @classmethod
    def from_json(cls, d: dict) -> "TableEntry":
        return cls(d["paths"], d["n_rows"], d["schema"], d.get("partitioned", False),
                   d.get("months", {}), d.get("max_key"))

    def _greatest(self, other: "TableEntry") -> int | None:
        return None if None in (self.max_key, other.max_key) else max(self.max_key, other.max_key)

    def with_months(self, rewritten: "TableEntry", touched: list[str]) -> "TableEntry":
        """This table with the ``touched`` months taken from ``rewritten``.

        A touched month that ``rewritten`` has no rows for is dropped; all
        other months keep their folders.
        """
        folders = {m: f for m, f in self.months.items() if m not in touched}
        folders.update({m: f for m, f in rewritten.months.items() if m in touched})
        return TableEntry(_all_folders(folders), None, self.schema_json, True, folders,
                          self._greatest(rewritten))

    def extended(self, added: "TableEntry") -> "TableEntry":
        """This table and the rows of ``added``, whose folders join the ones it has."""
        rows = None if None in (self.n_rows, added.n_rows) else self.n_rows + added.n_rows
        months = {m: self.months.get(m, []) + added.months.get(m, [])
                  for m in sorted({*self.months, *added.months})}
        return TableEntry(self.paths + added.paths, rows, self.schema_json, self.partitioned, months,
                          self._greatest(added))


@dataclass
class Manifest:
    """One publication: tables, feed watermarks and other saved marks."""

    version: int = 0
    tables: dict[str, TableEntry] = field(default_factory=dict)
    marks: dict[str, str] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps({"version": self.version,
                           "tables": {k: v.to_json() for k, v in self.tables.items()},
                           "marks": self.marks}, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "Manifest":
        d = json.loads(text)
        return cls(d["version"], {k: TableEntry.from_json(v) for k, v in d["tables"].items()},
                   d.get("marks", {}))


class WarehouseStore:
    """Versioned tables and manifests under one shared root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_dir(self) -> str:
        return f"{self.root}/_manifests"

    def latest(self) -> Manifest | None:
        names = sorted(n for n in list_names(self.spark, self.manifest_dir) if n.endswith(".json"))
        if not names:
            return None
        return Manifest.from_json(read_text(self.spark, f"{self.manifest_dir}/{names[-1]}"))

    def publish(self, manifest: Manifest) -> Manifest:
        """Publish ``manifest`` as the next version; fails if another run got there first."""
        prev = self.latest()
        manifest.version = (prev.version if prev else 0) + 1
        write_text(self.spark, f"{self.manifest_dir}/{manifest.version:08d}.json", manifest.to_json())
        return manifest

    def new_run_id(self) -> str:
        return uuid.uuid4().hex[:16]

    def write_table(self, df: DataFrame, name: str, run_id: str,
                    month_col: str | None = None, key: str | None = None,
                    issued: int = 0) -> TableEntry:
        """Write ``df`` as a new folder of ``name``; count rows while writing.

        Rows without a ``key`` get one above ``issued``, the greatest key of the
        table so far.  Each task numbers the rows it writes, so new keys are
        unique but leave gaps, and no extra pass is needed.

        With ``month_col`` (a date, or a yyyyMMdd or yyyyMM integer column) the data is
        split into one folder per month, so later runs can replace single
        months and keep the others.  Integers below a million are taken as
        they are, so a table may also be split by another number.
        """
        path = f"{self.root}/tables/{name}/{run_id}"
        schema_json = df.schema.json()
        obs = Observation(f"rows_{name}_{run_id}")
        seen = [F.count(F.lit(1)).alias("n")] + ([F.max(key).alias("top")] if key else [])

        def keyed(rows: DataFrame) -> DataFrame:
            return rows.withColumn(key, missing_keys(key, issued)) if key else rows

        def greatest() -> int | None:
            return max(issued, obs.get["top"] or 0) if key else None

        if month_col is None:
            keyed(df).observe(obs, *seen).write.mode("errorifexists").parquet(path)
            return TableEntry([path], int(obs.get["n"]), schema_json, max_key=greatest())
        month = F.col(month_col)
        if isinstance(df.schema[month_col].dataType, T.DateType):
            month = F.year(month) * 100 + F.month(month)
        month = F.when(month >= 1_000_000, F.floor(month / 100)).otherwise(month).cast("int")
        # Rebalance on the month: AQE packs small months into few files and
        # splits a large month over several tasks, so no task writes every month.
        (keyed(df.withColumn(MONTH_PARTITION, month).hint("rebalance", MONTH_PARTITION))
         .observe(obs, *seen)
         .write.mode("errorifexists").partitionBy(MONTH_PARTITION).parquet(path))
        written = {n.split("=", 1)[1]: [f"{path}/{n}"]
                   for n in list_names(self.spark, path) if n.startswith(f"{MONTH_PARTITION}=")}
        return TableEntry(_all_folders(written), int(obs.get["n"]), schema_json, True, written, greatest())

    def row_count(self, entry: TableEntry) -> int:
        """Rows of a published table (counted only after partial rewrites)."""
        if entry.n_rows is not None:
            return entry.n_rows
        return self.read_table(entry).count()

    def read_table(self, entry: TableEntry, months: list[str] | None = None) -> DataFrame:
        """The rows of a published table (optionally only some months)."""
        schema = entry.schema
        paths = entry.paths if months is None else [f for m in months for f in entry.months.get(m, [])]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def replace_table(df: DataFrame, name: str, month_col: str | None = None,
                  store: WarehouseStore | None = None) -> DataFrame:
    """Publish ``df`` as the whole of table ``name`` and return the stored rows.

    Every other table of the store stays as it is; without a store a new one
    is made in the shared folder.
    """
    store = store or WarehouseStore(df.sparkSession, scratch_path(df.sparkSession, name))
    prev = store.latest() or Manifest()
    entry = store.write_table(df, name, store.new_run_id(), month_col)
    store.publish(Manifest(tables=prev.tables | {name: entry}, marks=prev.marks))
    return store.read_table(entry)
