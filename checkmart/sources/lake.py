"""The Parquet lake: landing flat rows, loading them, and replacing tables atomically.

``write_lake`` partitions by store and the year, month and day of the
extraction date, with dynamic partition overwrite, so re-landing a store-day
replaces that day only. ``materialize`` writes each new version of a table to
its own folder and readers take the newest *complete* version (one with a
``_SUCCESS`` marker), so a failed run leaves the previous version readable.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from checkmart.operators import transforms as tx
from checkmart.schemas import LAKE_COLUMNS

#: Marks a version that new readers must not open any more.
EXPIRED = "_EXPIRED"

LAKE_PARTITIONS = ["locRef", "year", "month", "day"]


#: Hadoop's default file system for local disks starts a process for every file and every checksum
#: file to set permissions, which takes longer than writing a small file. Other stores ignore this.
SMALL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def replace_folders(df: DataFrame, root: str, folders: list[str], spread: str) -> None:
    """Write ``df`` under ``root`` with a folder for each value of ``folders``, replacing only the folders it holds.

    A small folder takes its time however few rows it has, so every core gets its share of them.
    Each task takes neighbouring folders and so makes few parent folders that others make too.
    A folder with very many rows is cut by ``spread`` and written by several tasks.
    ``df`` is read twice, first to find the cuts.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    (df.repartitionByRange(n, *folders, spread).write.options(**SMALL_FILES)
     .mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(root))


def write_lake(flat: DataFrame, root: str, *more: str) -> None:
    """Land flat rows under ``root`` by store and extraction day, with ``more`` columns beside the flat ones."""
    replace_folders(flat.select(*LAKE_COLUMNS, *more), root, LAKE_PARTITIONS, "guestCheckLineItemId")


def _file_schema(spark: SparkSession, root: str) -> T.StructType:
    """The columns of one file under ``root``, found without listing the others."""
    fs, at = _fs(spark, root)
    below = [at]
    while below:
        at = below.pop()
        if not fs.getFileStatus(at).isDirectory():
            return spark.read.parquet(at.toString()).schema
        below += [s.getPath() for s in fs.listStatus(at) if s.getPath().getName()[0] not in "._"]
    raise FileNotFoundError(f"no lake files under {root}")


def load_raw(spark: SparkSession, root: str, store: str | None = None, day=None,
             view: str | None = None) -> DataFrame:
    """Read the lake, optionally one store and / or one extraction day, and
    optionally name the result as a temporary view (e.g. ``raw_guest_checks``).

    The filters are on partition columns, so only matching folders are listed
    and read. A row with an empty ``doc_path`` only marks that the day was loaded and holds nothing.
    """
    # Store ids are text: left to itself, Spark reads a folder locRef=0012 as the number 12.
    schema = T.StructType([f for f in _file_schema(spark, root) if f.name not in (*LAKE_PARTITIONS, "doc_path")])
    schema = T.StructType([*schema, *[T.StructField(c, T.StringType()) for c in ("doc_path", "locRef")],
                           *[T.StructField(c, T.IntegerType()) for c in ("year", "month", "day")]])
    df = spark.read.schema(schema).parquet(root).where("doc_path is null or doc_path <> ''")
    if store is not None:
        df = df.where(F.col("locRef") == store)
    if day is not None:
        d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
        df = df.where((F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day))
    out = df.select(*LAKE_COLUMNS)
    if view:
        out.createOrReplaceTempView(view)
    return out


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, table_root: str) -> list[str]:
    fs, p = _fs(spark, table_root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        if (st.isDirectory() and name.startswith("v=") and fs.exists(path(st.getPath(), "_SUCCESS"))
                and not fs.exists(path(st.getPath(), EXPIRED))):
            out.append(name)
    return sorted(out)


def materialize(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as a new version of table ``name`` under ``root``; returns its path.

    Earlier versions are left in place, so readers never see a partial table.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{root.rstrip('/')}/{name}/v={stamp}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def remove_version(spark: SparkSession, path: str) -> None:
    """Remove a table version that ``materialize`` wrote earlier in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def read_table_version(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest complete version of table ``name``."""
    versions = _versions(spark, f"{root.rstrip('/')}/{name}")
    if not versions:
        raise FileNotFoundError(f"no complete version of {name} under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/{name}/{versions[-1]}")


class PublishedTable:
    """A table that is replaced as a whole and keeps its newest versions readable.

    Readers leave a note beside the table while they read. A version beyond the newest ``keep``
    is first closed to new readers, then removed as soon as no note names it. A reader writes
    its note before it checks that the version is open, and the publisher closes the version
    before it looks for notes, so neither can miss the other. A publisher removes only
    versions that it wrote itself. A reader that died leaves its note, which keeps its version.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, keep: int = 3):
        self.spark, self.root, self.name, self.keep = spark, root, name, keep
        self.table, self.own = f"{root.rstrip('/')}/{name}", []

    def publish(self, df: DataFrame) -> str:
        """Write a new version in full, then let older ones expire; returns its name."""
        version = materialize(df, self.root, self.name).rsplit("/", 1)[1]
        self.own.append(version)
        self.expire()
        return version

    def versions(self) -> list[str]:
        """The readable versions, oldest first."""
        return _versions(self.spark, self.table)

    def expire(self) -> None:
        """Close own versions beyond the newest ones and remove those that nobody reads."""
        fs, _ = _fs(self.spark, self.table)
        for version in set(self.own) & set(self.versions()[:-self.keep]):
            fs.create(_fs(self.spark, f"{self.table}/{version}/{EXPIRED}")[1]).close()
        closed = set(self.own) - set(self.versions())
        for version in closed:
            notes = _fs(self.spark, f"{self.table}/_readers/{version}")[1]
            if not fs.exists(notes) or not fs.listStatus(notes):
                fs.delete(_fs(self.spark, f"{self.table}/{version}")[1], True)
                self.own.remove(version)

    @contextmanager
    def reading(self, version: str | None = None) -> Iterator[DataFrame]:
        """A version (the newest by default), whose files stay until the block ends."""
        version = version or self.versions()[-1]
        fs, note = _fs(self.spark, f"{self.table}/_readers/{version}/{uuid.uuid4().hex}")
        fs.create(note).close()
        try:
            if version not in self.versions():
                raise FileNotFoundError(f"{self.name} has no readable version {version}")
            yield self.spark.read.parquet(f"{self.table}/{version}")
        finally:
            fs.delete(note, False)


def register_views(spark: SparkSession, root: str, names) -> None:
    """Name each table of ``root`` as a temporary view, for catalog-driven jobs."""
    for n in names:
        spark.read.parquet(f"{root}/{n}.parquet").createOrReplaceTempView(n)


def _like(name: str, pattern: str) -> bool:
    rx = "^" + "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern.lower()) + "$"
    return re.match(rx, name.lower()) is not None


def scan_tables_by_pattern(spark: SparkSession, table_pattern: str, exclude: str = "",
                           database: str | None = None, source_column_name: str = "_source_relation"
                           ) -> DataFrame:
    """Union the rows of every catalog table whose name matches ``table_pattern``
    (SQL LIKE, case-insensitive) and not ``exclude``, over the column superset."""
    tables = spark.catalog.listTables(database) if database else spark.catalog.listTables()
    names = sorted(t.name for t in tables if _like(t.name, table_pattern)
                   and not (exclude and _like(t.name, exclude)))
    if not names:
        raise ValueError(f"no table matches {table_pattern!r}")
    return tx.union_relations([(n, spark.table(n)) for n in names], source_column_name=source_column_name)
