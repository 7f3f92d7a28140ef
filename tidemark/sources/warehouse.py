"""Named Parquet tables under one root folder, in versions.

Every write goes to a new folder, committed by Spark's own writer. A small file under ``_versions/<table>/``
then lists the folders that make up the table from now on; the highest number is the current version. Nothing
is moved, changed or deleted, so a reader keeps the version that it opened, and a job stopped before its
list was written has changed nothing. An append adds a folder to the list, replacing one partition
swaps one, and removing rows swaps single files. One job at a time may write to a table: a second one fails
when it claims the same number.

A warehouse can be seeded from a read-only folder of ``<name>.parquet`` tables. Until a table is
replaced under the root, its versions contain the seed, which is never copied for an append.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.schemas import TABLES


def hadoop_path(spark: SparkSession, path: str):
    """The file system of a path, and the path as that system's object."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, jpath = hadoop_path(spark, folder)
    return sorted(e.getPath().getName() for e in fs.listStatus(jpath)) if fs.exists(jpath) else []


def _read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = hadoop_path(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a file that must not exist yet."""
    fs, jpath = hadoop_path(spark, path)
    stream = fs.create(jpath, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


class Warehouse:
    """Tables named ``root/<name>``, optionally seeded from ``seed/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed.rstrip("/") if seed else None

    def _version(self, name: str, unless: str | None = None) -> dict | None:
        """The current version, or the latest one before those with the note ``unless``."""
        folder = f"{self.root}/_versions/{name}"
        for number in reversed(_names(self.spark, folder)):
            try:
                version = json.loads(_read_text(self.spark, f"{folder}/{number}"))
            except ValueError:  # being written, or left by a job that stopped while it wrote
                continue
            if unless is None or version["note"] != unless:
                return version
        seed = f"{self.seed}/{name}.parquet"
        if self.seed and path_exists(self.spark, seed):
            schema = TABLES[name] if name in TABLES else self.spark.read.parquet(seed).schema
            return {"folders": [], "seed": [seed], "schema": schema.jsonValue(), "note": None}
        return None

    def _publish(self, name: str, folders: list[str], schema: StructType, seed: list[str] | None = None,
                 note: str | None = None) -> None:
        folder = f"{self.root}/_versions/{name}"
        last = max(map(int, _names(self.spark, folder)), default=0)
        version = {"folders": folders, "seed": seed, "schema": schema.jsonValue(), "note": note}
        _create_text(self.spark, f"{folder}/{last + 1:09d}", json.dumps(version))

    def exists(self, name: str) -> bool:
        return self._version(name) is not None

    def read(self, name: str, unless: str | None = None) -> DataFrame:
        """Current content of a table; a table that doesn't exist is an error.

        With ``unless``, versions written under that note don't count; the latest one before them does.
        """
        version = self._version(name, unless)
        if version is None:
            raise FileNotFoundError(f"no table {name} in {self.root}" + f" or {self.seed}" * bool(self.seed))
        return self._rows(name, version)

    def _rows(self, name: str, version: dict, *more: Column) -> DataFrame:
        """The rows of a version, with further columns computed from each file's rows."""
        schema = StructType.fromJson(version["schema"])
        parts = []
        if version["folders"]:
            base = f"{self.root}/{name}"
            parts.append(self.spark.read.schema(schema).option("basePath", base)
                         .parquet(*[f"{base}/{folder}" for folder in version["folders"]]))
        if version["seed"]:
            parts.append(self.spark.read.schema(schema).parquet(*version["seed"]))
        parts = [part.select(*schema.fieldNames(), *more) for part in parts] or [self.spark.createDataFrame([], schema)]
        return parts[0].union(parts[1]) if len(parts) > 1 else parts[0]

    def create_if_absent(self, name: str) -> None:
        """Create an empty typed table unless it exists (here or in the seed)."""
        if not self.exists(name):
            self._publish(name, [], TABLES[name])

    def _write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write rows to a new folder of a table; no reader sees it until a version lists it."""
        folder = f"stored_version={uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{name}/{folder}")
        return folder

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                cluster_by: str | None = None, sort_by: list[str] | None = None,
                note: str | None = None) -> DataFrame:
        """Replace a table's content as one step and return the stored rows.

        ``cluster_by`` range-partitions rows by that column and sorts each file
        by it, so files hold disjoint key ranges and lookups skip most of them.
        ``sort_by`` orders rows inside each written file. ``note`` marks the version, see :meth:`read`.
        """
        if cluster_by:
            df = df.repartitionByRange(cluster_by).sortWithinPartitions(cluster_by)
        elif sort_by:
            df = df.sortWithinPartitions(*sort_by)
        folder = self._write(name, df, partition_by)
        self._publish(name, [folder], TABLES[name] if name in TABLES else df.schema, note=note)
        return self.read(name)

    def note(self, name: str) -> str | None:
        """The note of a table's current version; None if it has none or the table doesn't exist."""
        version = self._version(name)
        return version and version["note"]

    def settle(self, name: str, note: str) -> None:
        """Keep the current version for good if it was written under ``note``."""
        version = self._version(name)
        if version and version["note"] == note:
            self._publish(name, version["folders"], StructType.fromJson(version["schema"]), version["seed"])

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Add rows to a table as one step, creating it if absent."""
        version = self._version(name) or {"folders": [], "seed": None, "schema": (TABLES.get(name) or df.schema).jsonValue()}
        schema = StructType.fromJson(version["schema"])
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        folder = self._write(name, df, partition_by)
        self._publish(name, [*version["folders"], folder], schema, version["seed"])

    def replace_partition(self, name: str, column: str, value: str, df: DataFrame) -> DataFrame:
        """Replace the rows of one partition value; see :meth:`replace_partitions`."""
        return self.replace_partitions(name, column, df.drop(column).withColumn(column, F.lit(value)), [value])

    def replace_partitions(self, name: str, column: str, df: DataFrame, values: list[str],
                           note: str | None = None) -> DataFrame:
        """Replace the rows of some partition values by ``df`` as one step; the others stay as they are stored.

        A partition is cleared even when ``df`` has no rows for it. A table that isn't stored by ``column`` yet
        is rewritten that way first.
        """
        version = self._version(name)
        if version is None:
            self._publish(name, [], TABLES[name] if name in TABLES else df.schema)
        elif version["seed"] or not all(self._partitions(name, f, column) for f in version["folders"]):
            self.replace(name, self.read(name), partition_by=[column])
        version = self._version(name)
        stored = [part for f in version["folders"] for part in self._partitions(name, f, column)]
        changed = {f"{column}={value}" for value in values}
        fresh = self._partitions(name, self._write(name, df, [column]), column)
        self._publish(name, [*(f for f in stored if changed.isdisjoint(map(unquote, f.split("/")))), *fresh],
                      StructType.fromJson(version["schema"]), note=note)
        return self.read(name)

    def _partitions(self, name: str, folder: str, column: str) -> list[str]:
        """The folders of single values of ``column`` that make up a folder."""
        if f"/{column}=" in folder:  # a single one, or a file in it
            return [folder]
        return [f"{folder}/{part}" for part in _names(self.spark, f"{self.root}/{name}/{folder}")
                if part.startswith(f"{column}=")]

    def remove(self, name: str, column: str, values: DataFrame) -> tuple[int, int]:
        """Remove the rows whose ``column`` is among ``values`` (one column); returns the rows before and removed.

        Only files that hold such a row are written again; without any, the table keeps its version. NULL is never
        among the values. Earlier versions keep their rows until their files are purged.
        """
        version = self._version(name)
        rows = self._rows(name, version)
        total = rows.count()
        if not total:
            return 0, 0
        values = values.select(F.col(values.columns[0]).alias(column))
        # One row for each file with a match.
        found = (self._rows(name, version, F.col("_metadata.file_path").alias("__file")).join(values, column, "left_semi")
                 .groupBy("__file").agg(F.count(F.lit(1)).alias("n")).collect())
        if not found:
            return total, 0
        plain = lambda path: unquote(urlparse(path).path)
        hit = {plain(r["__file"]) for r in found}
        fs, root = hadoop_path(self.spark, f"{self.root}/{name}")
        base = fs.makeQualified(root).toUri().getPath() + "/"
        files = rows.inputFiles()
        own = [plain(f)[len(base):] for f in files if plain(f).startswith(base)]
        hit_own = [f for f in own if base + f in hit]
        folders = []
        for folder in version["folders"]:
            inside = [f for f in own if f == folder or f.startswith(folder + "/")]
            untouched = [f for f in inside if base + f not in hit]
            folders += [folder] if len(untouched) == len(inside) else untouched
        seeds = [f for f in files if not plain(f).startswith(base)]
        touched = {"folders": hit_own, "seed": [f for f in seeds if plain(f) in hit], "schema": version["schema"]}
        # Files of a partitioned table lie in folders named after a column and its value.
        parts = [part.split("=")[0] for part in hit_own[0].split("/")[1:-1]] if hit_own else []
        folders.append(self._write(name, self._rows(name, touched).join(values, column, "left_anti"), parts))
        self._publish(name, folders, StructType.fromJson(version["schema"]),
                      [f for f in seeds if plain(f) not in hit], version["note"])
        return total, sum(r["n"] for r in found)

    def versions(self, names: list[str]) -> dict[str, dict | None]:
        """The current version of each table, to go back to with :meth:`restore`; None for a table that doesn't exist."""
        return {name: self._version(name) for name in names}

    def differences(self, name: str, earlier: dict | None) -> tuple[int, int]:
        """How many rows the table has beyond an earlier version, and how many it lacks; repeats count one by one.

        Files that both share aren't read.
        """
        now, empty = self._version(name), {"folders": [], "seed": None}
        sides = []
        for one, other in ((now, earlier), (earlier, now)):
            own = {key: [f for f in (one or empty)[key] or [] if f not in ((other or empty)[key] or [])]
                   for key in ("folders", "seed")}
            sides.append(self._rows(name, {**own, "schema": (one or now)["schema"]}))
        columns = sides[0].columns
        counted = sides[0].withColumn("__n", F.lit(1)).unionByName(sides[1].withColumn("__n", F.lit(-1)))
        surplus = counted.groupBy(*columns).agg(F.sum("__n").alias("__n"))
        row = surplus.agg(F.sum(F.greatest("__n", F.lit(0))).alias("more"),
                          F.sum(F.greatest(-F.col("__n"), F.lit(0))).alias("fewer")).first()
        return row["more"] or 0, row["fewer"] or 0

    def restore(self, name: str, earlier: dict | None) -> None:
        """Make an earlier version the current one as one step; a table that didn't exist becomes empty."""
        now = self._version(name)
        if now is None:
            return
        back = earlier or {"folders": [], "seed": None, "schema": now["schema"], "note": None}
        if (back["folders"], back["seed"] or []) != (now["folders"], now["seed"] or []):
            self._publish(name, back["folders"], StructType.fromJson(back["schema"]), back["seed"], back["note"])
