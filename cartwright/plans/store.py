"""The four keyed tables as versions of Parquet folders.

A table's rows are stored by key range, ``key_range = floor(key / width)``, one
folder per range. A version file under ``<root>/_versions`` names the folders that
make up all tables. A change writes its new folders first and then one new version
file, so readers see all its tables at once or none of them. A load that stops
half-way leaves folders that no version names, and all old tables readable.

An upsert reads and rewrites only the key ranges its batch touches. Sales and items
get increasing keys, so a daily load rewrites a few recent ranges, not the table.

Before its first version a table reads from its base path (the stored warehouse
table). Changes of one store must not run at the same time.
"""

from __future__ import annotations

import json
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.model import SPECS

RANGE = "key_range"
NO_RANGE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a null

# Keys per range: about a million rows per folder at full density.
DEFAULT_WIDTH = 1 << 20


class ConcurrentChange(RuntimeError):
    """Another change was committed since this one began."""


def key_range(key: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.floor(k / F.lit(width)).cast("bigint")


class TableStore:
    """Current and earlier states of the keyed tables."""

    def __init__(self, spark: SparkSession, root: str, base: dict[str, str] | None = None,
                 width: int = DEFAULT_WIDTH):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})
        self.width = width
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def names_in(self, folder: str) -> list[str]:
        """Names of a folder's entries; none if there is no such folder."""
        path = self._path(folder)
        return sorted(s.getPath().getName() for s in self._files.listStatus(path)) if self._files.exists(path) else []

    def version(self) -> int:
        """The number of the latest version; 0 before the first."""
        return max((int(n[:-5]) for n in self.names_in(f"{self.root}/_versions") if n.endswith(".json")), default=0)

    def _version_file(self, version: int) -> str:
        return f"{self.root}/_versions/{version:012d}.json"

    def folders(self, version: int) -> dict[str, dict[str, str]]:
        """Per table written so far, the folder of each key range."""
        if not version:
            return {}
        stream = self._files.open(self._path(self._version_file(version)))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish(self, version: int, folders: dict[str, dict[str, str]]) -> None:
        """Make ``folders`` the given version, in one step."""
        target = self._path(self._version_file(version))
        draft = self._path(f"{self.root}/_versions/_{uuid.uuid4().hex}")
        stream = self._files.create(draft)
        try:
            stream.write(json.dumps(folders).encode())
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(draft, target):
            raise ConcurrentChange(f"version {version} exists already")

    def initialized(self, name: str) -> bool:
        return name in self.folders(self.version())

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A table as of a version, by default the latest."""
        folders = self.folders(self.version() if version is None else version)
        return self.rows_in(name, folders[name].values()) if name in folders else self.base_frame(name)

    def rows_in(self, name: str, folders) -> DataFrame:
        schema, folders = SPECS[name].schema(), sorted(folders)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def base_frame(self, name: str) -> DataFrame:
        """The base table the store started from (empty when none)."""
        return self.rows_in(name, [self.base[name]] if name in self.base else [])

    def change(self) -> Change:
        return Change(self)

    def write(self, name: str, df: DataFrame) -> None:
        """Replace one whole table."""
        change = self.change()
        change.write(name, df)
        change.commit()

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in SPECS}


class Change:
    """New states of some tables, which nobody sees before ``commit``."""

    def __init__(self, store: TableStore):
        self.store = store
        self.version = store.version()
        self.folders = store.folders(self.version)

    def _written(self, name: str, df: DataFrame) -> dict[str, str]:
        """Write rows by key range; returns the folder of each range that has rows."""
        spec, folder = SPECS[name], f"{self.store.root}/{name}/{uuid.uuid4().hex[:12]}"
        ranged = df.select(*spec.columns).withColumn(RANGE, key_range(spec.key, self.store.width))
        # Sorted into tasks by key, so that a range gets few files.
        ranged.repartitionByRange(RANGE, spec.key).write.partitionBy(RANGE).parquet(folder)
        return {n: f"{folder}/{n}" for n in self.store.names_in(folder) if n.startswith(f"{RANGE}=")}

    def read(self, name: str) -> DataFrame:
        """A table that this change has written, as it will be."""
        return self.store.rows_in(name, self.folders[name].values())

    def write(self, name: str, df: DataFrame) -> None:
        """Replace the whole table by ``df``."""
        self.folders[name] = self._written(name, df)

    def upsert(self, name: str, batch: DataFrame, replace_keys: DataFrame | None = None) -> None:
        """Insert new keys and replace every stored row of a known key by the
        batch rows (nulls included); rewrites touched ranges only.

        ``replace_keys`` (one column named like the key) widens the keys whose
        stored rows are removed: a key listed there but absent from the batch
        disappears. A null key stands for the rows without one.
        """
        key = SPECS[name].key
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            keys = batch.select(key)
            if replace_keys is not None:
                keys = keys.unionByName(replace_keys.select(key)).distinct()
            if name not in self.folders:
                stored, others = self.store.base_frame(name), {}
            else:
                # One row per key range, not per key.
                ranges = keys.select(key_range(key, self.store.width).alias(RANGE)).distinct().collect()
                touched = {f"{RANGE}={NO_RANGE if r[0] is None else r[0]}" for r in ranges}
                others = {n: folder for n, folder in self.folders[name].items() if n not in touched}
                stored = self.store.rows_in(name, set(self.folders[name].values()) - set(others.values()))
            kept = stored.join(keys.toDF("replaced"), F.col(key).eqNullSafe(F.col("replaced")), "left_anti")
            self.folders[name] = others | self._written(name, kept.unionByName(batch.select(*kept.columns)))
        finally:
            batch.unpersist()

    def commit(self) -> None:
        """Publish all tables of this change together."""
        self.store.publish(self.version + 1, self.folders)


def init_tables(spark: SparkSession, root: str) -> TableStore:
    """Create the four keyed tables empty, with their declared types, and
    return the store that opens them. Tables that exist stay as they are."""
    store = TableStore(spark, root)
    change = store.change()
    missing = [name for name in SPECS if name not in change.folders]
    for name in missing:
        change.write(name, spark.createDataFrame([], SPECS[name].schema()))
    if missing:
        change.commit()
    return store
