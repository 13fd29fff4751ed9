"""Tables that take changes without being copied: buckets by a hash of the key, and one manifest for all of them.

The manifest names the files that make up each table. A change writes new files
for the buckets that it touches, under a folder of its own; all other files
stay. Nobody sees it before the next manifest is in place, which happens in one
step for all tables of the change. A change that fails therefore leaves every
table as it was.

A table can start as a view of an existing Parquet table. Buckets that no
change has touched are then still read from there, so even the first change
copies only what it touches.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Collection
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlake.sources.files import content_tag, filesystem, size_of

#: Tables get about one bucket for so many bytes, within these bounds. A task sorts whole buckets, and nested
#: rows take 20 to 30 times their size in Parquet there.
BUCKET_BYTES, FEWEST, MOST = 8 << 20, 8, 1 << 16
BUCKET = "hash_bucket"


def bucket_of(key: list[str], buckets: int) -> Column:
    """The bucket of a row."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in key]), F.lit(buckets)).cast("int")


def gather(rows: DataFrame, buckets: Collection[int]) -> DataFrame:
    """Rows with a column ``hash_bucket``, shuffled so that each bucket lies in one task.

    A change to a quarter of the buckets or more gets one task for each, so no
    task sorts several; a smaller one may put a few together.
    """
    return rows.repartitionById(min(4 * len(buckets), max(buckets) + 1), BUCKET)


def buckets_for(size: int | None) -> int:
    """How many buckets suit a table of so many bytes."""
    return min(max(-(-(size or 0) // BUCKET_BYTES), FEWEST), MOST)


class BucketStore:
    """All bucketed tables below one folder, as of the latest manifest."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _manifests(self, spark: SparkSession) -> list[int]:
        fs, folder = filesystem(spark, f"{self.root}/manifests")
        names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json"))

    def _load(self, spark: SparkSession) -> tuple[int, dict]:
        versions = self._manifests(spark)
        if not versions:
            return 0, {"tables": {}, "marks": {}}
        path = f"{self.root}/manifests/{versions[-1]:012d}.json"
        return versions[-1], json.loads(spark.read.text(path, wholetext=True).first()[0])

    def change(self, spark: SparkSession) -> Change:
        """A change to start from the tables as they are now; it can also just be read."""
        return Change(spark, self.root, *self._load(spark))


class Change:
    """New files for some buckets of some tables, unseen by others until :meth:`commit`.

    ``marks`` are values that are kept with the tables, for example how far a
    stream has been merged.
    """

    def __init__(self, spark: SparkSession, root: str, version: int, manifest: dict):
        self._spark, self._root, self._version, self._tables = spark, root, version, copy.deepcopy(manifest["tables"])
        self.marks = dict(manifest["marks"])

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        return sorted(self._tables)

    def buckets(self, name: str) -> int:
        """How many buckets a table has."""
        return self._tables[name]["buckets"]

    def current(self, name: str, base: str) -> bool:
        """Whether a table exists and the table at ``base`` that it continues has not been replaced since."""
        return name in self and self._tables[name]["tag"] == content_tag(self._spark, base)

    def start(self, name: str, base: str, schema: StructType, key: list[str], buckets: int | None = None) -> None:
        """Begin a table as the Parquet table at ``base``, or empty where there is none, in place of any earlier one."""
        size = size_of(self._spark, base)
        count = buckets or buckets_for(size)
        self._tables[name] = {"key": key, "buckets": count, "schema": schema.json(), "base": None if size is None else base,
                              "tag": content_tag(self._spark, base), "files": {}}

    def create(self, name: str, rows: DataFrame, key: list[str], buckets: int, hidden: tuple[str, ...] = (), base: str | None = None) -> None:
        """Replace a whole table. The key may be among the ``hidden`` columns, which place rows but are not stored.

        ``base``: the path of a table that this one continues, see :meth:`current`.
        """
        schema = rows.drop(*hidden, BUCKET).schema
        self._tables[name] = {"key": key, "buckets": buckets, "schema": schema.json(), "base": None,
                              "tag": content_tag(self._spark, base) if base else "", "files": {}}
        self.replace(name, rows, range(buckets), hidden)

    def read(self, name: str, buckets: list[int] | None = None) -> DataFrame:
        """A table as this change leaves it, or only some of its buckets."""
        table = self._tables[name]
        schema = StructType.fromJson(json.loads(table["schema"]))
        wanted = None if buckets is None else set(buckets)
        paths = [f"{folder}/{BUCKET}={b}" for b, folder in table["files"].items() if folder and (wanted is None or int(b) in wanted)]
        rows = self._spark.read.schema(schema).parquet(*paths) if paths else None
        rest = set(range(table["buckets"])) - {int(b) for b in table["files"]}
        rest = rest if wanted is None else rest & wanted
        if table["base"] and rest:
            kept = self._spark.read.schema(schema).parquet(table["base"])
            if len(rest) < table["buckets"]:
                kept = kept.where(bucket_of(table["key"], table["buckets"]).isin(sorted(rest)))
            rows = kept if rows is None else rows.unionByName(kept)
        return self._spark.createDataFrame([], schema) if rows is None else rows

    def touched(self, name: str, keys: DataFrame) -> list[int]:
        """The buckets that hold some keys. ``keys`` has the table's key columns."""
        table = self._tables[name]
        return sorted(row[0] for row in keys.select(bucket_of(table["key"], table["buckets"])).distinct().collect())

    def replace(self, name: str, rows: DataFrame, buckets, hidden: tuple[str, ...] = ()) -> None:
        """Give some buckets new content. ``rows`` may be read from this table; they must belong to these buckets.

        Rows with a column ``hash_bucket`` are taken to lie together by it already, and are not shuffled again.
        """
        table = self._tables[name]
        if not len(buckets):
            return
        folder = f"{self._root}/{name}/{self._version + 1:012d}-{uuid.uuid4().hex[:8]}"
        if BUCKET not in rows.columns:
            rows = gather(rows.withColumn(BUCKET, bucket_of(table["key"], table["buckets"])), buckets)
        rows.drop(*hidden).write.option("compression", "zstd").partitionBy(BUCKET).parquet(folder)
        fs, path = filesystem(self._spark, folder)
        written = {status.getPath().getName().removeprefix(f"{BUCKET}=") for status in fs.listStatus(path)}
        table["files"] |= {str(b): folder if str(b) in written else None for b in buckets}

    def merge(self, name: str, rows: DataFrame, keys: DataFrame) -> None:
        """Put ``rows`` in place of all rows with one of the ``keys``.

        Stored rows, keys and new rows meet in their bucket, so each stored row is shuffled and sorted once,
        however large the change is.
        """
        key, count = self._tables[name]["key"], self._tables[name]["buckets"]
        buckets = self.touched(name, keys)
        if not buckets:
            return
        stored = self.read(name, buckets)
        sides = [side.withColumn("__side", F.lit(i)) for i, side in enumerate((keys.select(*key), stored, rows.select(*stored.columns)))]
        met = sides[0].unionByName(sides[1], allowMissingColumns=True).unionByName(sides[2])
        met = gather(met.withColumn(BUCKET, bucket_of(key, count)), buckets)
        # Keys sort first. A key with a NULL equals no other.
        same = Window.partitionBy(BUCKET, *key).orderBy("__side").rowsBetween(Window.unboundedPreceding, 0)
        replaced = (F.min("__side").over(same) == 0) & reduce(and_, [F.col(c).isNotNull() for c in key])
        kept = met.withColumn("__replaced", replaced).where((F.col("__side") == 2) | ((F.col("__side") == 1) & ~F.col("__replaced")))
        self.replace(name, kept.select(*stored.columns, BUCKET), buckets)

    def commit(self) -> None:
        """Make the change visible. Raises ``RuntimeError`` if another change came first."""
        fs, target = filesystem(self._spark, f"{self._root}/manifests/{self._version + 1:012d}.json")
        draft = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._root}/manifests/draft-{uuid.uuid4().hex}")
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps({"tables": self._tables, "marks": self.marks}).encode()))
        stream.close()
        if fs.exists(target) or not fs.rename(draft, target):
            raise RuntimeError(f"another change of the tables in {self._root} came first; run this one again")
        self._version += 1

    def sql(self, name: str) -> str:
        """A query that returns the table, for a view."""
        table = self._tables[name]
        columns = ", ".join(f"`{field}`" for field in StructType.fromJson(json.loads(table["schema"])).names)
        folders: dict[str, list[str]] = {}
        for b, folder in table["files"].items():
            if folder:
                folders.setdefault(folder, []).append(b)
        parts = [f"SELECT {columns} FROM parquet.`{folder}/{BUCKET}={{{','.join(numbers)}}}`" for folder, numbers in folders.items()]
        if table["base"] and len(table["files"]) < table["buckets"]:
            place = f"pmod(xxhash64({', '.join(table['key'])}), {table['buckets']})"
            others = f" WHERE {place} NOT IN ({', '.join(table['files'])})" if table["files"] else ""
            parts.append(f"SELECT {columns} FROM parquet.`{table['base']}`{others}")
        return " UNION ALL ".join(parts)
