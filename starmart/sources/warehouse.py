"""A versioned Parquet warehouse.

Each table is a folder of numbered versions (``v000001``, ``v000002``...).  A
write never touches the version it reads from: the next state goes to a new
version folder, and Spark's ``_SUCCESS`` marker commits it.  Readers take the
newest committed state, so a job stopped part way leaves the previous state
visible and a rerun simply writes again.  One writer per table is assumed.

A write costs what it changes.  An append writes only its new rows
(``v000003_d``).  A merge writes only the rows whose values it changes, adds or
removes, marked so (``v000004_m``); on read, the newest row of each merged key
replaces the older ones.  Merged rows are few next to the table, so its full
version is filtered by their keys rather than shuffled.  After MAX_DELTAS such
versions the state is written whole once (``v000036_c``).  Tables declared with a
``combine`` step, such as running sums, are combined on read.
"""

from __future__ import annotations

import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.dedup import keep_last
from starmart.sources import fs
from starmart.specs import WAREHOUSE, TableSpec

MAX_DELTAS = 32
_VERSION = re.compile(r"^v(\d{6,})(?:_([dmc]))?(?:_b(\d+))?$")
CHANGE = "_change"
ADDED, CHANGED, REMOVED = "added", "changed", "removed"


def _kind(path: str) -> str:
    """'d' for appended rows, 'm' for merged ones, 'c' for a compacted state, '' for another full one."""
    return _VERSION.match(path.rsplit("/", 1)[-1]).group(2) or ""


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _newest_first(self, name: str):
        """Committed versions from the newest back, checking each folder's
        commit marker only as far as the caller reads."""
        found = sorted(((int(m.group(1)), c) for c in fs.list_children(self.spark, self.table_dir(name))
                        if (m := _VERSION.match(c))), reverse=True)
        for number, child in found:
            if fs.exists(self.spark, f"{self.table_dir(name)}/{child}/_SUCCESS"):
                yield number, child

    def _all_versions(self, name: str) -> list[int]:
        return sorted(int(m.group(1)) for c in fs.list_children(self.spark, self.table_dir(name))
                      if (m := _VERSION.match(c)))

    def current_path(self, name: str) -> str | None:
        """The newest committed version folder (full or delta)."""
        newest = next(self._newest_first(name), None)
        return f"{self.table_dir(name)}/{newest[1]}" if newest else None

    def current_paths(self, name: str) -> list[str]:
        """The folders that make up the current state: the newest full version
        and every delta committed after it, oldest first."""
        picked: list[str] = []
        for _, child in self._newest_first(name):
            picked.append(f"{self.table_dir(name)}/{child}")
            if _kind(child) not in ("d", "m"):
                break
        return list(reversed(picked))

    def committed_batch(self, name: str) -> int | None:
        """The stream micro-batch id recorded with the current version, if any.

        Stream jobs tag each version with the batch that produced it; a batch
        whose id is not greater was already applied and is skipped on replay.
        """
        newest = next(self._newest_first(name), None)
        if newest is None:
            return None
        m = _VERSION.match(newest[1])
        return int(m.group(3)) if m.group(3) is not None else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, spec: TableSpec | str, schema: T.StructType | None = None) -> DataFrame:
        """The committed state of a table; an empty frame if it was never created."""
        name = spec if isinstance(spec, str) else spec.name
        spec = WAREHOUSE.get(name) if isinstance(spec, str) else spec
        schema = schema or (spec.schema if spec else None)
        paths = self.current_paths(name)
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {name} does not exist in {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        merged = next((i for i, path in enumerate(paths) if _kind(path) == "m"), None)
        rows = reader.parquet(*paths[:merged])
        if merged is not None:
            keys = list(spec.key)
            later = self._changed_rows(spec, paths[merged:])
            if len(paths) > merged + 1:
                later = keep_last(later, keys, ["_version"])
            rows = rows.join(later.select(*keys), keys, "left_anti").select(*spec.columns) \
                .unionByName(later.where(F.col(CHANGE) != REMOVED).select(*spec.columns))
        return spec.combine(rows) if spec and spec.combine and len(paths) > 1 else rows

    def _changed_rows(self, spec: TableSpec, paths: list[str]) -> DataFrame:
        """Rows of some versions with their change and ``_version``; appended ones count as added."""
        marked = T.StructType([*spec.schema.fields, T.StructField(CHANGE, T.StringType())])
        version = F.regexp_extract(F.col("_metadata.file_path"), r"/v(\d+)[^/]*/[^/]*$", 1).cast("int")
        return self.spark.read.schema(marked).parquet(*paths) \
            .select(*spec.columns, F.coalesce(CHANGE, F.lit(ADDED)).alias(CHANGE), version.alias("_version"))

    def version(self, name: str) -> int:
        """Number of the newest committed version, 0 if there is none."""
        newest = next(self._newest_first(name), None)
        return newest[0] if newest else 0

    def changes(self, spec: TableSpec, since: int) -> DataFrame:
        """(*keys, change) of the rows added, changed or removed after version ``since``.

        Several changes of a row count as one.  A state written whole by ``write``
        counts as added rows, since loads write whole only what was empty before.
        """
        paths = [f"{self.table_dir(spec.name)}/{child}" for number, child in self._newest_first(spec.name) if number > since and _kind(child) != "c"]
        if not paths:
            return self.read(spec).limit(0).select(*spec.key, F.lit(ADDED).alias("change"))
        found = self._changed_rows(spec, paths).groupBy(*spec.key).agg(
            F.min_by(CHANGE, "_version").alias("first"), F.max_by(CHANGE, "_version").alias("last"))
        change = F.when((F.col("first") == ADDED) | (F.col("last") == REMOVED), F.when((F.col("first") == ADDED), F.lit(ADDED)).otherwise(F.lit(REMOVED))) \
            .otherwise(F.lit(CHANGED))
        return found.where((F.col("first") != ADDED) | (F.col("last") != REMOVED)).select(*spec.key, change.alias("change"))

    def ensure(self, spec: TableSpec) -> None:
        """Create the table empty if it is absent (create-if-not-exists).

        An empty version is a committed folder without data files; readers
        apply the table's declared schema, so no Spark job is needed.
        """
        if not self.exists(spec.name):
            existing = self._all_versions(spec.name)
            nxt = (existing[-1] + 1) if existing else 1
            fs.touch(self.spark, f"{self.table_dir(spec.name)}/v{nxt:06d}/_SUCCESS")

    def append(self, spec: TableSpec, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Commit ``df`` as new rows on top of the current state and return them re-read."""
        return self._add(spec, df, batch_id, "d")

    def merge(self, spec: TableSpec, df: DataFrame, removed: DataFrame | None = None, batch_id: int | None = None) -> DataFrame:
        """Replace or add the rows of ``df`` by key and drop the keys in ``removed``;
        return the rows that this changes, with their change.

        ``df`` holds each key once, and no key of ``removed``.  Rows equal to the
        stored ones are not written, so merging the same rows again writes none.
        """
        keys, values = list(spec.key), [c for c in spec.columns if c not in spec.key]
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
        if not self._holds_rows(spec.name):
            return self.write(spec, df, batch_id).withColumn(CHANGE, F.lit(ADDED))
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = df.select(*keys) if removed is None else df.select(*keys).unionByName(removed.select(*keys))
            stored = self.read(spec).join(touched, keys, "left_semi")
            old = stored.select(*keys, F.struct(*values).alias("_old"))
            change = F.when(F.col("_old").isNull(), F.lit(ADDED)).when(~F.struct(*values).eqNullSafe(F.col("_old")), F.lit(CHANGED))
            rows = df.join(old, keys, "left").select(*spec.columns, change.alias(CHANGE)).where(F.col(CHANGE).isNotNull())
            if removed is not None:
                rows = rows.unionByName(stored.join(removed.select(*keys), keys, "left_semi").select(*spec.columns, F.lit(REMOVED).alias(CHANGE)))
            return self._add(spec, rows, batch_id, "m")
        finally:
            df.unpersist()

    def _holds_rows(self, name: str) -> bool:
        """Whether the current state has data files; a table just created has none."""
        return any(child.startswith("part-") for path in self.current_paths(name) for child in fs.list_children(self.spark, path))

    def _add(self, spec: TableSpec, rows: DataFrame, batch_id: int | None, kind: str) -> DataFrame:
        """Commit a delta version; write the state whole if there were MAX_DELTAS before."""
        full = len(self.current_paths(spec.name)) > MAX_DELTAS
        added = self.write(spec, rows, batch_id, kind)
        if full:
            self.write(spec, self.read(spec), batch_id, "c")
        return added

    def write(self, spec: TableSpec | str, df: DataFrame, batch_id: int | None = None, kind: str = "") -> DataFrame:
        """Commit ``df`` as the table's next version and return it re-read.

        ``df`` may be computed from the current version: that folder is only
        read, never overwritten.
        """
        name = spec if isinstance(spec, str) else spec.name
        schema = None
        if isinstance(spec, TableSpec):
            marked = [T.StructField(CHANGE, T.StringType())] if kind == "m" else []
            schema = T.StructType([*spec.schema.fields, *marked])
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        existing = self._all_versions(name)
        nxt = (existing[-1] + 1) if existing else 1
        tag = (f"_{kind}" if kind else "") + ("" if batch_id is None else f"_b{batch_id:012d}")
        path = f"{self.table_dir(name)}/v{nxt:06d}{tag}"
        schema = schema or df.schema
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    def count(self, name: str) -> int:
        return self.read(name).count() if self.exists(name) else 0

    def register_views(self, prefix: str = "") -> list[str]:
        """Register the current state of every stored star-schema table as a
        temporary view (``prefix`` + name) for ``spark.sql``; returns the names."""
        names = [name for name in WAREHOUSE if self.exists(name)]
        for name in names:
            self.read(WAREHOUSE[name]).createOrReplaceTempView(f"{prefix}{name}")
        return [f"{prefix}{name}" for name in names]
