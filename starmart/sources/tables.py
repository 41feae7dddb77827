"""Source tables read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.specs import SOURCES, TableSpec


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str | TableSpec) -> DataFrame:
    """Read one operational table as Parquet with its declared schema.

    A declared schema skips inference and fixes the types every job relies on;
    Parquet keeps column pruning and filter pushdown at the scan.
    """
    spec = name if isinstance(name, TableSpec) else SOURCES[name]
    return spark.read.schema(spec.schema).parquet(table_path(source_dir, spec.name))


class Sources:
    """Lazy accessors for the operational tables: DataFrames given by name (from
    a database or a catalog, say), and Parquet files under one folder for the rest."""

    def __init__(self, spark: SparkSession, source_dir: str | None = None, **tables: DataFrame):
        self.spark = spark
        self.source_dir = source_dir
        self.tables = tables

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCES:
            raise AttributeError(name)
        if name in self.tables:
            columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in SOURCES[name].schema.fields]
            return self.tables[name].select(*columns)
        if self.source_dir is None:
            raise AttributeError(f"no table {name} was given, nor a folder to read it from")
        return read_source(self.spark, self.source_dir, name)


def register_views(spark: SparkSession, source_dir: str, prefix: str = "") -> list[str]:
    """Register every operational table as a temporary view (``prefix`` +
    name) so it can be queried with ``spark.sql``; returns the view names."""
    names = []
    for name in SOURCES:
        view = f"{prefix}{name}"
        read_source(spark, source_dir, name).createOrReplaceTempView(view)
        names.append(view)
    return names
