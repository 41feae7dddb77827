"""Reading a SELECT from a JDBC database in parallel slices.

The operational tables may live in a relational database.  A query is read
as ``numPartitions`` range slices of a numeric column so executors fetch in
parallel; without a partition column the read is a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None,
               fetch_size: int = 10000) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url) \
        .option("dbtable", f"({query}) AS source_query").option("fetchsize", str(fetch_size))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = reader.option("partitionColumn", partition_column) \
            .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound)) \
            .option("numPartitions", str(num_partitions))
    return reader.load()
