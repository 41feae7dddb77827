"""Starting file streams and running them to the end of the available input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.sources import fs
from starmart.sources.warehouse import Warehouse


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single
    file as a glob that matches only itself."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    hfs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(spark, path) and hfs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def run_available(stream: DataFrame, checkpoint: str,
                  handler: Callable[[DataFrame, int], None], name: str | None = None) -> None:
    """Process everything available now, then stop; progress is kept in
    ``checkpoint`` so a later run continues where this one ended."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()


def already_applied(wh: Warehouse, table: str, batch_id: int) -> bool:
    done = wh.committed_batch(table)
    return done is not None and batch_id <= done
