"""Stream sources and batch-keyed sinks shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugework.sources.versions import current_table, replace_table


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file or folder read as a stream, by default all that has arrived in one micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    if not _is_dir(spark, path):
        # A file source watches a folder; a one-file glob watches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``base/batch_id=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{base}/batch_id={int(batch_id)}")


def read_batches(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """All batch folders under ``base`` with their ``batch_id``; empty when none exist yet."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    if not _is_dir(spark, base):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(base)


def replace_rows(changed: DataFrame, base: str, keys: list[str]) -> None:
    """Put the ``changed`` rows in place of those with equal ``keys`` in the result table under ``base``."""
    stored = current_table(changed.sparkSession, base, changed.schema)
    both = stored.withColumn("_new", F.lit(0)).unionByName(changed.withColumn("_new", F.lit(1)))
    values = [c for c in changed.columns if c not in keys]
    newest = both.groupBy(*keys).agg(F.max_by(F.struct(*values), "_new").alias("_v"))
    replace_table(newest.select(*keys, "_v.*"), base)


def run_to_end(writer) -> None:
    """Start a stream writer that processes everything available, and wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
