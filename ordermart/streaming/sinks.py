"""Stream sources, exactly-once sinks and the run-to-completion helper.

Sinks written from ``foreachBatch`` put each micro-batch in its own ``batch_id`` partition
and overwrite that partition dynamically, so a batch replayed after a failure replaces its
earlier output instead of adding to it.  Together with the checkpointed source offsets this
makes every sink exactly-once across stops and restarts.

Stateful results (latest row per key) are kept as a changelog: each micro-batch writes the
keys it updated, and readers take each key's row from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordermart import schemas
from ordermart.sources.tables import path_exists


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of `folder` as a stream with a fixed schema (nothing is inferred)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder).select(*schema.fieldNames())


def raw_stream(spark: SparkSession, folder: str, file_glob: str | None = "raw_orders.parquet", max_files_per_trigger=None) -> DataFrame:
    return read_stream(spark, folder, schemas.RAW_ORDERS, file_glob, max_files_per_trigger)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own partition, replacing any earlier attempt of it."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)))
        .write.partitionBy("batch_id")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Everything the batches wrote to `path` (empty when no batch wrote yet)."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType(), True)])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row from the latest batch that updated it (a top-1 window per key)."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return changes.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch_id")


def run_available(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has consumed everything, re-raising its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
