"""Copy tables to and from relational databases over JDBC.

Writes replace the target table and insert in batches from every task in parallel; reads split
the table into ranges of a numeric key, one query per range, run by separate tasks.  Spark's
JDBC dialects map DECIMAL(10,2), DATE, INT, BIGINT and text to the database's own types, so no
value passes through a floating type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_BATCH_ROWS = 10_000


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_rows: int = WRITE_BATCH_ROWS,
                writers: int | None = None) -> None:
    """Replace `table` with the rows of `df`, inserted in batches of `batch_rows`."""
    out = df.repartition(writers) if writers else df
    (
        out.write.mode("overwrite")
        .option("batchsize", batch_rows)
        .jdbc(url, table, properties=dict(properties or {}))
    )


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict | None = None) -> tuple[int | None, int | None]:
    """Smallest and largest key, asked of the database (one row)."""
    q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=dict(properties or {})).first()
    return (None, None) if row is None else (row["lo"], row["hi"])


def read_table(spark: SparkSession, url: str, table: str, key: str, ranges: int, schema: T.StructType | None = None,
               properties: dict | None = None) -> DataFrame:
    """Read a whole table in `ranges` parallel key ranges; every row exactly once.

    Spark's first range also takes the rows whose key is NULL, so none is lost, and the
    result does not depend on the number of ranges.
    """
    props = dict(properties or {})
    lo, hi = key_bounds(spark, url, table, key, props)
    if lo is None or ranges <= 1 or lo == hi:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                             numPartitions=int(ranges), properties=props)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df
