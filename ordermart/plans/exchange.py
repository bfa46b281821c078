"""Copy the mart to a second database and read it back, over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart import schemas
from ordermart.sources import jdbc
from ordermart.sources.tables import read_source


def export_mart(spark: SparkSession, source_dir: str, url: str, table: str = "mart_orders", properties: dict | None = None) -> DataFrame:
    """Replace `table` at `url` with the whole mart; returns the target's rows read back."""
    mart = read_source(spark, source_dir, "mart_orders").select(*schemas.MART_COLUMNS)
    jdbc.write_table(mart, url, table, properties)
    return jdbc.read_table(spark, url, table, "order_id", 1, schemas.MART_ORDERS, properties)


def import_mart_jdbc(spark: SparkSession, url: str, table: str = "mart_orders", ranges: int = 8, properties: dict | None = None) -> DataFrame:
    """Every row of a mart table in a database, read in `ranges` parallel ranges of order_id."""
    return jdbc.read_table(spark, url, table, "order_id", ranges, schemas.MART_ORDERS, properties)
