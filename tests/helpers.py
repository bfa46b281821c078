"""Small tables built by the tests, written as a source folder of Parquet tables."""

from __future__ import annotations

import contextlib
import datetime as dt
import glob
import io
import json
import os
import subprocess
import sys
from decimal import Decimal

from ordermart import schemas

# Base raw row of the cleaning cases (values made up for the tests).
BASE_RAW = {
    "customer_id": "c1",
    "order_date": "2024-03-15",
    "product_category": "Книги",
    "product_name": "том",
    "quantity": "2.0",
    "price": "10.50",
    "total_amount": "999",
    "status": "завершен",
    "region": "Москва",
}

LOADED_AT = dt.datetime(2024, 4, 1, 12, 0, tzinfo=dt.timezone.utc)


def raw_row(seq: int, **change) -> tuple:
    row = {"order_id": f"ORD{seq:06d}", **BASE_RAW, **change}
    return (seq, change.pop("loaded_at", LOADED_AT)) + tuple(row[c] for c in schemas.RAW_TEXT_COLUMNS)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_ORDERS)


def clean_row(order_id, order_date, quantity=2, price="10.50", total=None, status="завершен", name="том", category="Книги", region="Москва", customer="c1"):
    p = Decimal(price)
    t = Decimal(total) if total is not None else (p * quantity).quantize(Decimal("0.01"))
    return (order_id, customer, order_date, category, name, quantity, p, t, status, region)


def write_source(spark, folder: str, **tables) -> str:
    """Write each given DataFrame as ``<folder>/<name>.parquet``; missing tables are empty."""
    for name, schema in schemas.TABLES.items():
        df = tables.get(name)
        if df is None:
            df = spark.createDataFrame([], schema)
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def plan_text(df) -> str:
    """The formatted physical plan of `df`, as `explain` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def exchanged_rows(folder: str, job: str) -> int:
    """Rows that the tasks of `job` wrote for other tasks: Python code with `spark`, run in a session of its own."""
    os.makedirs(f"{folder}/events")
    settings = {
        "spark.ui.enabled": "false", "spark.eventLog.enabled": "true", "spark.eventLog.dir": f"file://{folder}/events",
        "spark.eventLog.rolling.enabled": "false", "spark.eventLog.compress": "false", "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": "4", "spark.ordermart.warehouse.dir": f"{folder}/warehouse",
    }
    start = f"from pyspark.sql import SparkSession\nspark = SparkSession.builder.master('local[4]').config(map={settings}).getOrCreate()\n"
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", f"{start}{job}\nspark.stop()"], cwd=root, check=True, timeout=300)
    with open(glob.glob(f"{folder}/events/*")[0]) as lines:
        ended = [event for event in map(json.loads, lines) if event["Event"] == "SparkListenerTaskEnd"]
    return sum(event["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Records Written"] for event in ended)
