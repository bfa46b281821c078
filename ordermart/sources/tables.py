"""Warehouse tables on Parquet: reads with explicit schemas and the four write modes.

A `Warehouse` is a folder of tables.  It may be layered over a *source* folder that holds
the tables as they were before this warehouse was written (``<source>/<name>.parquet``):
reading a table that the warehouse has not written yet returns the source version.  So a job can
take a read-only snapshot as its starting state and leave its results beside it.  A monthly table
starts as a layer over the source: months that the warehouse has written count, and all others are
still read from the source, so the first load of a month writes that month only.  The first write of
any other table carries the source rows over.

Write modes (all plain DataFrameWriter calls):

* full refresh   - ``mode("overwrite")`` of the whole table
* append         - ``mode("append")``
* replace range  - rows of an inclusive date range are replaced; the table is partitioned by
                   ``order_month`` and only the months the range touches are rewritten with
                   dynamic partition overwrite, so the cost follows the range, not the table
* row counts     - every write is observed with `Observation`, counted while writing

Fact tables (clean orders, mart) are partitioned by ``order_month``; a range reload reads and
rewrites only those partitions and readers that filter on the month prune the rest.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart import schemas
from ordermart.functions.rules import as_date

log = logging.getLogger(__name__)

MONTH = "order_month"
# Tables partitioned by order month.
MONTHLY_TABLES = {"order_history", "mart_orders"}
WAREHOUSE_CONF = "spark.ordermart.warehouse.dir"
# Tables that jobs are given and never start empty.
GIVEN_TABLES = {"raw_orders"}
# Spark writes this file last; a folder without it was left by a write that did not finish.
COMPLETE = "_SUCCESS"
# In a monthly table that holds some months only: names the folder that has the others.
LAYER = "_OVER"
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"
# Buckets of tables stored by order id.  Tables must agree on it to join without a shuffle.
ID_BUCKETS = 64


def source_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """``<source_dir>/<name>.parquet``, or ``<source_dir>/<name>`` if a warehouse wrote it there."""
    given = f"{source_dir.rstrip('/')}/{name}.parquet"
    written = f"{source_dir.rstrip('/')}/{name}"
    return written if not path_exists(spark, given) and is_written(spark, written) else given


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a warehouse has written a table there: the whole of it, or months of a layer."""
    return path_exists(spark, f"{path}/{COMPLETE}") or path_exists(spark, f"{path}/{LAYER}")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a table of a source or warehouse folder with the table's declared schema."""
    schema = schemas.TABLES.get(name)
    path = source_path(spark, source_dir, name)
    if schema is None:
        return spark.read.parquet(path)
    if source_below(spark, path):
        return read_months(spark, path, name)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def on_file_system(spark: SparkSession, path: str):
    """The path's file system (local, HDFS or an object store) and the path as it knows it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    files, hpath = on_file_system(spark, path)
    return bool(files.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when the path is a folder and not a file."""
    files, hpath = on_file_system(spark, path)
    return bool(files.exists(hpath) and files.getFileStatus(hpath).isDirectory())


def source_below(spark: SparkSession, path: str) -> str | None:
    """The folder that has the other months of the monthly table at `path`, if it is a layer."""
    files, marker = on_file_system(spark, f"{path}/{LAYER}")
    if not files.exists(marker):
        return None
    stream = files.open(marker)
    try:
        return stream.readUTF()
    finally:
        stream.close()


def written_months(spark: SparkSession, path: str) -> list[dt.date | None]:
    """First days of the months that a monthly table has folders for; None for rows without a date."""
    files, hpath = on_file_system(spark, path)
    names = [status.getPath().getName() for status in files.listStatus(hpath)]
    values = [name.split("=")[1] for name in names if name.startswith(f"{MONTH}=")]
    return [None if value == NO_MONTH else dt.date.fromisoformat(value) for value in values]


def in_months(column: str, months) -> Column:
    """Whether a date lies in one of `months` (first days; None stands for no date).  Never NULL."""
    found = F.coalesce(F.trunc(column, "month").isin([m for m in months if m is not None]), F.lit(False))
    return found | F.col(column).isNull() if None in months else found


def read_months(spark: SparkSession, path: str, name: str, months=None) -> DataFrame:
    """A monthly table that a warehouse wrote, with the months that it leaves to its source.

    `months` is a partition filter on the months written here: others are never listed or read.
    """
    schema = schemas.TABLES[name]
    full = T.StructType(schema.fields + [T.StructField(MONTH, T.DateType(), True)])
    rows = spark.read.schema(full).parquet(path)
    if months is not None:
        rows = rows.where(in_months(MONTH, months))
    rows = rows.select(*schema.fieldNames())
    below = source_below(spark, path)
    if below is None:
        return rows
    written = written_months(spark, path)
    if months is not None and set(months) <= set(written):
        return rows
    rest = read_source(spark, below, name).where(~in_months("order_date", written))
    return rows.unionByName(rest if months is None else only_months(rest, months))


def only_months(rows: DataFrame, months) -> DataFrame:
    """Rows dated in `months`; their first and last day reach the scan as a pushed filter."""
    dated = [m for m in months if m is not None]
    if dated and None not in months:
        rows = rows.where(F.col("order_date").between(F.lit(min(dated)), F.lit(month_end(max(dated)))))
    return rows.where(in_months("order_date", months))


def default_warehouse_root(spark: SparkSession) -> str:
    """Base folder for warehouses: ``spark.ordermart.warehouse.dir`` or the SQL warehouse."""
    base = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/ordermart"


class Warehouse:
    """A folder of order-warehouse tables, optionally layered over a source folder."""

    def __init__(self, spark: SparkSession, root: str, source_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.source_dir = source_dir
        self._present: set[str] = set()

    @classmethod
    def fresh(cls, spark: SparkSession, source_dir: str | None, label: str) -> "Warehouse":
        """A new, empty warehouse folder for one run of a job, over `source_dir`."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        root = f"{default_warehouse_root(spark)}/{label}-{stamp}-{uuid.uuid4().hex[:8]}"
        return cls(spark, root, source_dir)

    @classmethod
    def resolve(cls, spark, source_dir, warehouse, label) -> "Warehouse":
        """`warehouse` as given (a Warehouse or a folder), else a fresh one."""
        if isinstance(warehouse, Warehouse):
            return warehouse
        if warehouse:
            return cls(spark, str(warehouse), source_dir)
        return cls.fresh(spark, source_dir, label)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Whether this warehouse has written table `name` itself: all of it, or months of a layer."""
        if name in self._present:
            return True
        found = is_written(self.spark, self.path(name))
        if found:
            self._present.add(name)
        return found

    def read(self, name: str, schema: T.StructType | None = None, months=None) -> DataFrame:
        """Current rows of `name`: the warehouse copy, else the source copy.

        `months` (first days; None for no date) restricts a monthly table to those order months.
        """
        schema = schema or schemas.TABLES.get(name)
        if self.has(name):
            if name in MONTHLY_TABLES:
                return read_months(self.spark, self.path(name), name, months)
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            return reader.parquet(self.path(name))
        missing = not self.has_source(name)
        if missing and name in GIVEN_TABLES:
            raise FileNotFoundError(f"no table {name} in {self.root} or {self.source_dir}")
        if missing and schema is not None:
            # a table neither written here nor given in the source starts empty
            df = self.spark.createDataFrame([], schema)
        else:
            df = read_source(self.spark, self.source_dir, name)
        return df if months is None else only_months(df, months)

    def has_source(self, name: str) -> bool:
        """Whether the source folder holds table `name`."""
        return self.source_dir is not None and path_exists(self.spark, source_path(self.spark, self.source_dir, name))

    # ---------------------------------------------------------------- runs of resumable jobs

    def open_run(self, job: str, *parameters) -> str:
        """Name of the unfinished run of `job` with these parameters, or of a new one.

        A run's progress and staging tables carry its name, so a call after a stop goes on where it
        stopped, while other parameters, or a call after the run was closed, start from nothing.
        """
        key = hashlib.sha256(repr(parameters).encode()).hexdigest()[:12]
        number = 0
        while self.has(f"_done_{job}_{key}_{number}"):
            number += 1
        return f"{job}_{key}_{number}"

    def close_run(self, run: str) -> None:
        """Mark a run as finished."""
        self.append_rows(f"_done_{run}", self.spark.range(1))

    # ---------------------------------------------------------------- writes

    def append_rows(self, name: str, df: DataFrame) -> None:
        """Append to a job's own bookkeeping table (progress records, staged rows)."""
        df.write.mode("append" if self.has(name) else "overwrite").parquet(self.path(name))
        self._present.add(name)

    def write_partitioned(self, name: str, df: DataFrame, column: str) -> None:
        """Write a job's own staging table partitioned by `column`."""
        df.write.partitionBy(column).mode("overwrite").parquet(self.path(name))
        self._present.add(name)

    def write_by_id(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table in buckets of order ids, sorted, and return it.

        Tables written so join on `order_id` without a shuffle.
        """
        writer = df.repartition(ID_BUCKETS, "order_id").write.bucketBy(ID_BUCKETS, "order_id").sortBy("order_id")
        writer.mode("overwrite").option("path", self.path(name)).saveAsTable(self._catalog_name(name))
        self._present.add(name)
        return self.read_by_id(name)

    def read_by_id(self, name: str) -> DataFrame:
        """A table of `write_by_id`, made known to this session if another one wrote it."""
        table = self._catalog_name(name)
        if not self.spark.catalog.tableExists(table):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.read.parquet(self.path(name)).schema)
            buckets = f"CLUSTERED BY (order_id) SORTED BY (order_id) INTO {ID_BUCKETS} BUCKETS"
            self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {buckets} LOCATION '{self.path(name)}'")
        return self.spark.table(table)

    def _catalog_name(self, name: str) -> str:
        return f"{name}_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"

    def _writer(self, df: DataFrame, name: str):
        """Writer of a table; monthly tables are rebalanced on the month before writing.

        The ``rebalance`` hint lets adaptive execution split a large month over several tasks
        and merge small ones, so each month gets a few right-sized files instead of one file
        per writing task.
        """
        if name in MONTHLY_TABLES:
            monthly = df.withColumn(MONTH, F.trunc("order_date", "month")).hint("rebalance", MONTH)
            return monthly.write.partitionBy(MONTH)
        return df.write

    def overwrite(self, name: str, df: DataFrame) -> int:
        """Replace the whole table with `df`; returns the number of rows written."""
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:6]}")
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        self._writer(counted, name).mode("overwrite").parquet(self.path(name))
        self._present.add(name)
        rows = int(obs.get["rows"])
        log.info("wrote %d rows to %s", rows, self.path(name))
        return rows

    def append(self, name: str, df: DataFrame, count: bool = True) -> int | None:
        """Append `df`.  Months, or tables without months, that are still in the source are carried over.

        Returns the rows appended, counted while writing; with ``count=False`` (as inside a
        streaming micro-batch, whose metrics go to the stream, not to an `Observation`)
        nothing is counted and None is returned.
        """
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:6]}")
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows")) if count else df
        layered = self.has_source(name) if not self.has(name) else source_below(self.spark, self.path(name)) is not None
        if name in MONTHLY_TABLES and layered:
            # one row for each month; those still in the source move here together with the new rows
            months = [r["m"] for r in df.select(F.trunc("order_date", "month").alias("m")).distinct().collect()]
            if not months:
                return 0 if count else None
            if self.has(name) and set(months) <= set(written_months(self.spark, self.path(name))):
                self._writer(counted, name).mode("append").parquet(self.path(name))
            else:
                self.write_months(name, self.read(name, months=months).unionByName(counted))
        elif layered:
            both = read_source(self.spark, self.source_dir, name).unionByName(counted)
            self._writer(both, name).mode("overwrite").parquet(self.path(name))
        else:
            self._writer(counted, name).mode("append" if self.has(name) else "overwrite").parquet(self.path(name))
        self._present.add(name)
        if not count:
            return None
        rows = int(obs.get["rows"])
        log.info("appended %d rows to %s", rows, self.path(name))
        return rows

    def write_months(self, name: str, rows: DataFrame, laid_out: bool = False) -> set[dt.date | None]:
        """Replace each month that `rows` has, here or in the source, in one write; returns these months.

        Rows are rebalanced on the month first, unless they are `laid_out`: each task has few months.

        Spark moves each month into place as a whole, so `rows` may read the table itself and a
        month is never seen half written.
        """
        if not self.has(name) and self.has_source(name):
            self._start_layer(name)
        written = Observation(f"months_{name}_{uuid.uuid4().hex[:6]}")
        monthly = rows.withColumn(MONTH, F.trunc("order_date", "month"))
        monthly = monthly if laid_out else monthly.hint("rebalance", MONTH)
        monthly = monthly.observe(written, F.collect_set(MONTH).alias("months"))
        monthly.write.partitionBy(MONTH).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path(name))
        self._present.add(name)
        return set(written.get["months"] or [])

    def _start_layer(self, name: str) -> None:
        """Let the months of a table that is not written yet be read from the source."""
        if path_exists(self.spark, self.path(name)):  # months left by a write that did not finish
            empty = self.spark.createDataFrame([], schemas.TABLES[name])
            unmarked = self._writer(empty, name).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            unmarked.option("partitionOverwriteMode", "static").mode("overwrite").parquet(self.path(name))
        source_files, source = on_file_system(self.spark, self.source_dir)
        files, marker = on_file_system(self.spark, f"{self.path(name)}/{LAYER}")
        stream = files.create(marker)
        try:
            stream.writeUTF(source_files.makeQualified(source).toString())
        finally:
            stream.close()

    def replace_date_range(self, name: str, new_rows: DataFrame, start, end, laid_out: bool = False) -> int:
        """Delete the inclusive `order_date` range [start, end] and insert `new_rows` in one write.

        Rows outside the range, and rows with a NULL date, stay as they are (repeats too).
        `new_rows` must lie inside the range.  Only the months the range touches are read
        and rewritten; a touched month left without rows becomes an empty folder. Returns the number of new rows written.  A reversed range changes nothing.
        """
        start, end = as_date(start), as_date(end)
        if start > end:
            return 0
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:6]}")
        counted = new_rows.observe(obs, F.count(F.lit(1)).alias("rows"))
        months = month_starts(start, end)
        if (start, end) != (months[0], month_end(months[-1])):  # of whole months no row is kept
            kept = self.read(name, months=months).where(~F.col("order_date").between(F.lit(start), F.lit(end)))
            counted = kept.unionByName(counted)
        self.replace_months(name, counted, months, laid_out)
        rows = int(obs.get["rows"])
        log.info("replaced %s..%s of %s with %d rows", start, end, self.path(name), rows)
        return rows


    def replace_months(self, name: str, rows: DataFrame, months, laid_out: bool = False) -> None:
        """Replace `months` (first days; None for no date) of a monthly table with `rows`, all dated in them."""
        filled = self.write_months(name, rows, laid_out)
        if None in months and rows.where("order_date IS NULL").isEmpty():
            self._empty_month(name, None)  # `filled` never names rows without a date
        for m in months:
            if m is not None and m not in filled:
                self._empty_month(name, m)

    def month_versions(self, name: str) -> tuple[dict[dt.date | None, int], int]:
        """When each month written here was last written, and when the source of all others was, in milliseconds."""
        path = self.path(name) if self.has(name) else source_path(self.spark, self.source_dir, name)
        below = source_below(self.spark, path) if self.has(name) else None

        def written(path: str) -> int:
            files, hpath = on_file_system(self.spark, path)
            return max([files.getFileStatus(hpath).getModificationTime(), *[s.getModificationTime() for s in files.listStatus(hpath)]])

        months = written_months(self.spark, path) if self.has(name) else []
        versions = {m: written(f"{path}/{MONTH}={NO_MONTH if m is None else m.isoformat()}") for m in months}
        rest = source_path(self.spark, below, name) if below else path
        return versions, 0 if self.has(name) and not below else written(rest)

    def _empty_month(self, name: str, month: dt.date | None) -> None:
        """Leave a month of a monthly table without rows; only one that has files needs a Spark job."""
        path = f"{self.path(name)}/{MONTH}={NO_MONTH if month is None else month.isoformat()}"
        files, hpath = on_file_system(self.spark, path)
        if not files.exists(hpath):
            files.mkdirs(hpath)  # the folder alone says that this month is not the source's any more
        elif len(files.listStatus(hpath)):
            self.spark.createDataFrame([], schemas.TABLES[name]).write.mode("overwrite").parquet(path)


def month_starts(start: dt.date, end: dt.date) -> list[dt.date]:
    """First days of every month that the inclusive range [start, end] touches."""
    out = []
    m = dt.date(start.year, start.month, 1)
    while m <= end:
        out.append(m)
        m = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    return out


def month_end(m: dt.date) -> dt.date:
    nxt = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def month_runs(months: list[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """First and last day of each run of neighbouring months; `months` holds ascending first days."""
    runs: list[tuple[dt.date, dt.date]] = []
    for month in months:
        joins = runs and runs[-1][1] + dt.timedelta(days=1) == month
        first = runs.pop()[0] if joins else month
        runs.append((first, month_end(month)))
    return runs


def parse_month(value) -> dt.date:
    """``2024-06``, ``2024-06-01`` or a date -> first day of that month."""
    if isinstance(value, (dt.date, dt.datetime)):
        return dt.date(value.year, value.month, 1)
    text = str(value)
    y, m = text[:7].split("-")
    return dt.date(int(y), int(m), 1)
