"""Streaming jobs over staged raw orders and the mart.

Each job reads its input as a stream of Parquet files with a fixed schema, keeps progress in
a checkpoint next to its sinks, and is started with ``trigger(availableNow=True)``: it
consumes whatever has arrived and stops, and the next run continues from the checkpoint.
A `StreamRun` (warehouse + input folder) identifies one stream; running it again resumes it.
"""

from __future__ import annotations

import dataclasses
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart import schemas
from ordermart.functions import rules
from ordermart.operators import cleanse, dimensions, mart, quality, sessions
from ordermart.operators.keys import number_within
from ordermart.operators.reports import arrival_lag
from ordermart.plans.cleaning import over_long
from ordermart.sources.tables import Warehouse, in_months, is_folder, is_written, source_below, source_path, written_months
from ordermart.streaming import sinks

STAGED = schemas.RAW_ORDERS
REJECTS = T.StructType(schemas.RAW_ORDERS.fields + [T.StructField("reason", T.StringType(), True)])
CLEAN_STATE = T.StructType([T.StructField("ingest_seq", T.LongType(), True)] + schemas.CLEAN_ORDERS.fields)
ROUTED = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType(), True),
        T.StructField("order_id", T.LongType(), True),
        T.StructField("order_date", T.DateType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
        T.StructField("lag_days_seen", T.IntegerType(), True),
        T.StructField("late", T.BooleanType(), True),
    ]
)


@dataclasses.dataclass
class StreamRun:
    """Where a stream reads (folder + file name pattern) and where it keeps sinks and progress."""

    warehouse: Warehouse
    input_dir: str
    file_glob: str | None = "raw_orders.parquet"
    max_files_per_trigger: int | None = None

    def checkpoint(self, name: str) -> str:
        return self.warehouse.path(f"_checkpoints/{name}")

    def sink(self, name: str) -> str:
        return self.warehouse.path(name)

    def files(self, name: str) -> tuple[str, str | None]:
        """Folder and pattern of a table's files: the table's own folder where it has several."""
        if self.file_glob != "raw_orders.parquet":
            return self.input_dir, self.file_glob
        path = source_path(self.warehouse.spark, self.input_dir, name)
        return (path, None) if is_folder(self.warehouse.spark, path) else (self.input_dir, f"{name}.parquet")

    def raw(self) -> DataFrame:
        return sinks.raw_stream(self.warehouse.spark, *self.files("raw_orders"), self.max_files_per_trigger)

    def mart(self) -> DataFrame:
        spark = self.warehouse.spark
        folder, glob = self.files("mart_orders")
        rows = sinks.read_stream(spark, folder, schemas.MART_ORDERS, glob, self.max_files_per_trigger)
        below = source_below(spark, folder)
        if below is None:
            return rows
        rest = dataclasses.replace(self, input_dir=below).mart()
        return rows.unionByName(rest.where(~in_months("order_date", written_months(spark, folder))))


def _run(spark, source_dir, warehouse, label, stream_input=None) -> StreamRun:
    if isinstance(stream_input, StreamRun):
        return stream_input
    return StreamRun(Warehouse.resolve(spark, source_dir, warehouse, label), source_dir)


def _start(df: DataFrame, run: StreamRun, name: str, handler=None, mode: str = "append"):
    w = df.writeStream.option("checkpointLocation", run.checkpoint(name)).outputMode(mode).trigger(availableNow=True)
    if handler is not None:
        w = w.foreachBatch(handler)
    sinks.run_available(w.start())


# ------------------------------------------------------------------ staging


def run_stage(run: StreamRun) -> None:
    """Stage what has arrived; `raw_orders_stream_batches` gets the rows and seconds of each batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        started = time.monotonic()
        flagged = batch.withColumn("_long", over_long()).persist()
        try:
            sinks.write_batch(flagged.where(~F.col("_long")).drop("_long"), run.sink("raw_orders_stream"), batch_id)
            sinks.write_batch(flagged.where("_long").drop("_long"), run.sink("raw_orders_stream_quarantine"), batch_id)
            measured = [(flagged.count(), time.monotonic() - started)]
            sinks.write_batch(batch.sparkSession.createDataFrame(measured, "rows_read bigint, seconds double"), run.sink("raw_orders_stream_batches"), batch_id)
        finally:
            flagged.unpersist()

    _start(run.raw(), run, "stage", handle)


def stream_stage_raw_orders(spark: SparkSession, source_dir: str, warehouse=None, stream_input=None) -> DataFrame:
    """Stage raw files as they arrive (over-long rows to quarantine); returns the staged rows."""
    run = _run(spark, source_dir, warehouse, "stream_stage_raw_orders", stream_input)
    run_stage(run)
    return sinks.read_batches(spark, run.sink("raw_orders_stream"), STAGED).drop("batch_id")


# ------------------------------------------------------------------ cleaning


def lowest_seq(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The row of each order id with the lowest `ingest_seq`, the first of `columns`."""
    content = [c for c in columns if c != "order_id"]
    return rows.groupBy("order_id").agg(F.min(F.struct(*content)).alias("b")).select("order_id", "b.*")


def run_clean(run: StreamRun) -> None:
    """Keep the lowest-ingest_seq valid row per order id in Spark's state store; rejects to a sink.

    The aggregate ``min(struct(ingest_seq, ...))`` is updated per micro-batch in update mode,
    so a lower ingest_seq that arrives later replaces the kept row.
    """
    parsed = cleanse.parsed_raw(run.raw())
    rejects = parsed.where(F.col("reason").isNotNull()).select(*schemas.RAW_ORDERS.fieldNames(), "reason")
    _start(rejects, run, "clean_rejects", lambda b, i: sinks.write_batch(b, run.sink("stream_rejects"), i))
    valid = parsed.where(F.col("reason").isNull()).select(*rules.typed_columns())
    best = lowest_seq(valid, CLEAN_STATE.fieldNames())
    _start(best, run, "clean_state", lambda b, i: sinks.write_batch(b, run.sink("stream_clean_changes"), i), "update")


def stream_clean_orders(spark: SparkSession, source_dir: str, warehouse=None, stream_input=None) -> DataFrame:
    """Clean orders continuously; returns one row per order id (its first valid row)."""
    run = _run(spark, source_dir, warehouse, "stream_clean_orders", stream_input)
    run_clean(run)
    changes = sinks.read_batches(spark, run.sink("stream_clean_changes"), CLEAN_STATE)
    return sinks.latest_per_key(changes, ["order_id"]).select(*schemas.CLEAN_COLUMNS)


# ------------------------------------------------------------------ routing


def run_route(run: StreamRun, lag_days: int) -> None:
    v = cleanse.valid_orders_with(run.raw(), "loaded_at")
    routed = v.select(
        "ingest_seq", "order_id", "order_date", "loaded_at",
        arrival_lag().cast("int").alias("lag_days_seen"),
    ).withColumn("late", F.col("lag_days_seen") > F.lit(lag_days))

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        try:
            sinks.write_batch(b.where("late"), run.sink("orders_late"), batch_id)
            sinks.write_batch(b.where("not late"), run.sink("orders_on_time"), batch_id)
        finally:
            b.unpersist()

    _start(routed, run, "route", handle)


def stream_route_late_orders(spark: SparkSession, source_dir: str, lag_days: int = 30, warehouse=None, stream_input=None) -> DataFrame:
    """Route valid streamed rows to late and on-time sinks; returns both, flagged."""
    run = _run(spark, source_dir, warehouse, "stream_route_late_orders", stream_input)
    run_route(run, lag_days)
    late = sinks.read_batches(spark, run.sink("orders_late"), ROUTED)
    on_time = sinks.read_batches(spark, run.sink("orders_on_time"), ROUTED)
    return late.unionByName(on_time).drop("batch_id")


# ------------------------------------------------------------------ running counts

DAILY_STATE = "order_date date, order_id bigint, n bigint, amount decimal(20,2)"


def run_daily(run: StreamRun) -> None:
    """Per (order_date, order_id) counts in the state store; no watermark, so late rows count."""
    v = cleanse.valid_orders(run.raw())
    per_key = v.groupBy("order_date", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").cast("decimal(20,2)").alias("amount")
    )
    _start(per_key, run, "daily", lambda b, i: sinks.write_batch(b, run.sink("stream_daily_changes"), i), "update")


def stream_daily_valid_counts(spark: SparkSession, source_dir: str, warehouse=None, stream_input=None) -> DataFrame:
    """Running per-date valid rows, distinct orders and exact amounts."""
    run = _run(spark, source_dir, warehouse, "stream_daily_valid_counts", stream_input)
    run_daily(run)
    state = T.StructType.fromDDL(DAILY_STATE)
    latest = sinks.latest_per_key(sinks.read_batches(spark, run.sink("stream_daily_changes"), state), ["order_date", "order_id"])
    return latest.groupBy("order_date").agg(
        F.sum("n").cast("long").alias("valid_rows"),
        F.count(F.lit(1)).alias("distinct_orders"),
        F.sum("amount").cast("decimal(20,2)").alias("amount"),
    )


DQ_STATE = "order_month date, order_id bigint, n bigint, incomplete bigint, invalid_status bigint, inaccurate bigint, cancelled_nonzero bigint"


def run_dq_counts(run: StreamRun) -> None:
    rows = run.mart().where(F.col("order_date").isNotNull()).withColumn("order_month", F.trunc("order_date", "month"))
    flags = [c for c in quality.CHECKS if c.flag is not None]
    per_key = rows.groupBy("order_month", "order_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(c.flag()).cast("long").alias(c.key) for c in flags]
    )
    _start(per_key, run, "dq_counts", lambda b, i: sinks.write_batch(b, run.sink("stream_dq_changes"), i), "update")


def stream_dq_counts(spark: SparkSession, source_dir: str, warehouse=None, stream_input=None) -> DataFrame:
    """Running quality-violation counts per order month over streamed mart rows."""
    run = _run(spark, source_dir, warehouse, "stream_dq_counts", stream_input)
    run_dq_counts(run)
    state = T.StructType.fromDDL(DQ_STATE)
    latest = sinks.latest_per_key(sinks.read_batches(spark, run.sink("stream_dq_changes"), state), ["order_month", "order_id"])
    return latest.groupBy("order_month").agg(
        F.sum("n").cast("long").alias("rows_count"),
        F.count_if(F.col("n") > 1).cast("long").alias("duplicate_keys"),
        F.sum("incomplete").cast("long").alias("incomplete"),
        F.sum("invalid_status").cast("long").alias("invalid_status"),
        F.sum("inaccurate").cast("long").alias("inaccurate"),
        F.sum("cancelled_nonzero").cast("long").alias("cancelled_nonzero"),
    )


# ------------------------------------------------------------------ dictionaries


def add_members(wh: Warehouse, batch: DataFrame) -> None:
    """Append a micro-batch's unseen values, numbered by first appearance (lowest ingest_seq).

    A replayed batch finds its values already present and adds nothing.
    """
    valid = cleanse.valid_orders(batch)
    pairs = []
    for dim in dimensions.ALL_DIMS:
        value = F.col(dim).cast("string") if dim == "quantity" else F.col(dim)
        pairs.append(F.struct(F.lit(dim).alias("dim"), value.alias("name")))
    seen = (
        valid.select("ingest_seq", F.explode(F.array(*pairs)).alias("p"))
        .groupBy("p.dim", "p.name")
        .agg(F.min("ingest_seq").alias("first_seq"))
    )
    members = wh.read("known_members")
    new = seen.join(members.select("dim", "name"), ["dim", "name"], "left_anti")
    if not new.take(1):
        return
    numbered = number_within(new, "dim", ["first_seq", "name"], "rank")
    top = members.groupBy("dim").agg(F.max("id").alias("top"))
    rows = numbered.join(F.broadcast(top), "dim", "left").select(
        "dim", (F.coalesce("top", F.lit(0)) + F.col("rank")).cast("int").alias("id"), "name"
    )
    wh.append("known_members", rows, count=False)


def run_members(run: StreamRun) -> None:
    _start(run.raw(), run, "members", lambda batch, batch_id: add_members(run.warehouse, batch))


def stream_dictionary_members(spark: SparkSession, source_dir: str, warehouse=None, stream_input=None) -> DataFrame:
    """Grow the dictionaries from streamed valid orders; returns every member afterwards."""
    run = _run(spark, source_dir, warehouse, "stream_dictionary_members", stream_input)
    run_members(run)
    return run.warehouse.read("known_members")


# ------------------------------------------------------------------ mart

MART_ROWS = T.StructType([T.StructField("ingest_seq", T.LongType(), True)] + schemas.MART_ORDERS.fields)


def run_mart(run: StreamRun) -> None:
    """Give each micro-batch's orders their ids, after adding the dictionary members they use.

    A batch adds one row for each of its order ids and replaces its own rows when it is replayed.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        raw = batch.persist()
        try:
            add_members(run.warehouse, raw)
            parsed = cleanse.parsed_raw(raw)
            rejects = parsed.where(F.col("reason").isNotNull()).select(*schemas.RAW_ORDERS.fieldNames(), "reason")
            sinks.write_batch(rejects, run.sink("mart_stream_rejects"), batch_id)
            orders = lowest_seq(cleanse.valid_orders(raw), CLEAN_STATE.fieldNames())
            rows = mart.attach_ids(orders, run.warehouse.read("known_members"), also=("ingest_seq",))
            sinks.write_batch(rows, run.sink("mart_stream"), batch_id)
        finally:
            raw.unpersist()

    _start(run.raw(), run, "mart", handle)


def changed_orders(streamed: DataFrame, since: int, upto: int) -> DataFrame:
    """Order ids whose row differs after batch `upto` from that after batch `since`: `order_id`, `before`, `now`."""
    row = F.struct(*[c for c in MART_ROWS.fieldNames() if c != "order_id"])
    touched = streamed.where(F.col("batch_id").between(since + 1, upto)).select("order_id").distinct()
    versions = streamed.where(F.col("batch_id") <= upto).join(touched, "order_id", "left_semi")
    both = versions.groupBy("order_id").agg(F.min(F.when(F.col("batch_id") <= since, row)).alias("before"), F.min(row).alias("now"))
    return both.where(~F.col("before").eqNullSafe(F.col("now")))


def move_into_mart(run: StreamRun, since: int, upto: int, prepared: bool) -> None:
    """Put the orders of the batches after `since`, up to `upto`, into the months of `mart_orders` that they touch."""
    wh = run.warehouse
    changes = changed_orders(sinks.read_batches(wh.spark, run.sink("mart_stream"), MART_ROWS), since, upto).persist()
    try:
        dates = F.explode(F.array("before.order_date", "now.order_date")).alias("order_date")
        months = [r["m"] for r in changes.select(dates).select(F.trunc("order_date", "month").alias("m")).distinct().collect() if r["m"]]
        if months and not prepared:
            rows = wh.read("mart_orders", months=months).select(*schemas.MART_COLUMNS)
            replaced = changes.where("before IS NOT NULL").select("order_id", "before.*").select(*schemas.MART_COLUMNS)
            if not replaced.isEmpty():
                rows = rows.exceptAll(replaced)  # one row for each, whatever else has its values
            rows = rows.unionByName(changes.select("order_id", "now.*").select(*schemas.MART_COLUMNS))
            rows.withColumn("upto", F.lit(upto).cast("long")).write.mode("overwrite").parquet(run.sink("mart_stream_months"))
        if months:
            wh.replace_months("mart_orders", wh.spark.read.parquet(run.sink("mart_stream_months")).drop("upto"), months)
        sinks.write_batch(wh.spark.createDataFrame([(len(months),)], "months int"), run.sink("mart_stream_loaded"), upto)
    finally:
        changes.unpersist()


def add_streamed_orders(run: StreamRun) -> None:
    """Bring `mart_orders` up to date with the streamed orders that it doesn't hold yet.

    The months' new contents are written aside first.  Where a run stopped after that, the next one moves the
    same contents into place again, so no order is lost or repeated.  Other jobs must not write these months
    between such a stop and the next run.
    """
    spark = run.warehouse.spark
    newest = lambda name: sinks.read_batches(spark, run.sink(name), T.StructType()).agg(F.max("batch_id")).first()[0]
    loaded = newest("mart_stream_loaded")
    loaded = -1 if loaded is None else loaded
    months = run.sink("mart_stream_months")
    prepared = spark.read.parquet(months).agg(F.max("upto")).first()[0] if is_written(spark, months) else None
    for upto in (prepared, newest("mart_stream")):
        if upto is not None and upto > loaded:
            move_into_mart(run, loaded, upto, upto == prepared)
            loaded = upto


def stream_refresh_mart(spark: SparkSession, source_dir: str, warehouse=None, stream_input=None) -> DataFrame:
    """Keep the mart current from the raw stream; returns the row of each order id that the stream put into it.

    Of an order's valid rows the one with the lowest ingest_seq counts, whenever it arrives; it replaces the one
    that the stream put there before.  Rows that the mart got otherwise stay, also those of the same order.
    """
    run = _run(spark, source_dir, warehouse, "stream_refresh_mart", stream_input)
    run_mart(run)
    add_streamed_orders(run)
    return lowest_seq(sinks.read_batches(spark, run.sink("mart_stream"), MART_ROWS), MART_ROWS.fieldNames()).select(*schemas.MART_COLUMNS)


# ------------------------------------------------------------------ bounded dedupe


ARRIVAL = T.StructType([T.StructField("order_id", T.LongType(), True), T.StructField("loaded_at", T.TimestampType(), True)])


def unrepeated(batch: DataFrame, recent: DataFrame, delay: str) -> DataFrame:
    """Rows of `batch` that repeat no order id which arrived up to `delay` before them.

    `recent` holds the latest arrival of order ids in earlier batches.  A row that arrived before it,
    but is only seen now, repeats it if the two are no more than `delay` apart.
    """
    rows = batch.withColumn("_seen", F.lit(False)).unionByName(recent.withColumn("_seen", F.lit(True)), allowMissingColumns=True)
    arrival = Window.partitionBy("order_id").orderBy("loaded_at", F.desc("_seen"), "ingest_seq")
    span = F.expr(f"INTERVAL {delay}")
    after_other = F.col("loaded_at") <= F.lag("loaded_at").over(arrival) + span
    seen = F.max(F.when(F.col("_seen"), F.col("loaded_at"))).over(Window.partitionBy("order_id"))
    near_seen = seen.between(F.col("loaded_at"), F.col("loaded_at") + span)
    repeat = F.coalesce(after_other, F.lit(False)) | F.coalesce(near_seen, F.lit(False))
    return rows.withColumn("_repeat", repeat).where("NOT _repeat AND NOT _seen").select(*batch.columns)


def run_dedupe(run: StreamRun, delay: str) -> None:
    """Each batch leaves the latest arrivals of the last `delay` to the next; older ones are forgotten."""
    spark = run.warehouse.spark

    def handle(batch: DataFrame, batch_id: int) -> None:
        recent = sinks.read_batches(spark, run.sink("_recent_arrivals"), ARRIVAL).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        sinks.write_batch(unrepeated(batch, recent, delay), run.sink("orders_deduped"), batch_id)
        arrivals = batch.select("order_id", "loaded_at").unionByName(recent)
        newest = arrivals.agg(F.max("loaded_at")).first()[0]
        latest = arrivals.groupBy("order_id").agg(F.max("loaded_at").alias("loaded_at"))
        remembered = latest.where(F.col("loaded_at") >= F.lit(newest) - F.expr(f"INTERVAL {delay}"))
        sinks.write_batch(remembered, run.sink("_recent_arrivals"), batch_id)

    _start(cleanse.valid_orders_with(run.raw(), "loaded_at"), run, "dedupe", handle)


def stream_dedupe_watermarked(
    spark: SparkSession, source_dir: str, delay: str = "1 day", warehouse=None, stream_input=None
) -> DataFrame:
    """Drop repeats of an order id that arrive within `delay` of each other (bounded state).

    Only order ids that arrived within `delay` of the newest row are remembered, so state follows
    the arrival rate, not the history.  Rows that are seen late are never dropped for that alone; a
    repeat further than `delay` from the copy before it stays.
    """
    run = _run(spark, source_dir, warehouse, "stream_dedupe_watermarked", stream_input)
    run_dedupe(run, delay)
    schema = T.StructType(CLEAN_STATE.fields + [T.StructField("loaded_at", T.TimestampType(), True)])
    return sinks.read_batches(spark, run.sink("orders_deduped"), schema).drop("batch_id")


# ------------------------------------------------------------------ sessions

SESSIONS = T.StructType().add("customer_id", "string").add("start", "long").add("end", "long").add("row_count", "long")
CLOCK = T.StructType().add("latest", "long")


def run_sessions(run: StreamRun, gap: int, lateness: int) -> None:
    """Continue customers' sessions; `gap` and `lateness` are microseconds.

    A session is closed, and never read again, once it ended so long ago that any row that could still join
    it would be late.  Open ones, and the latest time so far, are handed from each batch to the next.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clock = sinks.read_batches(spark, run.sink("session_clock"), CLOCK).where(F.col("batch_id") < batch_id).orderBy(F.desc("batch_id")).first()
        rows = sessions.with_lateness(batch, lateness, clock and clock["latest"]).persist()
        try:
            latest = rows.agg(F.max("time")).first()[0]
            if latest is None:
                return
            latest = max(latest, clock["latest"]) if clock else latest
            parts = sessions.pieces(rows.where("NOT late"), gap)
            if clock:
                left = sinks.read_batches(spark, run.sink("sessions_open"), SESSIONS).where(F.col("batch_id") == clock["batch_id"]).drop("batch_id")
                parts = parts.unionByName(left)
            found = sessions.joined(parts, gap).persist()
            closed = F.col("end") + gap < latest - lateness
            sinks.write_batch(rows.where("late").select(*schemas.RAW_ORDERS.fieldNames()), run.sink("session_late_rows"), batch_id)
            sinks.write_batch(found.where(closed), run.sink("sessions_closed"), batch_id)
            sinks.write_batch(found.where(~closed), run.sink("sessions_open"), batch_id)
            # written last: a batch without it is done again from the state before it
            sinks.write_batch(spark.createDataFrame([(latest,)], CLOCK), run.sink("session_clock"), batch_id)
            found.unpersist()
        finally:
            rows.unpersist()

    _start(run.raw(), run, "sessions", handle)


def stream_customer_sessions(
    spark: SparkSession, source_dir: str, gap_seconds: int = 3600, lateness_seconds: int = 86400, warehouse=None, stream_input=None
) -> DataFrame:
    """Group each customer's arriving rows into sessions with pauses of at most `gap_seconds`; returns all sessions.

    Rows that arrive more than `lateness_seconds` behind an earlier row go to `session_late_rows` instead.
    """
    run = _run(spark, source_dir, warehouse, "stream_customer_sessions", stream_input)
    run_sessions(run, gap_seconds * 1_000_000, lateness_seconds * 1_000_000)
    still_open = sinks.read_batches(spark, run.sink("sessions_open"), SESSIONS)
    last = still_open.where(F.col("batch_id") == (sinks.read_batches(spark, run.sink("session_clock"), CLOCK).agg(F.max("batch_id")).first()[0] or 0))
    every = sinks.read_batches(spark, run.sink("sessions_closed"), SESSIONS).unionByName(last)
    return every.select("customer_id", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("end").alias("session_end"), "row_count")
