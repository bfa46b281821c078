"""Profiles, reconciliations and summaries of the raw, clean and mart tables.

Each report is one aggregation plan (partial aggregation before every shuffle).  Where a
report needs a per-key figure and a per-group figure, it aggregates twice rather than
collecting groups, so no key - however hot - is ever gathered into one list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions import rules
from ordermart.functions.time import month_start, utc_date
from ordermart.operators.cleanse import parsed_raw, valid_orders, valid_orders_with


def _stack(row_aggs: DataFrame, items: list[tuple[str, dict]]) -> DataFrame:
    """Turn one wide aggregate row into one row per item (`items`: name -> field columns)."""
    return row_aggs.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("item"), *[c.alias(k) for k, c in f.items()]) for n, f in items])).alias("s")
    ).select("s.*")


def max_length_report(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Per table and checked column: limit, values over it and the longest length (code points)."""
    out = None
    for table, df, limits in [
        ("raw_orders", raw, {c: schemas.RAW_TEXT_LIMIT for c in schemas.RAW_TEXT_COLUMNS}),
        ("order_history", clean, schemas.CLEAN_TEXT_LIMITS),
    ]:
        aggs = []
        for c, lim in limits.items():
            aggs += [F.count_if(F.length(c) > lim).alias(f"o_{c}"), F.coalesce(F.max(F.length(c)), F.lit(0)).alias(f"m_{c}")]
        wide = df.agg(*aggs)
        part = _stack(
            wide,
            [
                (c, {"limit_chars": F.lit(lim), "over_limit": F.col(f"o_{c}").cast("long"), "max_length": F.col(f"m_{c}").cast("int")})
                for c, lim in limits.items()
            ],
        ).select(F.lit(table).alias("table_name"), F.col("item").alias("column_name"), F.col("limit_chars").cast("int"), "over_limit", "max_length")
        out = part if out is None else out.unionByName(part)
    return out


def _supplied_total_mismatch(text: str, total: str):
    """A supplied total text that is missing, malformed, or not exactly the recomputed total."""
    t = F.col(text)
    stripped = F.regexp_replace(F.regexp_replace(t, r"(\.[0-9]*?)0+\z", "$1"), r"\.\z", "")
    decimals = F.length(F.regexp_extract(stripped, r"\.([0-9]*)\z", 1))
    value = stripped.try_cast("decimal(38,2)")
    exact = t.rlike(rules.SIGNED_DECIMAL_FORM) & (decimals <= 2) & value.isNotNull() & (value == F.col(total))
    return ~F.coalesce(exact, F.lit(False))


def raw_total_mismatches(raw: DataFrame) -> DataFrame:
    """Per order month: valid rows and those whose supplied total is not quantity × price."""
    v = valid_orders_with(raw, "total_amount")
    return v.groupBy(month_start(F.col("order_date")).alias("order_month")).agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.count_if(_supplied_total_mismatch("raw_total_amount", "total_amount")).alias("mismatched_rows"),
    )


def raw_duplicate_order_ids(raw: DataFrame) -> DataFrame:
    """Parsed order ids on two or more raw rows, whatever the prefix, with first/last arrival."""
    ids = raw.select(rules.parse_order_id(F.col("order_id")).alias("order_id"), "ingest_seq").where(F.col("order_id").isNotNull())
    return (
        ids.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("ingest_seq").alias("first_ingest_seq"),
            F.max("ingest_seq").alias("last_ingest_seq"),
        )
        .where(F.col("row_count") > 1)
    )


def raw_conflicting_order_versions(raw: DataFrame) -> DataFrame:
    """Order ids whose valid raw rows differ in typed content (two or more versions)."""
    v = valid_orders(raw)
    content = [c for c in schemas.CLEAN_COLUMNS if c != "order_id"]
    per_version = v.groupBy("order_id", *content).agg(F.count(F.lit(1)).alias("n"), F.min("ingest_seq").alias("first"))
    return (
        per_version.groupBy("order_id")
        .agg(F.sum("n").cast("long").alias("row_count"), F.count(F.lit(1)).alias("versions"), F.min("first").alias("winner_seq"))
        .where(F.col("versions") > 1)
    )


def raw_defect_profile(raw: DataFrame) -> DataFrame:
    """Per raw text column: NULL, blank and over-long rows and exact distinct values.

    One scan: rows are exploded to (column, value) pairs and counted per distinct pair with
    map-side combining; a second, tiny aggregate folds the pairs per column.
    """
    pairs = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in schemas.RAW_TEXT_COLUMNS])).alias("p")
    ).select("p.*")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    return per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_rows"),
        F.coalesce(F.sum(F.when(v.isNotNull() & (F.trim(v) == ""), F.col("n"))), F.lit(0)).cast("long").alias("blank_rows"),
        F.coalesce(F.sum(F.when(F.length(v) > schemas.RAW_TEXT_LIMIT, F.col("n"))), F.lit(0)).cast("long").alias("over_100"),
        F.count(v).cast("long").alias("distinct_values"),
    )


def clean_yield_by_load_day(raw: DataFrame) -> DataFrame:
    """Per UTC arrival day: staged rows, valid rows, and valid rows that win their order id."""
    p = parsed_raw(raw).withColumn("load_day", utc_date(F.col("loaded_at")))
    per_day = p.groupBy("load_day").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(F.col("reason").isNull()).alias("valid_rows")
    )
    winners = (
        p.where(F.col("reason").isNull())
        .groupBy("_order_id")
        .agg(F.min_by("load_day", "ingest_seq").alias("load_day"))
        .groupBy("load_day")
        .agg(F.count(F.lit(1)).alias("kept_rows"))
    )
    return per_day.join(winners, "load_day", "left").select(
        "load_day",
        F.col("raw_rows").cast("long"),
        F.col("valid_rows").cast("long"),
        F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows"),
    )


def arrival_lag(order_date: str = "order_date", loaded_at: str = "loaded_at"):
    """Days from the order date to the UTC arrival date (negative if dated after arrival)."""
    return F.datediff(utc_date(F.col(loaded_at)), F.col(order_date))


def late_arrivals_by_month(raw: DataFrame, lag_days: int = 30) -> DataFrame:
    """Per order month: valid rows, rows staged more than `lag_days` late, and the largest lag."""
    v = valid_orders_with(raw, "loaded_at").withColumn("lag", arrival_lag())
    return v.groupBy(month_start(F.col("order_date")).alias("order_month")).agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.count_if(F.col("lag") > lag_days).alias("late_rows"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )


def periods_to_reload(raw: DataFrame, last_load_ts) -> DataFrame:
    """Months holding valid rows that arrived after `last_load_ts`, with their arrival span."""
    v = valid_orders_with(raw, "loaded_at").where(F.col("loaded_at") > F.lit(last_load_ts).cast("timestamp"))
    m = month_start(F.col("order_date"))
    return v.groupBy(m.alias("period_start")).agg(
        F.count(F.lit(1)).alias("new_rows"),
        F.min("loaded_at").alias("first_arrival"),
        F.max("loaded_at").alias("last_arrival"),
    ).select("period_start", F.last_day("period_start").alias("period_end"), "new_rows", "first_arrival", "last_arrival")


def duplicate_ids(table: DataFrame, columns: list[str]) -> DataFrame:
    """Order ids on two or more rows: rows, distinct dates and surplus exact copies."""
    per_row = table.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("order_id")
        .agg(
            F.sum("n").cast("long").alias("row_count"),
            F.count_distinct("order_date").alias("distinct_dates"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .where(F.col("row_count") > 1)
        .select("order_id", "row_count", "distinct_dates", (F.col("row_count") - F.col("distinct_rows")).alias("identical_rows"))
    )


def double_loaded_days(mart: DataFrame) -> DataFrame:
    """Order dates whose mart rows contain exact repeats, with rows and distinct rows."""
    per_row = mart.where(F.col("order_date").isNotNull()).groupBy(*schemas.MART_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("order_date")
        .agg(F.sum("n").cast("long").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") > F.col("distinct_rows"))
    )


def reconcile(clean: DataFrame, mart: DataFrame, start, end) -> DataFrame:
    """Order ids whose row counts in the period differ between the clean table and the mart.

    Both sides are tagged and unioned, so one aggregate (one shuffle) compares them.
    """
    s, e = rules.as_date(start), rules.as_date(end)

    def side(df, c, m):
        return df.where(F.col("order_date").between(F.lit(s), F.lit(e)) & F.col("order_id").isNotNull()).select(
            "order_id", F.lit(c).alias("c"), F.lit(m).alias("m")
        )

    both = side(clean, 1, 0).unionByName(side(mart, 0, 1))
    return (
        both.groupBy("order_id")
        .agg(F.sum("c").cast("long").alias("clean_rows"), F.sum("m").cast("long").alias("mart_rows"))
        .where(F.col("clean_rows") != F.col("mart_rows"))
    )


def missing_days(spark: SparkSession, mart: DataFrame, start, end) -> DataFrame:
    """Calendar days of the inclusive span on which the mart holds no row."""
    s, e = rules.as_date(start), rules.as_date(end)
    n = (e - s).days + 1
    days = spark.range(0, max(n, 0)).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias("order_date"))
    present = mart.where(F.col("order_date").between(F.lit(s), F.lit(e))).select("order_date").distinct()
    return days.join(present, "order_date", "left_anti")


def monthly_summary(mart: DataFrame) -> DataFrame:
    """Per (order month, category) as stored: rows, distinct orders, units and exact amount."""
    return (
        mart.where(F.col("order_date").isNotNull())
        .groupBy(month_start(F.col("order_date")).alias("order_month"), "product_category")
        .agg(
            F.count(F.lit(1)).alias("rows_count"),
            F.count_distinct("order_id").alias("distinct_orders"),
            F.sum("quantity").cast("long").alias("units"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("amount"),
        )
    )


def top_customers(mart: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the most distinct orders (ties by customer_id), ranked 1..k."""
    per = (
        mart.where(rules.not_blank(F.col("customer_id")))
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("amount"),
        )
    )
    top = per.orderBy(F.col("orders").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("orders").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", F.col("orders").cast("long"), "amount")


def order_id_prefixes(raw: DataFrame) -> DataFrame:
    """Per order-id prefix (first three characters): rows, parsable ids and valid rows."""
    p = parsed_raw(raw)
    return p.groupBy(F.left(F.col("order_id"), F.lit(3)).alias("prefix")).agg(
        F.count(F.lit(1)).alias("rows_count"),
        F.count_if(F.col("_order_id").isNotNull()).alias("parsable_rows"),
        F.count_if(F.col("reason").isNull()).alias("valid_rows"),
    )


def as_of(value) -> dt.datetime:
    """A timestamp parameter as an aware UTC datetime (naive values are taken as UTC)."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    v = dt.datetime.fromisoformat(str(value))
    return v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)
