"""Validate, type and deduplicate staged raw orders.

The cleaning plan is ``scan -> filter -> project -> top-1 per order id``.  The top-1 is a
``row_number() == 1`` window, which Spark plans as a partial `WindowGroupLimit` before the
shuffle and a final one after it: every map task forwards at most one row per order id, so
even an order id repeated on a third of all rows costs one row per task in the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions import rules


def parsed_raw(raw: DataFrame, blank_is_missing: bool = True) -> DataFrame:
    """Raw rows with their typed values and ``reason`` (NULL when the row is valid)."""
    return rules.with_parsed(raw).withColumn("reason", rules.reject_reason(blank_is_missing))


def valid_orders(raw: DataFrame, blank_is_missing: bool = True) -> DataFrame:
    """Every raw row that passes all rules, typed, with its ``ingest_seq``; no deduplication.

    With ``blank_is_missing=False`` (the full-refresh rules) required columns need only be
    non-NULL, so blank or space-only values pass unchanged.
    """
    return parsed_raw(raw, blank_is_missing).where(F.col("reason").isNull()).select(*rules.typed_columns())


def valid_orders_with(raw: DataFrame, *extra: str, blank_is_missing: bool = True) -> DataFrame:
    """`valid_orders` plus raw columns named in `extra`, kept as read.

    A raw text column whose name the typed output already uses comes out as ``raw_<name>``
    (``total_amount`` -> ``raw_total_amount``); others (``loaded_at``) keep their name.
    """
    p = parsed_raw(raw, blank_is_missing).where(F.col("reason").isNull())
    kept = []
    for c in extra:
        kept.append(F.col(c).alias(f"raw_{c}") if c in schemas.RAW_TEXT_COLUMNS else F.col(c))
    return p.select(*rules.typed_columns(), *kept)


def rejected_orders(raw: DataFrame) -> DataFrame:
    """Every raw row that breaks a rule: all raw columns plus the first broken rule."""
    return parsed_raw(raw).where(F.col("reason").isNotNull()).select(*raw.columns, "reason")


def keep_first(rows: DataFrame, key: str = "order_id", order: str = "ingest_seq") -> DataFrame:
    """Keep, for each `key`, the row with the lowest `order` value (drops the `order` column)."""
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", order)


def in_period(raw: DataFrame, start, end) -> DataFrame:
    """Raw rows whose date text lies in the inclusive period (pushed to the scan)."""
    return raw.where(rules.date_text_between(F.col("order_date"), rules.as_date(start), rules.as_date(end)))


def clean_period_rows(raw: DataFrame, start, end) -> DataFrame:
    """New clean rows of a period load: first valid row of each order id dated in the period.

    Invalid and out-of-period rows never win.  An empty or reversed period gives no rows.
    """
    return keep_first(valid_orders(in_period(raw, start, end)))


def clean_full_rows(raw: DataFrame) -> DataFrame:
    """Clean rows of a full rebuild: first row of each order id passing the non-NULL rules."""
    return keep_first(valid_orders(raw, blank_is_missing=False))


def repair_typos(raw: DataFrame) -> DataFrame:
    """Raw rows without white space around their parsed values, and with mistyped categories mended.

    A category one inserted, deleted or replaced character away from an allowed one becomes it.
    """
    for name in ("order_id", "order_date", "quantity", "price", "product_category"):
        raw = raw.withColumn(name, rules.strip_space(F.col(name)))
    category = F.col("product_category")
    near = [F.when(F.levenshtein(category, F.lit(allowed)) == 1, F.lit(allowed)) for allowed in schemas.ALLOWED_CATEGORIES]
    mended = F.when(category.isin(*schemas.ALLOWED_CATEGORIES), category).otherwise(F.coalesce(*near, category))
    return raw.withColumn("product_category", mended)


def recovered_orders(raw: DataFrame) -> DataFrame:
    """Orders that only typing errors keep out of the clean table, typed, one row per order id.

    An order with a row that is valid as it stands is not among them.
    """
    repaired = valid_orders(repair_typos(rejected_orders(raw).drop("reason")))
    first = keep_first(repaired.withColumn("_seq", F.col("ingest_seq")), order="_seq")
    return first.join(valid_orders(raw).select("order_id"), "order_id", "left_anti")


def order_versions(raw: DataFrame) -> DataFrame:
    """Every content a valid order arrived with, in order of arrival, and when it was current.

    A row equal to its order's previous one re-sends the current version (`sends` counts them);
    content that comes back after a change is a new version.  `valid_to` is NULL for the last.
    """
    content = [c for c in schemas.CLEAN_COLUMNS if c != "order_id"]
    arrival = Window.partitionBy("order_id").orderBy("ingest_seq")
    rows = valid_orders_with(raw, "loaded_at").withColumn("_content", F.struct(*content))
    numbered = rows.select(
        "*",
        F.row_number().over(arrival).alias("_n"),
        F.lag("_content").over(arrival).alias("_before"),
        F.count("*").over(Window.partitionBy("order_id")).alias("_all"),
    )
    starts = numbered.where((F.col("_n") == 1) | ~F.col("_content").eqNullSafe(F.col("_before")))
    return starts.select(
        "order_id",
        F.row_number().over(arrival).alias("version_no"),
        *content,
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(arrival).alias("valid_to"),
        (F.coalesce(F.lead("_n").over(arrival), F.col("_all") + 1) - F.col("_n")).cast("long").alias("sends"),
    )


def strictly_selected(raw: DataFrame, start, end) -> DataFrame:
    """Rows of a period that pass every rule on their text, with `convertible` and their month.

    Values too large for their type, and order numbers that are none, are selected but not
    convertible.
    """
    parsed = parsed_raw(in_period(raw, start, end))
    whole = F.regexp_extract("quantity", "^([0-9]+)", 1)
    too_large = F.col("quantity").rlike(rules.QUANTITY_FORM) & whole.rlike(rules.NONZERO_DIGIT) & F.col("_quantity").isNull()
    form = rules.price_form_ok(F.col("price")) & F.col("product_category").isin(*schemas.ALLOWED_CATEGORIES)
    reason = F.col("reason")
    selected = reason.isNull() | reason.isin("bad_order_id", "overflow") | ((reason == "bad_quantity") & too_large & form)
    return parsed.where(selected).withColumn("convertible", reason.isNull()).withColumn("order_month", F.trunc("_order_date", "month"))
