"""Validation and typing rules for staged raw orders.

Every rule is a pure Column expression over the raw text columns, so the whole rule set
runs inside whole-stage codegen and Catalyst can push the cheap parts (NULL tests, the
period bounds on the date text) down to the Parquet scan.

The rules, in the order a rejected row is reported:

``missing``        one of the nine required columns is NULL, or (period loads) has no
                   character other than U+0020; a tab counts as content
``bad_date``       not exactly ``YYYY-MM-DD`` (nothing after it, not even a newline), year
                   outside 2020-2025, or not a real calendar date
``bad_quantity``   not digits optionally followed by ``.`` and zeros, zero, or beyond INT
``bad_price``      not digits with an optional ``.digits`` part, or zero before rounding
``bad_category``   not exactly one of the allowed categories
``bad_order_id``   the text from the fourth character is not a BIGINT (the prefix is ignored)
``overflow``       quantity × price rounded to cents does not fit DECIMAL(10,2)
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart import schemas

DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
QUANTITY_FORM = r"^[0-9]+(\.0*)?\z"
PRICE_FORM = r"^[0-9]+(\.[0-9]+)?\z"
NONZERO_DIGIT = "[1-9]"
# A plainly written decimal, optionally negative (used to read supplied totals).
SIGNED_DECIMAL_FORM = r"^-?[0-9]+(\.[0-9]+)?\z"

REASONS = [
    "missing",
    "bad_date",
    "bad_quantity",
    "bad_price",
    "bad_category",
    "bad_order_id",
    "overflow",
]


def not_blank(c: Column) -> Column:
    """True when the text is non-NULL and holds a character other than a space."""
    return c.isNotNull() & (F.trim(c) != F.lit(""))


def strip_space(c: Column) -> Column:
    """The text without Unicode white space at its ends."""
    return F.regexp_replace(c, r"^\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z", "")


def parse_order_id(c: Column) -> Column:
    """Order number from the fourth character on (``ORD000042`` -> 42); NULL if not a BIGINT."""
    return F.substr(c, F.lit(4)).try_cast("bigint")


def parse_order_date(c: Column) -> Column:
    """The date of a strictly ``YYYY-MM-DD`` text, NULL for other forms and impossible days."""
    return F.when(c.rlike(DATE_FORM), c.try_cast("date"))


def parse_quantity(c: Column) -> Column:
    """Whole quantity of a text like ``3``, ``3.`` or ``3.00``; NULL otherwise or beyond INT."""
    return F.when(c.rlike(QUANTITY_FORM), F.regexp_extract(c, r"^([0-9]+)", 1).try_cast("int"))


def price_form_ok(c: Column) -> Column:
    """Unsigned decimal text with a non-zero digit (tested before any rounding)."""
    return c.rlike(PRICE_FORM) & c.rlike(NONZERO_DIGIT)


def parse_price(c: Column) -> Column:
    """Price rounded half away from zero to cents; NULL when it does not fit DECIMAL(10,2)."""
    return c.try_cast("decimal(10,2)")


def line_total(quantity: Column, price: Column) -> Column:
    """Exact quantity × price as DECIMAL(10,2); NULL on overflow."""
    return (quantity * price).try_cast("decimal(10,2)")


def cut(c: Column, n: int = 50) -> Column:
    """First n characters (code points, not bytes)."""
    return F.left(c, F.lit(n))


def with_parsed(raw: DataFrame) -> DataFrame:
    """Add the typed values (prefixed ``_``) that every rule and output column needs."""
    return raw.withColumns(
        {
            "_order_id": parse_order_id(F.col("order_id")),
            "_order_date": parse_order_date(F.col("order_date")),
            "_quantity": parse_quantity(F.col("quantity")),
            "_price": F.when(price_form_ok(F.col("price")), parse_price(F.col("price"))),
        }
    ).withColumn("_total", line_total(F.col("_quantity"), F.col("_price")))


def reject_reason(blank_is_missing: bool = True) -> Column:
    """First rule a parsed raw row breaks, or NULL for a valid row (needs `with_parsed`)."""
    test = not_blank if blank_is_missing else (lambda c: c.isNotNull())
    present = None
    for name in schemas.REQUIRED_COLUMNS:
        t = test(F.col(name))
        present = t if present is None else present & t
    d = F.col("_order_date")
    date_ok = d.isNotNull() & F.year(d).between(schemas.MIN_ORDER_YEAR, schemas.MAX_ORDER_YEAR)
    return (
        F.when(~present, F.lit("missing"))
        .when(~date_ok, F.lit("bad_date"))
        .when(F.coalesce(F.col("_quantity") <= 0, F.lit(True)), F.lit("bad_quantity"))
        .when(~price_form_ok(F.col("price")), F.lit("bad_price"))
        .when(~F.col("product_category").isin(*schemas.ALLOWED_CATEGORIES), F.lit("bad_category"))
        .when(F.col("_order_id").isNull(), F.lit("bad_order_id"))
        .when(F.col("_total").isNull(), F.lit("overflow"))
    )


def typed_columns(keep_seq: bool = True) -> list[Column]:
    """Output columns of a valid row, in clean-table order (needs `with_parsed`)."""
    cols = [F.col("ingest_seq")] if keep_seq else []
    return cols + [
        F.col("_order_id").alias("order_id"),
        F.col("customer_id"),
        F.col("_order_date").alias("order_date"),
        cut(F.col("product_category")).alias("product_category"),
        cut(F.col("product_name")).alias("product_name"),
        F.col("_quantity").alias("quantity"),
        F.col("_price").alias("price"),
        F.col("_total").alias("total_amount"),
        cut(F.col("status")).alias("status"),
        cut(F.col("region")).alias("region"),
    ]


def date_text_between(c: Column, start: dt.date, end: dt.date) -> Column:
    """Inclusive period test on the uncast date text.

    Valid dates are exactly ``YYYY-MM-DD``, so text order equals date order and the bound
    reaches the Parquet reader as a pushed string filter.
    """
    return (c >= F.lit(start.isoformat())) & (c <= F.lit(end.isoformat()))


def as_date(value) -> dt.date:
    """Accept a date, a datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_start(c: Column) -> Column:
    """First day of the month of a date column."""
    return F.trunc(c, "month")
