"""Dirty order batches: defects injected into clean orders, and synthetic orders from scratch.

Every random choice is a hash of (seed, row number, purpose), so a batch is the same on any
partitioning and any number of executors, and no state is shared between tasks.

Defect rates, per row and independently:

============== ======================================================= =====
column         defect                                                  rate
============== ======================================================= =====
order_id       ``ORD`` + a uniform number 0..i instead of its own id     2%
customer_id    NULL                                                     10%
order_date     ``2023-13-01``, ``не дата`` or NULL (a third each)       10%
category       a Cyrillic ``а`` appended                                 2%
product_name   NULL                                                      2%
quantity       ``-1`` or NULL                                            2%
price          ``-100.0`` or NULL                                        2%
total_amount   uniform -100..10,000; always when quantity or price is    6%
               damaged
status         ``_error`` appended                                       2%
region         NULL                                                     20%
============== ======================================================= =====
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.operators.keys import number_rows
from ordermart.operators.sketches import unit_draw

# Replacement values for a damaged order date (chosen with equal probability).
BAD_DATES = ["2023-13-01", "не дата", None]
# Suffixes and replacement values of the other defects.
CATEGORY_TYPO = "а"
STATUS_TYPO = "_error"
BAD_QUANTITIES = ["-1", None]
BAD_PRICES = ["-100.0", None]

RATES = {
    "order_id": 0.02,
    "customer_id": 0.10,
    "order_date": 0.10,
    "product_category": 0.02,
    "product_name": 0.02,
    "quantity": 0.02,
    "price": 0.02,
    "total_amount": 0.06,
    "status": 0.02,
    "region": 0.20,
}

# Values of generated orders: categories, statuses and regions (NULL region is a defect).
GEN_STATUSES = ["завершен", "отменен", "в ожидании", "отправлен"]
GEN_REGIONS = ["Москва", "Санкт-Петербург", "Новосибирск", "Екатеринбург"]
# Syllables that generated product names are built from.
GEN_SYLLABLES = ["ка", "ро", "ми", "ту", "ле", "за", "но", "ви", "ша", "бу", "де", "по"]


def _pick(values: list, u: Column) -> Column:
    """values[floor(u * len)] as a literal choice (NULL entries give NULL)."""
    idx = F.floor(u * len(values)).cast("int")
    out = F.lit(None).cast("string")
    for i in reversed(range(len(values))):
        out = F.when(idx == i, F.lit(values[i]).cast("string")).otherwise(out)
    return out


def damage(text: DataFrame, seed: int, rates: dict[str, float] = RATES, also: tuple[str, ...] = ()) -> DataFrame:
    """Inject the defects into a text order table numbered by column ``i``; columns in `also` stay as they are."""
    i = F.col("i")

    def u(tag: str) -> Column:
        return unit_draw(seed, i, tag)

    def hit(c: str) -> Column:
        return u(f"{c}:hit") < F.lit(rates[c])

    qty_bad, price_bad = hit("quantity"), hit("price")
    random_total = F.format_string("%.2f", F.lit(-100.0) + u("total_amount:value") * F.lit(10_100.0))
    random_id = F.format_string("ORD%06d", F.floor(u("order_id:value") * (i + 1)).cast("long"))
    return text.select(
        i.alias("ingest_seq"),
        F.when(hit("order_id"), random_id).otherwise(F.col("order_id")).alias("order_id"),
        F.when(hit("customer_id"), F.lit(None)).otherwise(F.col("customer_id")).alias("customer_id"),
        F.when(hit("order_date"), _pick(BAD_DATES, u("order_date:value"))).otherwise(F.col("order_date")).alias("order_date"),
        F.when(hit("product_category"), F.concat(F.col("product_category"), F.lit(CATEGORY_TYPO)))
        .otherwise(F.col("product_category")).alias("product_category"),
        F.when(hit("product_name"), F.lit(None)).otherwise(F.col("product_name")).alias("product_name"),
        F.when(qty_bad, _pick(BAD_QUANTITIES, u("quantity:value"))).otherwise(F.col("quantity")).alias("quantity"),
        F.when(price_bad, _pick(BAD_PRICES, u("price:value"))).otherwise(F.col("price")).alias("price"),
        F.when(qty_bad | price_bad | hit("total_amount"), random_total).otherwise(F.col("total_amount")).alias("total_amount"),
        F.when(hit("status"), F.concat(F.col("status"), F.lit(STATUS_TYPO))).otherwise(F.col("status")).alias("status"),
        F.when(hit("region"), F.lit(None)).otherwise(F.col("region")).alias("region"),
        *also,
    )


def text_values(order: str = "") -> list[Column]:
    """A clean order's values as raw text: ``ORD`` + padded id, ISO dates, decimal numbers.

    `order` is empty, or the name of a struct column that holds the order, with a dot.
    """
    order_id = F.format_string("ORD%06d", F.col(f"{order}order_id")).alias("order_id")
    return [order_id] + [F.col(f"{order}{c}").cast("string").alias(c) for c in schemas.RAW_TEXT_COLUMNS if c != "order_id"]


def as_text(clean: DataFrame) -> DataFrame:
    return clean.select("i", *text_values())


def damaged_copy(clean: DataFrame, seed: int = 42) -> DataFrame:
    """A dirty text copy of a clean order table, each row with the order it was made of as ``original``.

    Rows are numbered i = 0, 1, ... (``ingest_seq``) in the order of a hash of all ten columns, then of the
    columns themselves, with the distributed numbering of `number_rows`.
    """
    # Equal rows are interchangeable; the scan position separates them, so a row repeated
    # many times still spreads over several range partitions.
    tagged = clean.select(*schemas.CLEAN_COLUMNS, F.monotonically_increasing_id().alias("_pos"))
    order = [F.xxhash64(*schemas.CLEAN_COLUMNS)] + [F.col(c).asc_nulls_first() for c in schemas.CLEAN_COLUMNS] + [F.col("_pos")]
    numbered = number_rows(tagged, order, "i").withColumn("i", F.col("i") - 1).drop("_pos")
    text = numbered.select("i", F.struct(*schemas.CLEAN_COLUMNS).alias("original"), *text_values())
    return damage(text, seed, also=("original",))


def inject_defects(clean: DataFrame, seed: int = 42) -> DataFrame:
    """A dirty text copy of a clean order table: one row for each of its rows."""
    return damaged_copy(clean, seed).drop("original")


def generate_clean_orders(spark: SparkSession, n_rows: int, seed: int = 42) -> DataFrame:
    """`n_rows` well-formed orders dated 2023-01-01..2024-12-31, built from ``spark.range``."""
    i = F.col("id")

    def u(tag: str) -> Column:
        return unit_draw(seed, i, tag)

    syllables = F.array(*[F.lit(s) for s in GEN_SYLLABLES])

    def syllable(k: int) -> Column:
        return F.element_at(syllables, (F.floor(u(f"name:{k}") * len(GEN_SYLLABLES)) + 1).cast("int"))

    quantity = (F.floor(u("quantity") * 10) + 1).cast("int")
    price = (F.lit(10.0) + u("price") * F.lit(990.0)).cast("decimal(10,2)")
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), i.cast("string"), F.lit("customer")))
    uuid_text = F.concat_ws("-", F.substr(h, F.lit(1), F.lit(8)), F.substr(h, F.lit(9), F.lit(4)),
                            F.substr(h, F.lit(13), F.lit(4)), F.substr(h, F.lit(17), F.lit(4)), F.substr(h, F.lit(21), F.lit(12)))
    return spark.range(n_rows).select(
        i.alias("i"),
        i.alias("order_id"),
        uuid_text.alias("customer_id"),
        F.date_add(F.lit("2023-01-01").cast("date"), F.floor(u("date") * 731).cast("int")).alias("order_date"),
        _pick(schemas.ALLOWED_CATEGORIES, u("category")).alias("product_category"),
        F.concat(syllable(1), syllable(2), syllable(3)).alias("product_name"),
        quantity.alias("quantity"),
        price.alias("price"),
        (quantity * price).cast("decimal(10,2)").alias("total_amount"),
        _pick(GEN_STATUSES, u("status")).alias("status"),
        _pick(GEN_REGIONS, u("region")).alias("region"),
    )


def generate_orders(spark: SparkSession, n_rows: int = 100_000, seed: int = 42) -> DataFrame:
    """A dirty raw batch of `n_rows` synthetic orders (text columns plus ``ingest_seq``)."""
    return damage(as_text(generate_clean_orders(spark, n_rows, seed)), seed)
