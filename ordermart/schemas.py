"""Table schemas and the fixed business vocabularies of the order warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TEXT_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "product_category",
    "product_name",
    "quantity",
    "price",
    "total_amount",
    "status",
    "region",
]

# Columns that must be present (and, for period loads, not blank) in a raw row.
REQUIRED_COLUMNS = [c for c in RAW_TEXT_COLUMNS if c != "total_amount"]

RAW_ORDERS = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType(), False),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in RAW_TEXT_COLUMNS]
)

CLEAN_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType(), True),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("order_date", T.DateType(), True),
        T.StructField("product_category", T.StringType(), True),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("price", T.DecimalType(10, 2), True),
        T.StructField("total_amount", T.DecimalType(10, 2), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
    ]
)
CLEAN_COLUMNS = CLEAN_ORDERS.fieldNames()

# The five dictionaries: (dim name, mart column holding the value, mart id column).
DIMENSIONS = [
    ("product_category", "product_category", "product_category_id"),
    ("product_name", "product_name", "product_name_id"),
    ("quantity", "quantity", "quantity_id"),
    ("region", "region", "region_id"),
    ("status", "status", "status_id"),
]
ID_COLUMNS = [d[2] for d in DIMENSIONS]

MART_ORDERS = T.StructType(
    CLEAN_ORDERS.fields + [T.StructField(c, T.IntegerType(), True) for c in ID_COLUMNS]
)
MART_COLUMNS = MART_ORDERS.fieldNames()

DICTIONARY = T.StructType(
    [
        T.StructField("dim", T.StringType(), True),
        T.StructField("id", T.IntegerType(), True),
        T.StructField("name", T.StringType(), True),
    ]
)

BRIDGE = T.StructType(
    [
        T.StructField("id", T.IntegerType(), False),
        T.StructField("product_name_id", T.IntegerType(), False),
        T.StructField("product_category_id", T.IntegerType(), False),
    ]
)

DQ_LOG = T.StructType(
    [
        T.StructField("check_id", T.IntegerType(), True),
        T.StructField("check_type", T.StringType(), True),
        T.StructField("table_name", T.StringType(), True),
        T.StructField("execution_date", T.TimestampNTZType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("error_message", T.StringType(), True),
    ]
)

# Schemas of the tables a warehouse folder holds, by table name.
TABLES = {
    "raw_orders": RAW_ORDERS,
    "order_history": CLEAN_ORDERS,
    "mart_orders": MART_ORDERS,
    "known_members": DICTIONARY,
    "dq_log": DQ_LOG,
    "bridge_name_category": BRIDGE,
}

# Product categories accepted by cleaning (exact, case-sensitive text).
ALLOWED_CATEGORIES = ["Электроника", "Одежда", "Книги", "Бытовая техника", "Спорт"]

# Years accepted in an order date.
MIN_ORDER_YEAR = 2020
MAX_ORDER_YEAR = 2025

# Statuses the validity check accepts; everything else non-NULL is a violation.
ACCEPTED_STATUSES = ["new", "processed", "shipped", "cancelled", "отменен"]

# The status that marks a cancelled order (its total must be zero).
CANCELLED_STATUS = "отменен"

# Declared text limits: raw columns hold 100 characters, clean text 50 (customer 100).
RAW_TEXT_LIMIT = 100
CLEAN_TEXT_LIMITS = {
    "customer_id": 100,
    "product_category": 50,
    "product_name": 50,
    "status": 50,
    "region": 50,
}
CLEAN_CUT_COLUMNS = ["product_category", "product_name", "status", "region"]

DEFAULT_VIEW_NAME = "dds.v_order_mart"
