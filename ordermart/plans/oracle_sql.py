"""DuckDB SQL stating what each job returns, over the tables registered as views by name.

These are independent statements of the jobs' results, used by the test suite to check the
Spark plans.  They are written for DuckDB (RE2 regular expressions, where ``$`` matches only
at the very end of the text).  Jobs that write return their written result; each statement
gives that result for one run on the untouched tables with the default parameters.
"""

# Staged raw rows parsed once: typed values of every rule.
PARSED_RAW_CTE = r"""
parsed AS (
  SELECT r.*,
    TRY_CAST(substr(order_id, 4) AS BIGINT) AS n_id,
    CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(order_date AS DATE) END AS n_date,
    CASE WHEN regexp_matches(quantity, '^[0-9]+(\.0*)?$') THEN TRY_CAST(regexp_extract(quantity, '^([0-9]+)', 1) AS INTEGER) END AS n_qty,
    CASE WHEN regexp_matches(price, '^[0-9]+(\.[0-9]+)?$') AND regexp_matches(price, '[1-9]') THEN TRY_CAST(price AS DECIMAL(10,2)) END AS n_price
  FROM raw_orders r
),
ruled AS (
  SELECT *, TRY_CAST(n_qty * n_price AS DECIMAL(10,2)) AS n_total,
    CASE
      WHEN order_id IS NULL OR trim(order_id, ' ') = '' OR customer_id IS NULL OR trim(customer_id, ' ') = ''
        OR order_date IS NULL OR trim(order_date, ' ') = '' OR product_category IS NULL OR trim(product_category, ' ') = ''
        OR product_name IS NULL OR trim(product_name, ' ') = '' OR quantity IS NULL OR trim(quantity, ' ') = ''
        OR price IS NULL OR trim(price, ' ') = '' OR status IS NULL OR trim(status, ' ') = ''
        OR region IS NULL OR trim(region, ' ') = '' THEN 'missing'
      WHEN n_date IS NULL OR year(n_date) NOT BETWEEN 2020 AND 2025 THEN 'bad_date'
      WHEN n_qty IS NULL OR n_qty <= 0 THEN 'bad_quantity'
      WHEN NOT (regexp_matches(price, '^[0-9]+(\.[0-9]+)?$') AND regexp_matches(price, '[1-9]')) THEN 'bad_price'
      WHEN product_category NOT IN ('Электроника', 'Одежда', 'Книги', 'Бытовая техника', 'Спорт') THEN 'bad_category'
      WHEN n_id IS NULL THEN 'bad_order_id'
      WHEN TRY_CAST(n_qty * n_price AS DECIMAL(10,2)) IS NULL THEN 'overflow'
    END AS reason
  FROM parsed
),
valid AS (
  SELECT ingest_seq, n_id AS order_id, customer_id, n_date AS order_date, left(product_category, 50) AS product_category,
    left(product_name, 50) AS product_name, n_qty AS quantity, n_price AS price, n_total AS total_amount,
    left(status, 50) AS status, left(region, 50) AS region, loaded_at, total_amount AS raw_total
  FROM ruled WHERE reason IS NULL
)"""

CLEAN_COLS = "order_id, customer_id, order_date, product_category, product_name, quantity, price, total_amount, status, region"
MART_COLS = CLEAN_COLS + ", product_category_id, product_name_id, quantity_id, region_id, status_id"

VALID_RAW_ORDERS_SQL = f"WITH {PARSED_RAW_CTE}\nSELECT ingest_seq, {CLEAN_COLS} FROM valid"

RAW_ORDER_REJECTS_SQL = f"WITH {PARSED_RAW_CTE}\nSELECT ingest_seq, reason FROM ruled WHERE reason IS NOT NULL"

# Full rebuild: nine columns only need to be non-NULL.
CLEAN_ORDERS_FULL_SQL = f"""WITH {PARSED_RAW_CTE},
full_valid AS (
  SELECT ingest_seq, n_id AS order_id, customer_id, n_date AS order_date, left(product_category, 50) AS product_category,
    left(product_name, 50) AS product_name, n_qty AS quantity, n_price AS price, n_total AS total_amount,
    left(status, 50) AS status, left(region, 50) AS region
  FROM ruled
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND product_category IS NOT NULL
    AND product_name IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL AND status IS NOT NULL AND region IS NOT NULL
    AND n_date IS NOT NULL AND year(n_date) BETWEEN 2020 AND 2025 AND n_qty > 0
    AND regexp_matches(price, '^[0-9]+(\\.[0-9]+)?$') AND regexp_matches(price, '[1-9]')
    AND product_category IN ('Электроника', 'Одежда', 'Книги', 'Бытовая техника', 'Спорт')
    AND n_id IS NOT NULL AND n_total IS NOT NULL
)
SELECT {CLEAN_COLS} FROM full_valid QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1"""

PERIOD_NEW_ROWS = """period_new AS (
  SELECT * FROM valid WHERE order_date BETWEEN DATE '{start}' AND DATE '{end}'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1
)"""

CLEAN_ORDERS_PERIOD_SQL = f"""WITH {PARSED_RAW_CTE},
{PERIOD_NEW_ROWS.format(start="2022-01-01", end="2025-01-31")}
SELECT {CLEAN_COLS} FROM order_history WHERE order_date IS NULL OR order_date NOT BETWEEN DATE '2022-01-01' AND DATE '2025-01-31'
UNION ALL SELECT {CLEAN_COLS} FROM period_new"""

CLEAN_PERIOD_ROW_COUNT_SQL = f"""WITH {PARSED_RAW_CTE},
{PERIOD_NEW_ROWS.format(start="2022-01-01", end="2025-01-31")}
SELECT count(*)::BIGINT AS rows_written FROM period_new"""

MONTHLY_NEW_ROWS = """monthly_new AS (
  SELECT * FROM valid WHERE date_trunc('month', order_date) IN ({months})
  QUALIFY row_number() OVER (PARTITION BY date_trunc('month', order_date), order_id ORDER BY ingest_seq) = 1
)"""

BACKFILL_CLEAN_ORDERS_MONTHLY_SQL = f"""WITH {PARSED_RAW_CTE},
{MONTHLY_NEW_ROWS.format(months="SELECT range::DATE FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)")}
SELECT {CLEAN_COLS} FROM order_history WHERE order_date IS NULL OR order_date NOT BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
UNION ALL SELECT {CLEAN_COLS} FROM monthly_new"""

STALE_MONTHS = "SELECT DISTINCT date_trunc('month', order_date)::DATE FROM valid WHERE loaded_at > TIMESTAMPTZ '2024-07-01 00:00:00+00'"

RELOAD_STALE_PERIODS_SQL = f"""WITH {PARSED_RAW_CTE},
{MONTHLY_NEW_ROWS.format(months=STALE_MONTHS)}
SELECT {CLEAN_COLS} FROM order_history WHERE order_date IS NULL OR date_trunc('month', order_date) NOT IN ({STALE_MONTHS})
UNION ALL SELECT {CLEAN_COLS} FROM monthly_new"""

PERIODS_TO_RELOAD_SQL = f"""WITH {PARSED_RAW_CTE}
SELECT date_trunc('month', order_date)::DATE AS period_start, last_day(order_date) AS period_end, count(*)::BIGINT AS new_rows,
  min(loaded_at) AS first_arrival, max(loaded_at) AS last_arrival
FROM valid WHERE loaded_at > TIMESTAMPTZ '2024-07-01 00:00:00+00' GROUP BY 1, 2"""

# Dictionary candidates of the clean table: (dim, name, rows carrying it).
CANDIDATES_CTE = """values_ AS (
  SELECT 'product_category' AS dim, product_category AS name FROM order_history WHERE trim(product_category, ' ') <> ''
  UNION ALL SELECT 'status', status FROM order_history WHERE trim(status, ' ') <> ''
  UNION ALL SELECT 'region', region FROM order_history WHERE trim(region, ' ') <> ''
  UNION ALL SELECT 'product_name', product_name FROM order_history WHERE trim(product_name, ' ') <> ''
  UNION ALL SELECT 'quantity', CAST(quantity AS VARCHAR) FROM order_history WHERE quantity IS NOT NULL
),
candidates AS (
  SELECT dim, name, count(*)::BIGINT AS row_count FROM values_ v
  WHERE NOT EXISTS (SELECT 1 FROM known_members k WHERE k.dim = v.dim AND k.name = v.name)
  GROUP BY dim, name
),
numbered AS (
  SELECT c.dim, (coalesce((SELECT max(id) FROM known_members k WHERE k.dim = c.dim), 0)
      + row_number() OVER (PARTITION BY c.dim ORDER BY CASE WHEN c.dim = 'quantity' THEN TRY_CAST(c.name AS BIGINT) END, c.name))::INTEGER AS id,
    c.name
  FROM candidates c
),
members_after AS (SELECT dim, id, name FROM known_members UNION ALL SELECT dim, id, name FROM numbered)"""

DICTIONARY_CANDIDATES_SQL = f"WITH {CANDIDATES_CTE}\nSELECT dim, name, row_count FROM candidates"

BUILD_DIMENSIONS_SQL = f"WITH {CANDIDATES_CTE}\nSELECT dim, id, name FROM members_after"

EXTEND_PRODUCT_NAME_DICTIONARY_SQL = f"WITH {CANDIDATES_CTE}\nSELECT id, name FROM members_after WHERE dim = 'product_name'"

BUILD_BRIDGE_NAME_CATEGORY_SQL = f"""WITH {CANDIDATES_CTE},
pairs AS (
  SELECT DISTINCT product_name, product_category FROM order_history
  WHERE trim(product_name, ' ') <> '' AND trim(product_category, ' ') <> ''
)
SELECT (row_number() OVER (ORDER BY p.product_name, p.product_category))::INTEGER AS id,
  n.id AS product_name_id, c.id AS product_category_id
FROM pairs p
JOIN members_after n ON n.dim = 'product_name' AND n.name = p.product_name
JOIN members_after c ON c.dim = 'product_category' AND c.name = p.product_category"""

CHECK_DICTIONARIES_SQL = """
SELECT dim, 'null' AS rule, CASE WHEN dim IS NULL THEN 'dim' WHEN id IS NULL THEN 'id' ELSE 'name' END AS value, 1::BIGINT AS row_count
FROM known_members WHERE dim IS NULL OR id IS NULL OR name IS NULL
UNION ALL
SELECT dim, 'id', CAST(id AS VARCHAR), count(*)::BIGINT FROM known_members
WHERE dim IS NOT NULL AND id IS NOT NULL GROUP BY dim, id HAVING count(*) > 1
UNION ALL
SELECT dim, 'name', name, count(*)::BIGINT FROM known_members
WHERE dim IS NOT NULL AND name IS NOT NULL GROUP BY dim, name HAVING count(*) > 1"""


def _lookup(dim: str, value: str, alias: str) -> str:
    return (
        f"LEFT JOIN (SELECT name, min(id) AS id FROM known_members WHERE dim = '{dim}' GROUP BY name) {alias} "
        f"ON {alias}.name = {value}"
    )


STAR_LOOKUP = (
    "SELECT o.order_id, o.customer_id, o.order_date, o.product_category, o.product_name, o.quantity, o.price, "
    "o.total_amount, o.status, o.region, c.id AS product_category_id, n.id AS product_name_id, q.id AS quantity_id, "
    "r.id AS region_id, s.id AS status_id FROM {source} o "
    + " ".join(
        [
            _lookup("product_category", "o.product_category", "c"),
            _lookup("product_name", "o.product_name", "n"),
            _lookup("quantity", "CAST(o.quantity AS VARCHAR)", "q"),
            _lookup("region", "o.region", "r"),
            _lookup("status", "o.status", "s"),
        ]
    )
)

ATTACH_DIMENSION_IDS_SQL = STAR_LOOKUP.format(source="order_history")

LOAD_MART_SQL = STAR_LOOKUP.format(
    source="(SELECT * FROM order_history WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31')"
)

LOAD_MART_REPLACE_RANGE_SQL = (
    f"SELECT {MART_COLS} FROM mart_orders WHERE order_date IS NULL OR order_date NOT BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'\n"
    "UNION ALL "
    + STAR_LOOKUP.format(source="(SELECT * FROM order_history WHERE order_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30')")
)

MART_VIEW_SQL = f"SELECT {MART_COLS} FROM mart_orders"

MART_FILL_MISSING_IDS_SQL = (
    "SELECT o.order_id, o.customer_id, o.order_date, o.product_category, o.product_name, o.quantity, o.price, "
    "o.total_amount, o.status, o.region, coalesce(o.product_category_id, c.id) AS product_category_id, "
    "coalesce(o.product_name_id, n.id) AS product_name_id, coalesce(o.quantity_id, q.id) AS quantity_id, "
    "coalesce(o.region_id, r.id) AS region_id, coalesce(o.status_id, s.id) AS status_id FROM mart_orders o "
    + " ".join(
        [
            _lookup("product_category", "o.product_category", "c"),
            _lookup("product_name", "o.product_name", "n"),
            _lookup("quantity", "CAST(o.quantity AS VARCHAR)", "q"),
            _lookup("region", "o.region", "r"),
            _lookup("status", "o.status", "s"),
        ]
    )
)

REPAIR_MART_DUPLICATES_SQL = f"SELECT DISTINCT {MART_COLS} FROM mart_orders"

CHECK_MART_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{col}' AS column_name, m.{col} AS id, count(*)::BIGINT AS row_count FROM mart_orders m
WHERE m.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known_members k WHERE k.dim = '{dim}' AND k.id = m.{col})
GROUP BY m.{col}"""
    for dim, col in [
        ("product_category", "product_category_id"),
        ("product_name", "product_name_id"),
        ("quantity", "quantity_id"),
        ("region", "region_id"),
        ("status", "status_id"),
    ]
)

IN_PERIOD = "order_date BETWEEN DATE '{start}' AND DATE '{end}'"
DEFAULT_PERIOD = IN_PERIOD.format(start="2023-01-01", end="2024-12-31")

# Violation count of each check over mart rows `m`.
CHECK_COUNTS = {
    "уникальность": "(SELECT count(*) FROM (SELECT order_id FROM m GROUP BY order_id HAVING count(*) > 1))",
    "полнота": "(SELECT count(*) FROM m WHERE order_id IS NULL OR total_amount IS NULL)",
    "валидность": "(SELECT count(*) FROM m WHERE status IS NOT NULL AND status NOT IN ('new', 'processed', 'shipped', 'cancelled', 'отменен'))",
    "правильность": "(SELECT count(*) FROM m WHERE total_amount <> price * quantity)",
    "непротиворечивость": "(SELECT count(*) FROM m WHERE status = 'отменен' AND total_amount <> 0)",
}
CHECK_NOUNS = {
    "уникальность": "дубликатов order_id",
    "полнота": "записей с пропущенными критическими полями",
    "валидность": "недопустимых статусов",
    "правильность": "несоответствий total_amount = price * quantity",
    "непротиворечивость": "отмененных заказов с ненулевой суммой",
}


def _single_check_sql(check_type: str) -> str:
    return f"""WITH m AS (SELECT * FROM mart_orders WHERE {DEFAULT_PERIOD}), c AS (SELECT {CHECK_COUNTS[check_type]}::BIGINT AS n)
SELECT '{check_type}' AS check_type, n AS violations, CASE WHEN n = 0 THEN 'passed' ELSE 'failed' END AS status,
  CASE WHEN n = 0 THEN NULL ELSE 'Обнаружено ' || n || ' {CHECK_NOUNS[check_type]}' END AS error_message FROM c"""


DQ_UNIQUENESS_SQL = _single_check_sql("уникальность")
DQ_COMPLETENESS_SQL = _single_check_sql("полнота")
DQ_VALIDITY_SQL = _single_check_sql("валидность")
DQ_ACCURACY_SQL = _single_check_sql("правильность")
DQ_CONSISTENCY_SQL = _single_check_sql("непротиворечивость")


def _suite_sql(start: str, end: str) -> str:
    parts = []
    for i, t in enumerate(CHECK_COUNTS):
        parts.append(f"SELECT {i + 1} AS k, '{t}' AS check_type, {CHECK_COUNTS[t]}::BIGINT AS n, '{CHECK_NOUNS[t]}' AS noun")
    return f"""WITH m AS (SELECT * FROM mart_orders WHERE {IN_PERIOD.format(start=start, end=end)}),
c AS ({' UNION ALL '.join(parts)})
SELECT ((SELECT max(check_id) FROM dq_log) + k)::INTEGER AS check_id, check_type, 'dds.v_order_mart' AS table_name,
  TIMESTAMP '2025-02-01 00:00:00' AS execution_date, CASE WHEN n = 0 THEN 'passed' ELSE 'failed' END AS status,
  CASE WHEN n = 0 THEN NULL ELSE 'Обнаружено ' || n || ' ' || noun END AS error_message FROM c"""


DQ_RUN_SUITE_SQL = _suite_sql("2023-01-01", "2024-12-31")
DQ_CURRENT_MONTH_SQL = _suite_sql("2024-06-01", "2024-06-30")

DQ_INVALID_STATUS_BREAKDOWN_SQL = f"""SELECT status, count(*)::BIGINT AS row_count FROM mart_orders
WHERE {DEFAULT_PERIOD} AND status IS NOT NULL AND status NOT IN ('new', 'processed', 'shipped', 'cancelled', 'отменен')
GROUP BY status"""

DQ_LATEST_STATUS_SQL = """SELECT table_name, check_type, check_id, execution_date, status, error_message, failed_runs FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, check_type ORDER BY execution_date DESC, check_id DESC) AS rn,
    (count(*) FILTER (WHERE status IN ('failed', 'error')) OVER (PARTITION BY table_name, check_type))::BIGINT AS failed_runs
  FROM dq_log) WHERE rn = 1"""

DQ_FAILURE_RATE_BY_MONTH_SQL = """SELECT date_trunc('month', execution_date)::DATE AS run_month, check_type, count(*)::BIGINT AS runs,
  count(*) FILTER (WHERE status = 'passed')::BIGINT AS passed, count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed,
  count(*) FILTER (WHERE status = 'error')::BIGINT AS errors,
  ((count(*) FILTER (WHERE status IN ('failed', 'error'))) / count(*))::DOUBLE AS fail_share
FROM dq_log GROUP BY 1, 2"""

DQ_CHECK_TREND_BY_TABLE_SQL = """WITH g AS (
  SELECT table_name, date_trunc('month', execution_date)::DATE AS run_month, count(*)::BIGINT AS runs,
    count(*) FILTER (WHERE status IN ('failed', 'error'))::BIGINT AS failed_or_error
  FROM dq_log GROUP BY 1, 2), s AS (
  SELECT *, (failed_or_error / runs)::DOUBLE AS fail_share FROM g)
SELECT *, lag(fail_share) OVER (PARTITION BY table_name ORDER BY run_month) AS prev_fail_share,
  fail_share - lag(fail_share) OVER (PARTITION BY table_name ORDER BY run_month) AS fail_share_change
FROM s"""

CHECK_MAX_LENGTH_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {lim}::INTEGER AS limit_chars, "
    f"count(*) FILTER (WHERE length({c}) > {lim})::BIGINT AS over_limit, coalesce(max(length({c})), 0)::INTEGER AS max_length FROM {t}"
    for t, c, lim in [("raw_orders", c, 100) for c in CLEAN_COLS.split(", ")]
    + [("order_history", "customer_id", 100)]
    + [("order_history", c, 50) for c in ["product_category", "product_name", "status", "region"]]
)

RAW_TOTAL_MISMATCHES_SQL = f"""WITH {PARSED_RAW_CTE}
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*)::BIGINT AS valid_rows,
  count(*) FILTER (WHERE raw_total IS NULL OR NOT regexp_matches(raw_total, '^-?[0-9]+(\\.[0-9]+)?$')
    OR TRY_CAST(raw_total AS DECIMAL(38,10)) IS DISTINCT FROM total_amount::DECIMAL(38,10)
    OR length(regexp_extract(regexp_replace(raw_total, '(\\.[0-9]*?)0+$', '\\1'), '\\.([0-9]*)$', 1)) > 2)::BIGINT AS mismatched_rows
FROM valid GROUP BY 1"""

RAW_DUPLICATE_ORDER_IDS_SQL = """SELECT TRY_CAST(substr(order_id, 4) AS BIGINT) AS order_id, count(*)::BIGINT AS row_count,
  min(ingest_seq) AS first_ingest_seq, max(ingest_seq) AS last_ingest_seq
FROM raw_orders WHERE TRY_CAST(substr(order_id, 4) AS BIGINT) IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

RAW_CONFLICTING_ORDER_VERSIONS_SQL = f"""WITH {PARSED_RAW_CTE}
SELECT order_id, count(*)::BIGINT AS row_count,
  count(DISTINCT (customer_id, order_date, product_category, product_name, quantity, price, total_amount, status, region))::BIGINT AS versions,
  min(ingest_seq) AS winner_seq
FROM valid GROUP BY order_id
HAVING count(DISTINCT (customer_id, order_date, product_category, product_name, quantity, price, total_amount, status, region)) > 1"""

RAW_DEFECT_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_rows, "
    f"count(*) FILTER (WHERE trim({c}, ' ') = '')::BIGINT AS blank_rows, "
    f"count(*) FILTER (WHERE length({c}) > 100)::BIGINT AS over_100, count(DISTINCT {c})::BIGINT AS distinct_values FROM raw_orders"
    for c in CLEAN_COLS.split(", ")
)

UTC_DAY = "CAST(timezone('UTC', loaded_at) AS DATE)"

CLEAN_YIELD_BY_LOAD_DAY_SQL = f"""WITH {PARSED_RAW_CTE},
days AS (SELECT {UTC_DAY} AS load_day, count(*)::BIGINT AS raw_rows, count(*) FILTER (WHERE reason IS NULL)::BIGINT AS valid_rows
  FROM ruled GROUP BY 1),
kept AS (SELECT {UTC_DAY} AS load_day, count(*)::BIGINT AS kept_rows FROM (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1) GROUP BY 1)
SELECT d.load_day, raw_rows, valid_rows, coalesce(kept_rows, 0)::BIGINT AS kept_rows FROM days d LEFT JOIN kept k USING (load_day)"""

LATE_ARRIVALS_BY_MONTH_SQL = f"""WITH {PARSED_RAW_CTE}
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*)::BIGINT AS valid_rows,
  count(*) FILTER (WHERE {UTC_DAY} - order_date > 30)::BIGINT AS late_rows, max({UTC_DAY} - order_date)::INTEGER AS max_lag_days
FROM valid GROUP BY 1"""

ORDER_HISTORY_DUPLICATE_IDS_SQL = f"""WITH per_row AS (SELECT {CLEAN_COLS}, count(*) AS n FROM order_history GROUP BY ALL)
SELECT order_id, sum(n)::BIGINT AS row_count, count(DISTINCT order_date)::BIGINT AS distinct_dates,
  (sum(n) - count(*))::BIGINT AS identical_rows FROM per_row GROUP BY order_id HAVING sum(n) > 1"""

MART_DOUBLE_LOADED_DAYS_SQL = f"""WITH per_row AS (SELECT {MART_COLS}, count(*) AS n FROM mart_orders WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT order_date, sum(n)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows FROM per_row GROUP BY order_date HAVING sum(n) > count(*)"""

RECONCILE_CLEAN_MART_SQL = f"""WITH c AS (SELECT order_id, count(*) AS n FROM order_history WHERE {DEFAULT_PERIOD} AND order_id IS NOT NULL GROUP BY 1),
m AS (SELECT order_id, count(*) AS n FROM mart_orders WHERE {DEFAULT_PERIOD} AND order_id IS NOT NULL GROUP BY 1)
SELECT coalesce(c.order_id, m.order_id) AS order_id, coalesce(c.n, 0)::BIGINT AS clean_rows, coalesce(m.n, 0)::BIGINT AS mart_rows
FROM c FULL JOIN m ON c.order_id = m.order_id WHERE coalesce(c.n, 0) <> coalesce(m.n, 0)"""

MART_MISSING_DAYS_SQL = """SELECT d::DATE AS order_date FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
WHERE d::DATE NOT IN (SELECT order_date FROM mart_orders WHERE order_date IS NOT NULL)"""

MART_MONTHLY_SUMMARY_SQL = """SELECT date_trunc('month', order_date)::DATE AS order_month, product_category, count(*)::BIGINT AS rows_count,
  count(DISTINCT order_id)::BIGINT AS distinct_orders, sum(quantity)::BIGINT AS units,
  coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS amount
FROM mart_orders WHERE order_date IS NOT NULL GROUP BY 1, 2"""

MART_TOP_CUSTOMERS_SQL = """SELECT (row_number() OVER (ORDER BY orders DESC, customer_id))::INTEGER AS rank, customer_id, orders, amount FROM (
  SELECT customer_id, count(DISTINCT order_id)::BIGINT AS orders, coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS amount
  FROM mart_orders WHERE trim(customer_id, ' ') <> '' GROUP BY customer_id)
ORDER BY orders DESC, customer_id LIMIT 10"""

RAW_ORDER_ID_PREFIXES_SQL = f"""WITH {PARSED_RAW_CTE}
SELECT left(order_id, 3) AS prefix, count(*)::BIGINT AS rows_count, count(n_id)::BIGINT AS parsable_rows,
  count(*) FILTER (WHERE reason IS NULL)::BIGINT AS valid_rows
FROM ruled GROUP BY 1"""

ATTACH_CLEAN = "SELECT * FROM valid"

STREAM_STAGE_RAW_ORDERS_SQL = """SELECT * FROM raw_orders WHERE coalesce(greatest(length(order_id), length(customer_id), length(order_date),
  length(product_category), length(product_name), length(quantity), length(price), length(total_amount), length(status), length(region)), 0) <= 100"""

STAGE_RAW_ORDERS_SQL = STREAM_STAGE_RAW_ORDERS_SQL

STREAM_CLEAN_ORDERS_SQL = f"""WITH {PARSED_RAW_CTE}
SELECT {CLEAN_COLS} FROM valid QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1"""

STREAM_ROUTE_LATE_ORDERS_SQL = f"""WITH {PARSED_RAW_CTE}
SELECT ingest_seq, order_id, order_date, loaded_at, ({UTC_DAY} - order_date)::INTEGER AS lag_days_seen,
  ({UTC_DAY} - order_date) > 30 AS late FROM valid"""

STREAM_DAILY_VALID_COUNTS_SQL = f"""WITH {PARSED_RAW_CTE}
SELECT order_date, count(*)::BIGINT AS valid_rows, count(DISTINCT order_id)::BIGINT AS distinct_orders,
  sum(total_amount)::DECIMAL(20,2) AS amount FROM valid GROUP BY order_date"""

STREAM_DQ_COUNTS_SQL = """WITH m AS (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM mart_orders WHERE order_date IS NOT NULL),
k AS (SELECT order_month, order_id, count(*) AS n FROM m GROUP BY ALL)
SELECT order_month, (SELECT sum(n) FROM k WHERE k.order_month = x.order_month)::BIGINT AS rows_count,
  (SELECT count(*) FROM k WHERE k.order_month = x.order_month AND n > 1)::BIGINT AS duplicate_keys,
  count(*) FILTER (WHERE order_id IS NULL OR total_amount IS NULL)::BIGINT AS incomplete,
  count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('new', 'processed', 'shipped', 'cancelled', 'отменен'))::BIGINT AS invalid_status,
  count(*) FILTER (WHERE total_amount <> price * quantity)::BIGINT AS inaccurate,
  count(*) FILTER (WHERE status = 'отменен' AND total_amount <> 0)::BIGINT AS cancelled_nonzero
FROM m x GROUP BY order_month"""

STREAM_DICTIONARY_MEMBERS_SQL = f"""WITH {PARSED_RAW_CTE},
vals AS (
  SELECT 'product_category' AS dim, product_category AS name, ingest_seq FROM valid
  UNION ALL SELECT 'status', status, ingest_seq FROM valid
  UNION ALL SELECT 'region', region, ingest_seq FROM valid
  UNION ALL SELECT 'product_name', product_name, ingest_seq FROM valid
  UNION ALL SELECT 'quantity', CAST(quantity AS VARCHAR), ingest_seq FROM valid
),
firsts AS (SELECT dim, name, min(ingest_seq) AS s FROM vals v
  WHERE NOT EXISTS (SELECT 1 FROM known_members k WHERE k.dim = v.dim AND k.name = v.name) GROUP BY dim, name)
SELECT dim, id, name FROM known_members
UNION ALL
SELECT dim, (coalesce((SELECT max(id) FROM known_members k WHERE k.dim = f.dim), 0) + row_number() OVER (PARTITION BY dim ORDER BY s, name))::INTEGER, name
FROM firsts f"""

ORDER_VERSION_HISTORY_SQL = f"""WITH {PARSED_RAW_CTE},
compared AS (
  SELECT *, lag(ingest_seq) OVER w IS NULL OR ({CLEAN_COLS}) IS DISTINCT FROM (lag(order_id) OVER w, lag(customer_id) OVER w,
    lag(order_date) OVER w, lag(product_category) OVER w, lag(product_name) OVER w, lag(quantity) OVER w, lag(price) OVER w,
    lag(total_amount) OVER w, lag(status) OVER w, lag(region) OVER w) AS starts
  FROM valid WINDOW w AS (PARTITION BY order_id ORDER BY ingest_seq)
),
numbered AS (
  SELECT *, sum(starts::INTEGER) OVER (PARTITION BY order_id ORDER BY ingest_seq) AS version_no FROM compared
),
sent AS (SELECT order_id, version_no, min(ingest_seq) AS ingest_seq, count(*) AS sends FROM numbered GROUP BY ALL)
SELECT order_id, version_no::INTEGER AS version_no, customer_id, order_date, product_category, product_name, quantity, price,
  total_amount, status, region, loaded_at AS valid_from,
  lead(loaded_at) OVER (PARTITION BY order_id ORDER BY version_no) AS valid_to, sends
FROM sent JOIN numbered USING (order_id, version_no, ingest_seq)"""

SPLIT_ORDERS_INTO_DICTIONARIES_SQL = """WITH
categories AS (SELECT v, row_number() OVER (ORDER BY v) AS id FROM (SELECT DISTINCT product_category AS v FROM order_history WHERE trim(product_category, ' ') != '')),
statuses AS (SELECT v, row_number() OVER (ORDER BY v) AS id FROM (SELECT DISTINCT status AS v FROM order_history WHERE trim(status, ' ') != '')),
regions AS (SELECT v, row_number() OVER (ORDER BY v) AS id FROM (SELECT DISTINCT region AS v FROM order_history WHERE trim(region, ' ') != ''))
SELECT order_id, customer_id, order_date, c.id::INTEGER AS product_category_id, product_name, quantity, price, total_amount,
  s.id::INTEGER AS status_id, r.id::INTEGER AS region_id
FROM order_history o LEFT JOIN categories c ON c.v = o.product_category LEFT JOIN statuses s ON s.v = o.status
LEFT JOIN regions r ON r.v = o.region"""

LOAD_AND_REPORT_MART_SQL = f"""WITH loaded AS ({LOAD_MART_SQL}),
both_ AS (
  SELECT {MART_COLS}, 0 AS is_new FROM mart_orders WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
  UNION ALL SELECT {MART_COLS}, 1 FROM loaded
),
dated AS (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM both_),
repeats AS (
  SELECT order_month, count(*) AS n FROM (SELECT order_month, order_id FROM dated GROUP BY ALL HAVING count(*) > 1) GROUP BY ALL
)
SELECT d.order_month, count(*) AS mart_rows, sum(is_new)::BIGINT AS loaded_rows,
  coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS amount, coalesce(any_value(n), 0) AS repeated_ids,
  count(*) FILTER (order_id IS NULL OR total_amount IS NULL) AS missing_fields,
  count(*) FILTER (status NOT IN ('new', 'processed', 'shipped', 'cancelled', 'отменен')) AS invalid_statuses,
  count(*) FILTER (total_amount != price * quantity) AS wrong_totals,
  count(*) FILTER (status = 'отменен' AND total_amount != 0) AS nonzero_cancelled
FROM dated d LEFT JOIN repeats r ON r.order_month = d.order_month GROUP BY d.order_month"""

_SLICE_COLUMNS = ["arrival_month", "region", "product_category", "id_prefix"]
_FREED = " UNION ALL ".join(
    f"SELECT * REPLACE (fixed - {1 << i} AS fixed, NULL AS {c}), arrival_month AS a, region AS r, product_category AS p, id_prefix AS i, fixed AS f FROM slices WHERE fixed & {1 << i} != 0"
    for i, c in enumerate(_SLICE_COLUMNS)
)
FIND_DEFECT_SLICES_SQL = f"""WITH {PARSED_RAW_CTE},
rows_ AS (
  SELECT date_trunc('month', loaded_at AT TIME ZONE 'UTC')::DATE AS arrival_month, region, product_category, substr(order_id, 1, 3) AS id_prefix,
    reason IS NOT NULL AS bad FROM ruled
),
slices AS (
  SELECT 15 - grouping(id_prefix, product_category, region, arrival_month) AS fixed, arrival_month, region, product_category, id_prefix,
    count(*) AS row_count, count(*) FILTER (bad) AS rejected
  FROM rows_ GROUP BY CUBE (arrival_month, region, product_category, id_prefix)
),
freed AS ({_FREED}),
coarser AS (
  SELECT f.f AS fixed, f.a AS arrival_month, f.r AS region, f.p AS product_category, f.i AS id_prefix, max(s.rejected / s.row_count) AS coarser_share
  FROM freed f JOIN slices s ON s.fixed = f.fixed AND s.arrival_month IS NOT DISTINCT FROM f.arrival_month AND s.region IS NOT DISTINCT FROM f.region
    AND s.product_category IS NOT DISTINCT FROM f.product_category AND s.id_prefix IS NOT DISTINCT FROM f.id_prefix
  GROUP BY ALL
)
SELECT concat_ws(', ', {", ".join(f"CASE WHEN s.fixed & {1 << i} != 0 THEN '{c}' END" for i, c in enumerate(_SLICE_COLUMNS))}) AS fixed_columns,
  {", ".join(f"s.{c}" for c in _SLICE_COLUMNS)}, s.row_count, s.rejected, s.rejected / s.row_count AS reject_share, c.coarser_share
FROM slices s JOIN coarser c ON s.fixed = c.fixed AND {" AND ".join(f"s.{c} IS NOT DISTINCT FROM c.{c}" for c in _SLICE_COLUMNS)}
WHERE s.row_count >= 100 AND s.rejected / s.row_count > c.coarser_share"""

PRODUCT_PRICE_CHANGES_SQL = f"""SELECT order_id, product_name, order_date, price, lag(order_id) OVER w AS previous_order_id, lag(price) OVER w AS previous_price,
  (price - lag(price) OVER w)::DECIMAL(11,2) AS price_change
FROM ({CLEAN_ORDERS_FULL_SQL}) WINDOW w AS (PARTITION BY product_name ORDER BY order_date, order_id)"""

_MEMBER_IDS = ", ".join(
    f"(SELECT min(id) FROM members m WHERE m.dim = '{dim}' AND m.name = CAST(c.{dim} AS VARCHAR)) AS {dim}_id"
    for dim in ("product_category", "product_name", "quantity", "region", "status")
)
MERGE_CLEAN_INTO_MART_SQL = f"""WITH order_history AS MATERIALIZED ({CLEAN_ORDERS_FULL_SQL}),
members AS MATERIALIZED ({BUILD_DIMENSIONS_SQL})
SELECT {MART_COLS} FROM mart_orders WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM order_history)
UNION ALL SELECT c.*, {_MEMBER_IDS} FROM order_history c"""

STREAM_CUSTOMER_SESSIONS_SQL = """WITH timed AS (
  SELECT customer_id, loaded_at, max(loaded_at) OVER (ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM raw_orders
),
starts AS (
  SELECT customer_id, loaded_at,
    coalesce(loaded_at - lag(loaded_at) OVER (PARTITION BY customer_id ORDER BY loaded_at) > INTERVAL 1 HOUR, true)::INT AS new
  FROM timed WHERE trim(customer_id, ' ') <> '' AND NOT coalesce(latest - loaded_at > INTERVAL 1 DAY, false)
),
numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY customer_id ORDER BY loaded_at RANGE UNBOUNDED PRECEDING) AS session FROM starts
)
SELECT customer_id, min(loaded_at) AS session_start, max(loaded_at) AS session_end, count(*) AS row_count FROM numbered GROUP BY customer_id, session"""
