"""Report jobs over the raw, clean, mart and log tables (read-only)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import breaks, cleanse, dependencies, prices, reports, sketches, slices, spelling
from ordermart.operators.keys import ensure_checkpoint_dir
from ordermart.sources.tables import read_source


def _raw(spark, d):
    return read_source(spark, d, "raw_orders")


def check_max_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values over each table's declared text limit, per table and column."""
    return reports.max_length_report(_raw(spark, source_dir), read_source(spark, source_dir, "order_history"))


def raw_total_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order month, valid raw rows whose supplied total disagrees with the recomputed one."""
    return reports.raw_total_mismatches(_raw(spark, source_dir))


def raw_duplicate_order_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed order ids arriving on more than one raw row."""
    return reports.raw_duplicate_order_ids(_raw(spark, source_dir))


def raw_conflicting_order_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids whose valid raw rows disagree in content."""
    return reports.raw_conflicting_order_versions(_raw(spark, source_dir))


def raw_defect_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL, blank, over-long and distinct values of each raw text column."""
    return reports.raw_defect_profile(_raw(spark, source_dir))


def clean_yield_by_load_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per arrival day: arrived, valid and kept rows."""
    return reports.clean_yield_by_load_day(_raw(spark, source_dir))


def late_arrivals_by_month(spark: SparkSession, source_dir: str, lag_days: int = 30) -> DataFrame:
    """Per order month: valid rows staged more than `lag_days` after their order date."""
    return reports.late_arrivals_by_month(_raw(spark, source_dir), lag_days)


def periods_to_reload(spark: SparkSession, source_dir: str, last_load_ts="2024-07-01 00:00:00") -> DataFrame:
    """Months that received valid rows after the last load."""
    return reports.periods_to_reload(_raw(spark, source_dir), reports.as_of(last_load_ts))


def order_history_duplicate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids stored more than once in the clean table."""
    from ordermart import schemas

    return reports.duplicate_ids(read_source(spark, source_dir, "order_history"), schemas.CLEAN_COLUMNS)


def mart_double_loaded_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order dates whose mart rows contain exact repeats."""
    return reports.double_loaded_days(read_source(spark, source_dir, "mart_orders"))


def reconcile_clean_mart(spark: SparkSession, source_dir: str, start_date="2023-01-01", end_date="2024-12-31") -> DataFrame:
    """Order ids whose row counts differ between the clean table and the mart in a period."""
    return reports.reconcile(
        read_source(spark, source_dir, "order_history"), read_source(spark, source_dir, "mart_orders"), start_date, end_date
    )


def mart_missing_days(spark: SparkSession, source_dir: str, start_date="2023-01-01", end_date="2024-12-31") -> DataFrame:
    """Calendar days of a span without any mart row."""
    return reports.missing_days(spark, read_source(spark, source_dir, "mart_orders"), start_date, end_date)


def mart_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart rows, orders, units and money per order month and category."""
    return reports.monthly_summary(read_source(spark, source_dir, "mart_orders"))


def mart_top_customers(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k customers with the most distinct mart orders."""
    return reports.top_customers(read_source(spark, source_dir, "mart_orders"), k)


def raw_order_id_prefixes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, parsable and valid rows per order-id prefix."""
    return reports.order_id_prefixes(_raw(spark, source_dir))


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per order month among valid orders."""
    return sketches.distinct_customers_by_month(_raw(spark, source_dir))


def approx_price_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, p90 and p99 unit price per category among valid orders."""
    return sketches.price_quantiles_by_category(_raw(spark, source_dir))


def approx_top_product_names(spark: SparkSession, source_dir: str, share: float = 0.005) -> DataFrame:
    """Product names carried by at least `share` of valid orders."""
    return sketches.top_product_names(_raw(spark, source_dir), share)


def approx_distinct_order_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct valid order ids and the exact valid row count."""
    return sketches.distinct_order_ids(_raw(spark, source_dir))


def sample_defect_rates(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Reject-reason shares estimated from a seeded sample of the raw batch."""
    return sketches.sampled_reason_shares(_raw(spark, source_dir), fraction, seed)


def find_defect_slices(spark: SparkSession, source_dir: str, min_rows: int = 100) -> DataFrame:
    """Combinations of arrival month, region, category and id prefix in which unusually many rows are rejected."""
    return slices.defect_slices(_raw(spark, source_dir), min_rows)


def find_misspelt_members(spark: SparkSession, source_dir: str, max_edits: int = 2, min_ratio: float = 20) -> DataFrame:
    """Rare product names, regions and statuses that are probably misspelt, with the right spelling."""
    ensure_checkpoint_dir(spark)
    return spelling.misspelt(cleanse.clean_full_rows(_raw(spark, source_dir)), max_edits, min_ratio)


def product_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each clean order's unit price beside that of its product's previous order."""
    return prices.price_changes(cleanse.clean_full_rows(_raw(spark, source_dir)))


def find_daily_breaks(spark: SparkSession, source_dir: str, c: float = 1.63) -> DataFrame:
    """Stretches of days between which the mart's daily rows, or a check's share of violations, shift."""
    return breaks.daily_breaks(read_source(spark, source_dir, "mart_orders"), c)


def find_column_dependencies(spark: SparkSession, source_dir: str, max_share: float = 0.05) -> DataFrame:
    """Single mart columns and pairs that nearly determine another, with the rows that break each rule."""
    return dependencies.near_dependencies(read_source(spark, source_dir, "mart_orders"), max_share)
