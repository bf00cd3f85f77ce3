"""Quality and audit jobs over the delivered order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import audit, quality
from ledgerline.sources.tables import read_order_lines, read_table


def column_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking each staging declaration (not-null and text limits)."""
    return quality.column_rule_violations(read_order_lines(spark, source_dir))


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row ids delivered more than once: rows, distinct versions and batches."""
    return quality.duplicate_keys(read_order_lines(spark, source_dir))


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per column of the delivered table: position, name, type and missing values."""
    return quality.profile_columns(read_table(spark, source_dir, "order_lines"))


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five delivered rows by row id, then arrival time."""
    return quality.preview(read_table(spark, source_dir, "order_lines"), 5)


def batch_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch: all rows, invalid rows, distinct valid ids, ids already loaded by an earlier
    batch, new facts, and the new facts' sales and profit.
    """
    return audit.batch_reconciliation(read_order_lines(spark, source_dir))


def ignored_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Later valid copies of a loaded line whose measures differ from the loaded one."""
    return audit.ignored_corrections(read_order_lines(spark, source_dir))


def customer_attribute_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """(customer, name, segment) pairs in valid rows that differ from the loaded pair."""
    return audit.customer_attribute_changes(read_order_lines(spark, source_dir))


def product_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product ids seen under two or more (name, category, sub-category) tuples, each tuple with
    its first batch and row count.
    """
    return audit.product_name_variants(read_order_lines(spark, source_dir))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch: rows, rows arriving more than ``threshold_days`` after shipping (order date when
    the ship date is missing), and the largest delay.
    """
    return audit.late_arrivals(read_order_lines(spark, source_dir))


def sales_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery batch and order month: lines, sales and profit as known after that batch."""
    return audit.sales_as_known(read_order_lines(spark, source_dir))
