"""Delivery audits: what each batch brought and what the insert-only load ignored.

The warehouse keeps the first valid version of every line and customer.
These reports make the rest visible: per-batch reconciliation, later
corrections, changed customer attributes, product variants and late rows.
Each is a few aggregations keyed by row id, customer or batch, with first
batches taken over batch ordinals so they stay hash aggregates; the hot
customer only ever meets map-side combining, never a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import PRODUCT_KEY, is_valid_line
from ledgerline.operators.warehouse import (
    assign_surrogate_keys,
    batch_of_number,
    with_batch_numbers,
)
from ledgerline.session import cut_lineage


def batch_reconciliation(lines: DataFrame) -> DataFrame:
    """Per batch: all rows, invalid rows, distinct valid ids, ids already loaded by an
    earlier batch, new facts, and the new facts' sales and profit.

    A new fact's measures are those of its earliest-received valid row in
    the batch.
    """
    valid = is_valid_line()
    totals = lines.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~valid).alias("invalid_rows"),
    )
    per_id = (
        lines.where(valid)
        .groupBy("row_id", "batch_id")
        .agg(F.min(F.struct("received_at", "sales", "profit")).alias("_first"))
    )
    first_batch = F.min("batch_id").over(Window.partitionBy("row_id"))
    marked = per_id.withColumn("_new", F.col("batch_id") == first_batch)
    per_batch = marked.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("valid_ids"),
        F.count_if(~F.col("_new")).alias("already_loaded"),
        F.count_if(F.col("_new")).alias("new_facts"),
        F.sum(F.when(F.col("_new"), F.col("_first.sales"))).cast("decimal(20,4)").alias("new_sales"),
        F.sum(F.when(F.col("_new"), F.col("_first.profit"))).cast("decimal(20,4)").alias("new_profit"),
    )
    return totals.join(per_batch, "batch_id", "left").select(
        "batch_id",
        "total_rows",
        "invalid_rows",
        F.coalesce("valid_ids", F.lit(0)).cast("long").alias("valid_ids"),
        F.coalesce("already_loaded", F.lit(0)).cast("long").alias("already_loaded"),
        F.coalesce("new_facts", F.lit(0)).cast("long").alias("new_facts"),
        "new_sales",
        "new_profit",
    )


def ignored_corrections(lines: DataFrame) -> DataFrame:
    """Later valid copies of a loaded line whose measures differ from the loaded one."""
    # Exact copies collapse map-side first, so a line delivered many times
    # reaches the join once per distinct delivery.
    valid = (
        lines.where(is_valid_line())
        .select("row_id", "batch_id", "received_at", "sales", "quantity", "discount", "profit")
        .distinct()
    )
    loaded = (
        valid.groupBy("row_id")
        .agg(F.min(F.struct("received_at", "sales", "quantity", "discount", "profit")).alias("_l"))
    )
    changed = (
        (F.col("sales") != F.col("_l.sales"))
        | (F.col("quantity") != F.col("_l.quantity"))
        | (F.col("discount") != F.col("_l.discount"))
        | (F.col("profit") != F.col("_l.profit"))
    )
    return (
        valid.join(loaded, "row_id")
        .where(changed)
        .select(
            "row_id",
            "batch_id",
            "received_at",
            F.col("_l.sales").alias("loaded_sales"),
            F.col("sales").alias("later_sales"),
            F.col("_l.profit").alias("loaded_profit"),
            F.col("profit").alias("later_profit"),
        )
    )


def customer_attribute_changes(lines: DataFrame) -> DataFrame:
    """(customer, name, segment) pairs in valid rows that differ from the loaded pair."""
    valid, ordinals = with_batch_numbers(lines.where(is_valid_line()))
    pairs = valid.groupBy("customer_id", "customer_name", "segment").agg(
        F.min("_batch_no").alias("_first_no"), F.count(F.lit(1)).alias("rows")
    )
    # The loaded pair is the (smallest) pair of the customer's first batch.
    first = pairs.groupBy("customer_id").agg(F.min("_first_no").alias("_first_no"))
    loaded = (
        pairs.join(first, ["customer_id", "_first_no"])
        .groupBy("customer_id")
        .agg(F.min(F.struct("customer_name", "segment")).alias("_l"))
        .select("customer_id", F.col("_l.customer_name").alias("loaded_name"), F.col("_l.segment").alias("loaded_segment"))
    )
    pairs = batch_of_number(pairs, ordinals, "_first_no", "first_batch_id")
    return (
        pairs.join(loaded, "customer_id")
        .where((F.col("customer_name") != F.col("loaded_name")) | (F.col("segment") != F.col("loaded_segment")))
        .select(
            "customer_id",
            "loaded_name",
            "loaded_segment",
            F.col("customer_name").alias("other_name"),
            F.col("segment").alias("other_segment"),
            "first_batch_id",
            "rows",
        )
    )


def product_name_variants(lines: DataFrame) -> DataFrame:
    """Product ids seen under two or more (name, category, sub-category) tuples,
    each tuple with its first batch and row count."""
    valid, ordinals = with_batch_numbers(lines.where(is_valid_line()))
    tuples = valid.groupBy(*PRODUCT_KEY).agg(F.min("_batch_no").alias("_first_no"), F.count(F.lit(1)).alias("rows"))
    n = F.count(F.lit(1)).over(Window.partitionBy("product_id"))
    multi = tuples.withColumn("_n", n).where(F.col("_n") > 1).drop("_n")
    return batch_of_number(multi, ordinals, "_first_no", "first_batch_id").select(
        *PRODUCT_KEY, "first_batch_id", "rows"
    )


def late_arrivals(lines: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Per batch: rows, rows arriving more than ``threshold_days`` after shipping
    (order date when the ship date is missing), and the largest delay."""
    shipped = F.coalesce(F.col("ship_date"), F.col("order_date"))
    delay = F.datediff(F.to_date(F.col("received_at")), shipped)
    return lines.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(delay > threshold_days).alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def customer_key_assignment(lines: DataFrame) -> DataFrame:
    """Customer keys as the batch-by-batch load assigns them, with the introducing batch.

    Each batch's unseen ids are numbered after the largest key so far; in one
    pass that is the numbering of ids in (first batch, id) order.
    """
    valid, ordinals = with_batch_numbers(lines.where(is_valid_line()))
    first = batch_of_number(
        valid.groupBy("customer_id").agg(F.min("_batch_no").alias("_first_no")), ordinals, "_first_no", "first_batch_id"
    )
    return assign_surrogate_keys(first, "customer_key", ["first_batch_id", "customer_id"]).select(
        "customer_id", "customer_key", "first_batch_id"
    )


def sales_as_known(lines: DataFrame) -> DataFrame:
    """Sales per order month as known after each delivery batch, late lines and corrections applied.

    After a batch, a line counts with its latest valid version so far. Each
    version is turned into what it changes: it adds its own amounts and takes
    back those of the version before. Summed per batch and month, these few
    changes give the state after every batch by a running sum, so no line is
    read once per batch. Months keep their state through batches that don't
    touch them; months without known lines are left out.
    """
    version = F.struct("received_at", F.trunc("order_date", "month").alias("year_month"), "sales", "profit")
    versions = lines.where(is_valid_line()).groupBy("row_id", "batch_id").agg(F.max(version).alias("new"))
    versions = versions.withColumn("old", F.lag("new").over(Window.partitionBy("row_id").orderBy("batch_id")))
    part = lambda name, sign: F.struct(
        F.col(f"{name}.year_month").alias("year_month"),
        F.lit(sign).cast("long").alias("lines"),
        (F.col(f"{name}.sales") * sign).cast("decimal(20,4)").alias("sales"),
        (F.col(f"{name}.profit") * sign).cast("decimal(20,4)").alias("profit"),
    )
    amounts = ["lines", "sales", "profit"]
    changes = versions.select("batch_id", F.inline(F.array(part("new", 1), part("old", -1)))).where("year_month IS NOT NULL")
    changes = changes.groupBy("batch_id", "year_month").agg(*[F.sum(c).alias(c) for c in amounts])

    # One row per batch and, below, per changed month and batch: small whatever the number of lines.
    batches = lines.select("batch_id").distinct().withColumn("number", F.row_number().over(Window.orderBy("batch_id")))
    batches = cut_lineage(batches, "batches")
    month = Window.partitionBy("year_month").orderBy("number")
    last = batches.agg(F.max("number")).first()[0] or 0
    states = changes.join(batches, "batch_id").select(
        "year_month", "number", F.lead("number", 1, last + 1).over(month).alias("next"), *[F.sum(c).over(month).alias(c) for c in amounts]
    )
    states = states.where("lines > 0").withColumn("number", F.explode(F.sequence("number", F.col("next") - 1)))
    return states.join(batches, "number").select(
        "batch_id",
        "year_month",
        F.col("lines").alias("known_lines"),
        F.col("sales").cast("decimal(20,4)").alias("known_sales"),
        F.col("profit").cast("decimal(20,4)").alias("known_profit"),
    )
