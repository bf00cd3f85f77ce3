"""The star schema: validation, surrogate keys, dimensions and the sales fact.

The warehouse is insert-only. A load appends dimension rows whose natural
key is unseen and facts whose ``row_id`` is unseen; it never updates or
deletes. Because of that, the content after loading batches one by one in
ascending ``batch_id`` is a function of each key's *first* appearance:

- a customer id keeps the name and segment of its first batch;
- a product, location or ship mode enters in its first batch;
- a fact is its ``row_id``'s earliest-received valid row.

:func:`build_star` computes that final content in two passes, with no
per-batch loop: one grouping-sets aggregation of every dimension's
first-seen keys and one reduction of each row id to its earliest valid row.
It numbers surrogate keys in (first batch, natural key) order. :func:`load_batch` is the
incremental loader for a single delivery; it numbers each batch's new keys
above the current maximum, in no set order. Both paths give the same rows, under
keys of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import (
    BUSINESS_COLUMNS,
    CUSTOMER_ATTRS,
    LOCATION_KEY,
    PRODUCT_KEY,
    SHIP_MODE_KEY,
    invalid_reason,
    is_valid_line,
)
from ledgerline.functions.dates import date_key, month_name
from ledgerline.functions.sizing import (
    BROADCAST_KEYS,
    BROADCAST_ROWS,
    bounded_broadcast,
    has_at_most,
    mark_repeated,
    repeated_keys,
    without_known_keys,
)
from ledgerline.session import cut_lineage, work_path
from ledgerline.sources.tables import earliest_copies, first_received

DIMENSION_NAMES = ("dim_customer", "dim_product", "dim_location", "dim_ship_mode", "dim_date")
FACT_COLUMNS = (
    "sales_key",
    "order_id",
    "order_date_key",
    "ship_date_key",
    "customer_key",
    "product_key",
    "location_key",
    "ship_mode_key",
    "sales",
    "quantity",
    "discount",
    "profit",
)


class LoadError(RuntimeError):
    """A batch breaks a warehouse key rule; nothing of it was written."""


@dataclass(frozen=True)
class Warehouse:
    """The six star tables."""

    dim_customer: DataFrame
    dim_product: DataFrame
    dim_location: DataFrame
    dim_ship_mode: DataFrame
    dim_date: DataFrame
    fact_sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_location": self.dim_location,
            "dim_ship_mode": self.dim_ship_mode,
            "dim_date": self.dim_date,
            "fact_sales": self.fact_sales,
        }

    def register_views(self, prefix: str = "") -> None:
        """Expose the tables to SQL callers as temporary views."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(prefix + name)


# ---------------------------------------------------------------- validation


def split_valid(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid lines, quarantined lines with the first broken rule in ``reason``)."""
    valid = lines.where(is_valid_line())
    bad = lines.where(~is_valid_line()).withColumn("reason", invalid_reason())
    return valid, bad


# ---------------------------------------------------------- surrogate keys


# Up to this many new keys are numbered by one sorted window in a single
# task; larger sets use the distributed numbering below.
SINGLE_TASK_KEYS = 1_000_000


def assign_surrogate_keys(
    new_rows: DataFrame,
    key_col: str,
    order_by: Sequence[str],
    start_after: int | Column = 0,
    single_task_keys: int = SINGLE_TASK_KEYS,
) -> DataFrame:
    """Number ``new_rows`` as ``start_after + 1 ...`` in ``order_by`` order, without gaps.

    ``order_by`` must identify a row; ``start_after`` is a number or a
    scalar column (such as a subquery on the current table). When the set holds at most
    ``single_task_keys`` rows (checked with a bounded count), one sorted
    window numbers it; its order is total, so a recomputation gives the same
    keys. Larger sets are range-partitioned and sorted, each row takes its
    position inside its partition from ``monotonically_increasing_id``
    (partition index in the upper bits), and a per-partition offset is
    added. Those numbered rows are checkpointed first so both uses see the
    same partitioning; the offset table has one row per partition, a size
    bounded by the partition count, and is broadcast.
    """
    order_cols = list(order_by)
    if new_rows.limit(single_task_keys + 1).count() <= single_task_keys:
        w = Window.orderBy(*order_cols)
        key = (_start(start_after) + F.row_number().over(w)).cast("long")
        return new_rows.select(key.alias(key_col), *new_rows.columns)
    ordered = new_rows.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    numbered = cut_lineage(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    pid = F.shiftright(F.col("_mid"), 33)
    counts = numbered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_before"))
    keyed = numbered.join(F.broadcast(offsets), pid == F.col("_pid"))
    position = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    key = (_start(start_after) + F.col("_before") + position + 1).cast("long")
    return keyed.select(key.alias(key_col), *new_rows.columns)


def _start(start_after: int | Column) -> Column:
    return start_after if isinstance(start_after, Column) else F.lit(start_after)


# ------------------------------------------------------------- first seen


def customer_first_variants(valid: DataFrame, rule: str = "first_batch") -> DataFrame:
    """Per customer id: its first batch, the name and segment it enters with, and
    how many (name, segment) variants that first batch holds.

    ``rule='first_batch'`` takes the variant of the first batch (the batch load);
    ``rule='earliest'`` takes the variant of the earliest-received valid row,
    ties by smaller ``row_id`` (the stream load, where a micro-batch may mix
    deliveries).
    """
    if rule == "earliest":
        first = valid.groupBy("customer_id").agg(
            F.min(F.struct("received_at", "row_id", "customer_name", "segment", "batch_id")).alias("_f")
        )
        return first.select(
            "customer_id",
            F.col("_f.batch_id").alias("first_batch"),
            F.lit(1).cast("long").alias("variants"),
            F.col("_f.customer_name").alias("customer_name"),
            F.col("_f.segment").alias("segment"),
        )
    per_batch = (
        valid.select("customer_id", "batch_id", "customer_name", "segment")
        .distinct()
        .groupBy("customer_id", "batch_id")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.min(F.struct("customer_name", "segment")).alias("_v"),
        )
    )
    first = per_batch.groupBy("customer_id").agg(F.min(F.struct("batch_id", "variants", "_v")).alias("_f"))
    return first.select(
        "customer_id",
        F.col("_f.batch_id").alias("first_batch"),
        F.col("_f.variants").alias("variants"),
        F.col("_f._v.customer_name").alias("customer_name"),
        F.col("_f._v.segment").alias("segment"),
    )


def raise_on_customer_conflicts(first_variants: DataFrame, sample: int = 20) -> None:
    """Fail when a new customer id enters with two or more (name, segment) variants."""
    bad = first_variants.where(F.col("variants") > 1).select("customer_id", "first_batch").limit(sample).collect()
    if bad:
        listed = ", ".join(f"{r.customer_id} ({r.first_batch})" for r in bad)
        raise LoadError(f"new customer ids with several name/segment variants in one batch: {listed}")


def first_seen(valid: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct natural keys with the first batch that carries each."""
    return valid.groupBy(*keys).agg(F.min("batch_id").alias("first_batch"))


def order_dates(valid: DataFrame) -> DataFrame:
    """Distinct dates used as an order or ship date."""
    return (
        valid.select(F.explode(F.array("order_date", "ship_date")).alias("full_date"))
        .where(F.col("full_date").isNotNull())
        .distinct()
    )


def date_rows(dates: DataFrame) -> DataFrame:
    """Calendar attributes of distinct dates, keyed by yyyymmdd."""
    d = F.col("full_date")
    return dates.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day_num"),
        F.month(d).alias("month_num"),
        month_name(d).alias("month_name"),
        F.quarter(d).alias("calendar_quarter"),
        F.year(d).alias("calendar_year"),
    )


# --------------------------------------------------------------- fact rows


def lookup_side(dimension: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """A stored dimension marked for looking up all facts in it.

    Up to ``limit`` rows it is broadcast, and the facts stay where they are.
    A larger one is hashed in partitions, which spares the facts a sort.
    """
    return F.broadcast(dimension) if has_at_most(dimension, limit) else dimension.hint("shuffle_hash")


def resolve_fact(
    facts: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_location: DataFrame,
    dim_ship_mode: DataFrame,
) -> DataFrame:
    """Look up the four surrogate keys by the full natural keys and shape fact rows.

    The dimensions may carry join hints (see :func:`lookup_side`). The
    smallest ones come first: each lookup replaces long texts by a key, so
    less is left to shuffle when a large dimension needs it.
    """
    joined = (
        facts.join(dim_ship_mode.select("ship_mode_key", *SHIP_MODE_KEY), list(SHIP_MODE_KEY))
        .join(dim_location.select("location_key", *LOCATION_KEY), list(LOCATION_KEY))
        .join(dim_product.select("product_key", *PRODUCT_KEY), list(PRODUCT_KEY))
        .join(dim_customer.select("customer_key", "customer_id"), "customer_id")
    )
    return joined.select(
        F.col("row_id").alias("sales_key"),
        "order_id",
        date_key("order_date").alias("order_date_key"),
        date_key("ship_date").alias("ship_date_key"),
        "customer_key",
        "product_key",
        "location_key",
        "ship_mode_key",
        "sales",
        "quantity",
        "discount",
        "profit",
        F.year("order_date").alias("order_year"),
    )


# ------------------------------------------------------------ one-shot star


KEY_SETS: dict[str, tuple[str, ...]] = {
    "customer": ("customer_id", "_batch_no", "customer_name", "segment"),
    "product": PRODUCT_KEY,
    "location": LOCATION_KEY,
    "ship_mode": SHIP_MODE_KEY,
    "order_date": ("order_date",),
    "ship_date": ("ship_date",),
}
# Deliveries are few (one per period); their ordinals are broadcast after a size check.
MAX_BROADCAST_BATCHES = 1_000_000


def batch_ordinals(lines: DataFrame) -> DataFrame:
    """(batch_id, _batch_no): each delivery's position in ascending batch order, stored.

    Aggregating the minimum of an integer runs as a hash aggregate, where the
    minimum of a string needs a sort-based one; the table maps back.
    """
    ids = lines.select("batch_id").distinct()
    return cut_lineage(assign_surrogate_keys(ids, "_batch_no", ["batch_id"]), "batch_ordinals")


def with_batch_numbers(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines with ``_batch_no``, the ordinal table) for hash-aggregated first batches."""
    ordinals = batch_ordinals(lines)
    small = ordinals.limit(MAX_BROADCAST_BATCHES + 1).count() <= MAX_BROADCAST_BATCHES
    return lines.join(F.broadcast(ordinals) if small else ordinals, "batch_id"), ordinals


def batch_of_number(df: DataFrame, ordinals: DataFrame, number_col: str, out_col: str) -> DataFrame:
    """Replace a batch ordinal column by its ``batch_id``; adaptive execution broadcasts the names when small."""
    names = ordinals.select(F.col("_batch_no").alias(number_col), F.col("batch_id").alias(out_col))
    return df.join(names, number_col).drop(number_col)


def first_seen_keys(valid: DataFrame) -> DataFrame:
    """Every dimension's distinct natural keys with their first batch, in one pass.

    One aggregation over grouping sets (one set per dimension) reads the
    lines once and combines map-side in a hash aggregate over the batch
    ordinal; ``key_set`` names the dimension of each output row. Customer
    rows keep their batch so the first batch's variants can be checked.
    """
    ordinals = batch_ordinals(valid)
    small = ordinals.limit(MAX_BROADCAST_BATCHES + 1).count() <= MAX_BROADCAST_BATCHES
    numbered = valid.join(F.broadcast(ordinals) if small else ordinals, "batch_id")
    columns = sorted({c for cols in KEY_SETS.values() for c in cols})
    sets = [[F.col(c) for c in cols] for cols in KEY_SETS.values()]
    agg = numbered.groupingSets(sets, *columns).agg(
        F.min("_batch_no").alias("_first_no"), F.grouping_id().alias("_gid")
    )
    gid_of = {}
    for name, cols in KEY_SETS.items():
        gid_of[name] = sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in cols)
    label = None
    for name, gid in gid_of.items():
        cond = F.col("_gid") == gid
        label = F.when(cond, name) if label is None else label.when(cond, name)
    names = ordinals.select(F.col("_batch_no").alias("_first_no"), F.col("batch_id").alias("first_batch"))
    return agg.withColumn("key_set", label).drop("_gid").join(F.broadcast(names) if small else names, "_first_no")


def _customers_from_keys(keys: DataFrame) -> DataFrame:
    per_batch = (
        keys.where(F.col("key_set") == "customer")
        .groupBy("customer_id", "_batch_no", "first_batch")
        .agg(F.count(F.lit(1)).alias("variants"), F.min(F.struct("customer_name", "segment")).alias("_v"))
    )
    first = per_batch.groupBy("customer_id").agg(
        F.min(F.struct("_batch_no", "first_batch", "variants", "_v")).alias("_f")
    )
    return first.select(
        "customer_id",
        F.col("_f.first_batch").alias("first_batch"),
        F.col("_f.variants").alias("variants"),
        F.col("_f._v.customer_name").alias("customer_name"),
        F.col("_f._v.segment").alias("segment"),
    )


def build_star(lines: DataFrame, customer_rule: str = "first_batch") -> Warehouse:
    """The warehouse content after loading every batch of ``lines`` in order.

    ``lines`` carries the business columns plus ``batch_id`` and
    ``received_at``. Two passes over the lines: one aggregation of every
    dimension's first-seen keys (small; checkpointed) and one reduction of
    each row id to its earliest valid row (the facts). Dimensions are
    numbered and checkpointed before the fact joins them. Raises
    :class:`LoadError` when a customer id enters with two variants in its
    first batch (that batch would fail to load).
    """
    valid = lines.where(is_valid_line())
    if customer_rule == "first_batch":
        keys = cut_lineage(first_seen_keys(valid))
        customers = cut_lineage(_customers_from_keys(keys))  # checked, counted and numbered
        raise_on_customer_conflicts(customers)
    else:
        keys = cut_lineage(first_seen_keys(valid))
        customers = customer_first_variants(valid, customer_rule)

    def numbered(name: str, key_col: str, natural: Sequence[str]) -> DataFrame:
        rows = keys.where(F.col("key_set") == name).select("first_batch", *natural)
        return cut_lineage(assign_surrogate_keys(rows, key_col, ["first_batch", *natural]).drop("first_batch"))

    dim_customer = cut_lineage(
        assign_surrogate_keys(
            customers.select("first_batch", *CUSTOMER_ATTRS), "customer_key", ["first_batch", "customer_id"]
        ).drop("first_batch")
    )
    dim_product = numbered("product", "product_key", PRODUCT_KEY)
    dim_location = numbered("location", "location_key", LOCATION_KEY)
    dim_ship_mode = numbered("ship_mode", "ship_mode_key", SHIP_MODE_KEY)
    dates = (
        keys.where(F.col("key_set").isin("order_date", "ship_date"))
        .select(F.coalesce("order_date", "ship_date").alias("full_date"))
        .distinct()
    )
    dim_date = cut_lineage(date_rows(dates))

    facts = first_received(valid.select(*BUSINESS_COLUMNS, "batch_id", "received_at"))
    fact_sales = resolve_fact(facts, *map(lookup_side, (dim_customer, dim_product, dim_location, dim_ship_mode)))
    return Warehouse(dim_customer, dim_product, dim_location, dim_ship_mode, dim_date, fact_sales)


# ---------------------------------------------------------- table storage


def table_paths(location: str) -> dict[str, str]:
    base = location.rstrip("/")
    names = (*DIMENSION_NAMES, "fact_sales", "staging", "quarantine", "batch_log")
    return {name: f"{base}/{name}" for name in names}


def write_fact_table(fact: DataFrame, table: str, bucket_by: str, buckets: int, mode: str = "overwrite") -> None:
    """Save facts as a catalog table partitioned by ``order_year`` and bucketed on one key.

    Joins and aggregations on ``bucket_by`` between tables bucketed the same
    way then run without a shuffle of the fact.
    """
    cols = [*FACT_COLUMNS, "order_year"]
    (
        fact.select(*cols)
        .write.mode(mode)
        .partitionBy("order_year")
        .bucketBy(buckets, bucket_by)
        .sortBy("order_date_key")
        .format("parquet")
        .saveAsTable(table)
    )


def write_fact_layout(fact: DataFrame, path: str, mode: str = "overwrite", ordered: bool = True) -> None:
    """Write facts partitioned by ``order_year``, sorted by ``order_date_key`` in each partition.

    Rows are range-partitioned on (date key, sales key) so every task writes
    a contiguous date range into one or two year folders, and a single busy
    date can still split across tasks. Files in a year folder therefore hold
    ascending date keys, file after file, and a date-range filter prunes
    both folders (by year) and row groups (by date-key statistics). With
    ``ordered=False`` (appends of one delivery) rows are spread by sales key
    instead, and each file is sorted by date key on its own.
    """
    cols = [*FACT_COLUMNS, "order_year"] if "order_year" in fact.columns else list(FACT_COLUMNS)
    selected = fact.select(*cols)
    if ordered:
        spread = selected.repartitionByRange("order_date_key", "sales_key")
    else:
        # Appends: spread rows evenly by sales key (no sampling job); every
        # file is still sorted by date key.
        spread = selected.repartition("sales_key")
    # Leading with the partition column keeps the writer from re-sorting each
    # task by year alone, which would lose the date order inside a year.
    order = ["order_year", "order_date_key", "sales_key"] if "order_year" in cols else ["order_date_key", "sales_key"]
    laid_out = spread.sortWithinPartitions(*order)
    writer = laid_out.write.mode(mode)
    if "order_year" in cols:
        writer = writer.partitionBy("order_year")
    writer.parquet(path)


def write_warehouse(wh: Warehouse, location: str) -> Warehouse:
    """Write all six tables under ``location`` (replacing them) and return them read back."""
    spark = wh.fact_sales.sparkSession
    paths = table_paths(location)
    for name in DIMENSION_NAMES:
        getattr(wh, name).write.mode("overwrite").parquet(paths[name])
    write_fact_layout(wh.fact_sales, paths["fact_sales"])
    return read_warehouse(spark, location)


def read_warehouse(spark: SparkSession, location: str, fact_table: str | None = None) -> Warehouse:
    """The stored tables; the fact comes from the catalog table ``fact_table`` when given."""
    paths = table_paths(location)
    tables = {name: spark.read.parquet(paths[name]) for name in DIMENSION_NAMES}
    tables["fact_sales"] = spark.table(fact_table) if fact_table else spark.read.parquet(paths["fact_sales"])
    return Warehouse(**tables)


# ------------------------------------------------------ incremental loader


#: Columns of the stored tables; with them given, opening a table reads no file.
TABLE_SCHEMAS: dict[str, str] = {
    "dim_customer": "customer_key long, customer_id string, customer_name string, segment string",
    "dim_product": "product_key long, " + ", ".join(f"{c} string" for c in PRODUCT_KEY),
    "dim_location": "location_key long, " + ", ".join(f"{c} string" for c in LOCATION_KEY),
    "dim_ship_mode": "ship_mode_key long, " + ", ".join(f"{c} string" for c in SHIP_MODE_KEY),
    "dim_date": "date_key int, full_date date, day_num int, month_num int, month_name string, "
    "calendar_quarter int, calendar_year int",
    "fact_sales": "sales_key long, order_id string, order_date_key int, ship_date_key int, customer_key long, "
    "product_key long, location_key long, ship_mode_key long, sales decimal(10,4), quantity int, "
    "discount decimal(4,2), profit decimal(10,4), order_year int",
    "batch_log": "batch_label string, loaded_at timestamp_ntz",
}


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or None before its first load."""
    try:
        return spark.read.schema(TABLE_SCHEMAS[path.rsplit("/", 1)[-1]]).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


#: Every delivery is compared with the stored dimensions. Beyond this many rows they are hashed
#: in partitions, since a broadcast would bring them to the driver with each delivery.
DELIVERY_BROADCAST_ROWS = 20_000


def _stored_dimension(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored dimension, ready to be joined with a delivery; None before its first load."""
    stored = _existing(spark, path)
    if stored is None or has_at_most(stored, DELIVERY_BROADCAST_ROWS):
        return stored
    return stored.hint("shuffle_hash")


def _stored_facts(spark: SparkSession, paths: dict[str, str], fact_table: str | None) -> DataFrame | None:
    """The stored facts, from the catalog table ``fact_table`` when given; None before the first load."""
    if fact_table:
        return spark.table(fact_table) if spark.catalog.tableExists(fact_table) else None
    return _existing(spark, paths["fact_sales"])


def _append_new_keys(new_keys: DataFrame, existing: DataFrame | None, key_col: str, natural: Sequence[str], path: str) -> None:
    """Append keys absent from ``existing``, numbered above its largest key.

    Every task numbers its own rows from a base of its own, so a delivery of
    any size needs no sort and no extra job; the keys are unique 64-bit
    numbers with gaps. They are fixed once written.
    """
    start: int | Column = 0
    if existing is not None:
        new_keys = new_keys.join(existing.select(*natural), list(natural), "left_anti")
        start = existing.select(F.coalesce(F.max(key_col), F.lit(0)).cast("long")).scalar()
    key = _start(start) + F.monotonically_increasing_id() + 1
    new_keys.select(key.alias(key_col), *new_keys.columns).write.mode("append").parquet(path)


def _run_concurrently(steps: Sequence[Callable[[], None]]) -> None:
    """Run independent write steps as concurrent Spark jobs; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


def load_batch(
    spark: SparkSession,
    location: str,
    batch: DataFrame,
    batch_label: str,
    customer_rule: str = "first_batch",
    fact_table: str | None = None,
    fact_buckets: int = 64,
    database: str | None = None,
    uniform_customers: bool = False,
    suspects: DataFrame | None = None,
) -> None:
    """Load one delivery into the warehouse at ``location``; idempotent.

    Steps: validate (a key-rule failure raises before anything is written),
    replace the quarantine partition of the batch, replace the staging
    table, append unseen dimension rows, append unseen facts, log the batch.
    Every append is an anti-join against what is already stored, so a rerun
    after a stop at any step completes the batch without doubling rows.

    With ``fact_table``, facts go to that catalog table, partitioned by order
    year and bucketed by sales key into ``fact_buckets`` buckets: the check
    for already-loaded row ids then reads the stored keys already
    partitioned and shuffles only the delivery, however large either is.

    ``database`` names the catalog database that
    :func:`ledgerline.operators.catalog.create_warehouse` made for
    ``location``; its tables then show the new rows and order years.
    ``uniform_customers`` says that every customer of the batch is known to
    have one name and segment in it, which saves looking for conflicts.
    ``suspects`` holds every ``row_id`` that the batch repeats or that may be
    loaded already, which saves looking for the others; by default, all are looked for.
    """
    paths = table_paths(location)
    lines = batch.select(*BUSINESS_COLUMNS, "batch_id", "received_at")
    valid, bad = split_valid(lines)

    existing_customers = _stored_dimension(spark, paths["dim_customer"])
    if not uniform_customers:
        customers = customer_first_variants(valid, customer_rule)
        if existing_customers is not None:
            customers = customers.join(existing_customers.select("customer_id"), "customer_id", "left_anti")
        if customer_rule == "first_batch":
            raise_on_customer_conflicts(customers)

    def write_quarantine() -> None:
        (
            bad.withColumn("batch_label", F.lit(batch_label))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_label")
            .parquet(paths["quarantine"])
        )

    def write_staging() -> None:
        valid.select(*BUSINESS_COLUMNS, "batch_id", "received_at").write.mode("overwrite").parquet(paths["staging"])

    _run_concurrently([write_quarantine, write_staging])
    staged = spark.read.schema(lines.schema).parquet(paths["staging"])

    def append_customers() -> None:
        entering = staged.select(*CUSTOMER_ATTRS).distinct() if uniform_customers else customers
        _append_new_keys(
            entering.select(*CUSTOMER_ATTRS),
            existing_customers,
            "customer_key",
            ["customer_id"],
            paths["dim_customer"],
        )

    def appender(name: str, key_col: str, natural: Sequence[str]):
        def append() -> None:
            existing = _stored_dimension(spark, paths[name])
            _append_new_keys(staged.select(*natural).distinct(), existing, key_col, natural, paths[name])

        return append

    def append_dates() -> None:
        existing_dates = _existing(spark, paths["dim_date"])
        dates = date_rows(order_dates(staged))
        if existing_dates is not None:
            dates = dates.join(existing_dates.select("date_key"), "date_key", "left_anti")
        dates.write.mode("append").parquet(paths["dim_date"])

    # The five dimensions depend only on the staged batch: append them as
    # concurrent jobs.
    _run_concurrently(
        [
            append_customers,
            appender("dim_product", "product_key", PRODUCT_KEY),
            appender("dim_location", "location_key", LOCATION_KEY),
            appender("dim_ship_mode", "ship_mode_key", SHIP_MODE_KEY),
            append_dates,
        ]
    )

    stored_facts = _stored_facts(spark, paths, fact_table)
    received = earliest_copies(staged) if suspects is None else first_received(staged, repeated=suspects.distinct())
    facts = without_known_keys(received, stored_facts, "row_id", "sales_key", suspects=suspects)
    dims = [_stored_dimension(spark, paths[n]) for n in ("dim_customer", "dim_product", "dim_location", "dim_ship_mode")]
    new_facts = resolve_fact(facts, *dims)
    if fact_table:
        write_fact_table(new_facts, fact_table, "sales_key", fact_buckets, mode="append")
    else:
        write_fact_layout(new_facts, paths["fact_sales"], mode="append", ordered=False)

    if database:
        spark.catalog.recoverPartitions(f"{database}.fact_sales")
        for name in ("staging", *DIMENSION_NAMES, "fact_sales"):
            spark.catalog.refreshTable(f"{database}.{name}")
    entry = spark.range(0, 1, 1, 1).select(F.lit(batch_label).alias("batch_label"), F.localtimestamp().alias("loaded_at"))
    entry.write.mode("append").parquet(paths["batch_log"])


def batches_with_customer_variants(lines: DataFrame) -> set[str]:
    """Ids of the batches in which some customer has several names or segments (at most one id per batch)."""
    attrs = F.struct("customer_name", "segment")
    ranges = lines.where(is_valid_line()).groupBy("batch_id", "customer_id").agg(F.min(attrs).alias("low"), F.max(attrs).alias("high"))
    return {r.batch_id for r in ranges.where("low <> high").select("batch_id").distinct().collect()}


def loaded_batches(spark: SparkSession, location: str) -> set[str]:
    """Labels of batches whose load completed (the batch log is small: one row per run)."""
    log = _existing(spark, table_paths(location)["batch_log"])
    if log is None:
        return set()
    return {r.batch_label for r in log.select("batch_label").distinct().collect()}


def load_batches(
    spark: SparkSession,
    location: str,
    lines: DataFrame,
    batch_ids: Sequence[str] | None = None,
    skip_loaded: bool = True,
    fact_table: str | None = None,
    database: str | None = None,
) -> Warehouse:
    """Load the given batches of ``lines`` (all, by default) in ascending order.

    With ``skip_loaded`` a batch already in the batch log is not run again;
    without it, the rerun still adds nothing because every append is
    anti-joined against stored keys. ``fact_table`` and ``database`` are
    passed on to :func:`load_batch`. Into a warehouse without facts, only row
    ids that several of the lines carry can be loaded twice; they are found
    once, and each run looks for no others.
    """
    if batch_ids is None:
        batch_ids = [r.batch_id for r in lines.select("batch_id").distinct().orderBy("batch_id").collect()]
    done = loaded_batches(spark, location) if skip_loaded else set()
    left = sorted(set(batch_ids) - done)
    if left:
        # One pass deals the source out to a folder for each delivery; every run reads only its own.
        lines = lines.select(*BUSINESS_COLUMNS, "batch_id", "received_at").where(F.col("batch_id").isin(left))
        stored_facts = _stored_facts(spark, table_paths(location), fact_table)
        empty = stored_facts is None or stored_facts.isEmpty()
        if empty:
            repeated = repeated_keys(lines, "row_id")
            lines = mark_repeated(lines, bounded_broadcast(repeated, BROADCAST_KEYS), "row_id", "suspect")
        deliveries = work_path(spark, "deliveries")
        lines.hint("rebalance", "batch_id").withColumn("delivery", F.col("batch_id")).write.partitionBy("delivery").parquet(deliveries)
        folders = spark.read.schema(T.StructType([*lines.schema, T.StructField("delivery", T.StringType())])).parquet(deliveries)
        varied = batches_with_customer_variants(folders)
    for bid in left:
        delivery = folders.where(F.col("delivery") == bid)
        load_batch(
            spark,
            location,
            delivery,
            bid,
            fact_table=fact_table,
            database=database,
            uniform_customers=bid not in varied,
            suspects=delivery.where("suspect").select("row_id") if empty else None,
        )
    return read_warehouse(spark, location, fact_table)


def star_view(wh: Warehouse) -> DataFrame:
    """Facts joined back to their natural attributes, one row per fact."""
    f = wh.fact_sales
    return (
        f.join(wh.dim_customer, "customer_key")
        .join(wh.dim_product, "product_key")
        .join(wh.dim_location, "location_key")
        .join(wh.dim_ship_mode, "ship_mode_key")
        .select(
            "sales_key",
            "order_id",
            "order_date_key",
            "ship_date_key",
            "customer_id",
            "customer_name",
            "segment",
            "product_id",
            "product_name",
            "category",
            "sub_category",
            "city",
            "state",
            "postal_code",
            "region",
            "country",
            "ship_mode",
            "sales",
            "quantity",
            "discount",
            "profit",
        )
    )

