"""Warehouse reports over the star schema.

Every report starts from the fact table and joins only the dimensions it
needs. Calendar parts come from the ``yyyymmdd`` date keys themselves, so no
report joins the date dimension (every key has a parent row there; see
:func:`orphan_facts`). Money stays decimal and is summed exactly; ratios are
rounded with :func:`ledgerline.functions.numeric.round_ratio`.

Windows without a partition run only over tables bounded by the calendar
(months, years) or over an already limited top-k, never over facts or
customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import key_to_date
from ledgerline.functions.numeric import percent, round_ratio
from ledgerline.functions.sizing import bounded_broadcast
from ledgerline.operators.warehouse import Warehouse
from ledgerline.session import cut_lineage


def _year(key: str = "order_date_key") -> Column:
    return F.floor(F.col(key) / 10000).cast("int")


def _month(key: str = "order_date_key") -> Column:
    return (F.floor(F.col(key) / 100) % 100).cast("int")


def _month_name_of(year: Column, month: Column) -> Column:
    return F.date_format(F.make_date(year, month, F.lit(1)), "MMMM")


def _with_product(wh: Warehouse, *cols: str) -> DataFrame:
    return wh.fact_sales.join(wh.dim_product.select("product_key", *cols), "product_key")


# ------------------------------------------------------------------ KPI layer


def kpi_category_year(wh: Warehouse, view_name: str | None = "kpi_category_year") -> DataFrame:
    """Per category and order year: orders, units, sales, profit, margin % and mean discount.

    An order spanning categories counts once in each. Registered as a
    temporary view (replaced on each call) when ``view_name`` is given.
    """
    agg = (
        _with_product(wh, "category")
        .groupBy("category", _year().alias("calendar_year"))
        .agg(
            F.countDistinct("order_id").alias("total_orders"),
            F.sum("quantity").cast("long").alias("total_units"),
            F.sum("sales").alias("total_sales"),
            F.sum("profit").alias("total_profit"),
            F.sum("discount").alias("_disc"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    out = agg.select(
        "category",
        "calendar_year",
        "total_orders",
        "total_units",
        "total_sales",
        "total_profit",
        percent("total_profit", "total_sales").alias("margin_pct"),
        round_ratio("_disc", "_n", 3).alias("avg_discount"),
    )
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


def kpi_by_date_range(
    wh: Warehouse,
    start: dt.date | str = "2017-01-01",
    end: dt.date | str = "2017-12-31",
) -> DataFrame:
    """One KPI row for the inclusive order-date range [start, end].

    The filter is on the fact's date key and partition column, so only the
    years in range are scanned and row groups outside the keys are skipped.
    An empty range gives zero counts and null amounts.
    """
    s = dt.date.fromisoformat(str(start))
    e = dt.date.fromisoformat(str(end))
    s_key = s.year * 10000 + s.month * 100 + s.day
    e_key = e.year * 10000 + e.month * 100 + e.day
    facts = wh.fact_sales
    if "order_year" in facts.columns:
        facts = facts.where(F.col("order_year").between(s.year, e.year))
    facts = facts.where(F.col("order_date_key").between(s_key, e_key))
    agg = facts.agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.countDistinct("customer_key").alias("total_customers"),
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
    )
    return agg.select(
        F.lit(s).alias("period_start"),
        F.lit(e).alias("period_end"),
        "total_orders",
        "total_customers",
        "total_sales",
        "total_profit",
        percent("total_profit", "total_sales").alias("margin_pct"),
        round_ratio("total_sales", "total_orders", 2).alias("avg_order_value"),
    )


def kpi_by_quarter(wh: Warehouse) -> DataFrame:
    """The date-range KPI row of every calendar quarter from the first to the last order.

    One aggregation pass keyed by quarter; the quarter list comes from the
    date range (a handful of rows) so empty quarters appear with zero counts.
    """
    f = wh.fact_sales
    q_start = F.make_date(_year(), ((F.quarter(key_to_date("order_date_key")) - 1) * 3 + 1), F.lit(1))
    per_q = f.groupBy(q_start.alias("period_start")).agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.countDistinct("customer_key").alias("total_customers"),
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
    )
    span = per_q.agg(F.min("period_start").alias("lo"), F.max("period_start").alias("hi"))
    quarters = span.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 3 MONTHS"))).alias("period_start")
    )
    joined = quarters.join(per_q, "period_start", "left")
    return joined.select(
        "period_start",
        F.date_sub(F.add_months("period_start", 3), 1).alias("period_end"),
        F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce("total_customers", F.lit(0)).cast("long").alias("total_customers"),
        "total_sales",
        "total_profit",
        percent("total_profit", "total_sales").alias("margin_pct"),
        round_ratio("total_sales", "total_orders", 2).alias("avg_order_value"),
    )


def sales_by_region_category(wh: Warehouse) -> DataFrame:
    """Sales per region and product category, in no set order."""
    return (
        wh.fact_sales.join(wh.dim_location.select("location_key", "region"), "location_key")
        .join(wh.dim_product.select("product_key", "category"), "product_key")
        .groupBy("region", "category")
        .agg(F.sum("sales").alias("total_sales"))
    )


# ------------------------------------------------------------------ analyses


def sales_detail(wh: Warehouse) -> DataFrame:
    """Every fact with its order date, customer, product, place and ship mode."""
    return (
        wh.fact_sales.join(wh.dim_customer, "customer_key")
        .join(wh.dim_product, "product_key")
        .join(wh.dim_location, "location_key")
        .join(wh.dim_ship_mode, "ship_mode_key")
        .join(wh.dim_date.select(F.col("date_key").alias("order_date_key"), "full_date"), "order_date_key")
        .select(
            "sales_key",
            "order_id",
            F.col("full_date").alias("order_date"),
            "customer_name",
            "segment",
            "product_name",
            "category",
            "sub_category",
            "city",
            "state",
            "ship_mode",
            "sales",
            "quantity",
            "discount",
            "profit",
        )
    )


def profit_by_region_category(wh: Warehouse) -> DataFrame:
    """Sales and profit per region and category, most profitable first."""
    return (
        wh.fact_sales.join(wh.dim_location.select("location_key", "region"), "location_key")
        .join(wh.dim_product.select("product_key", "category"), "product_key")
        .groupBy("region", "category")
        .agg(F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit"))
        .orderBy(F.desc("total_profit"), "region", "category")
    )


def profit_tier(profit: Column, low: float = 20) -> Column:
    """'Loss' below 0, 'Low Margin' from 0 to ``low`` inclusive, else 'Healthy Margin'."""
    return (
        F.when(profit < 0, "Loss")
        .when(profit <= low, "Low Margin")
        .when(profit.isNotNull(), "Healthy Margin")
    )


def profit_tiers_by_category(wh: Warehouse, low: float = 20) -> DataFrame:
    """Fact lines per category and profit tier (tiers by profit amount)."""
    return (
        _with_product(wh, "category")
        .groupBy("category", profit_tier(F.col("profit"), low).alias("profit_tier"))
        .agg(F.count(F.lit(1)).alias("num_order_lines"))
        .orderBy("category", "profit_tier")
    )


def above_average_lines(wh: Warehouse) -> DataFrame:
    """Facts whose sales exceed the mean sales of all facts, compared exactly.

    The total and the count are scalar subqueries computed once; the test
    ``sales * count > total`` avoids rounding a mean.
    """
    total = wh.fact_sales.select(F.sum("sales")).scalar()
    count = wh.fact_sales.select(F.count(F.lit(1))).scalar()
    return wh.fact_sales.where(F.col("sales") * count > total).select("sales_key", "order_id", "sales")


def customers_above_segment_average(wh: Warehouse) -> DataFrame:
    """Customers whose total profit is strictly above the mean customer total of their segment."""
    per_customer = (
        wh.fact_sales.groupBy("customer_key")
        .agg(F.sum("profit").alias("customer_profit"))
        .join(wh.dim_customer, "customer_key")
    )
    per_segment = per_customer.groupBy("segment").agg(
        F.sum("customer_profit").alias("_seg_total"), F.count(F.lit(1)).alias("_seg_n")
    )
    # Few segments, each holding many customers: broadcast the per-segment
    # totals (size-checked) rather than shuffling customers by segment.
    per_segment = cut_lineage(per_segment, "segment_totals")
    return (
        per_customer.join(bounded_broadcast(per_segment), "segment")
        .where(F.col("customer_profit") * F.col("_seg_n") > F.col("_seg_total"))
        .select("customer_id", "customer_name", "segment", "customer_profit")
    )


def top_products(wh: Warehouse, n: int = 5) -> DataFrame:
    """The ``n`` product names with the largest revenue; ids sharing a name merge."""
    return (
        _with_product(wh, "product_name")
        .groupBy("product_name")
        .agg(F.sum("sales").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), "product_name")
        .limit(n)
    )


def top_products_per_category(wh: Warehouse, n: int = 5) -> DataFrame:
    """The ``n`` product names with the largest revenue within each category.

    The ``row_number() <= n`` filter lets Spark keep only the top ``n`` per
    category in each task before the shuffle (window group limit), so no
    task ever holds a whole category.
    """
    per_name = (
        _with_product(wh, "category", "product_name")
        .groupBy("category", "product_name")
        .agg(F.sum("sales").alias("total_revenue"))
    )
    w = Window.partitionBy("category").orderBy(F.desc("total_revenue"), "product_name")
    return (
        per_name.withColumn("product_rank", F.row_number().over(w))
        .where(F.col("product_rank") <= n)
        .select("category", "product_name", "total_revenue", "product_rank")
    )


def _orders_per_customer(wh: Warehouse) -> DataFrame:
    """Distinct orders per customer key; the first aggregation collapses lines to orders."""
    return (
        wh.fact_sales.groupBy("customer_key", "order_id")
        .agg(F.count(F.lit(1)).alias("_lines"))
        .groupBy("customer_key")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


def customer_order_counts(wh: Warehouse) -> DataFrame:
    """Every dimension customer with its distinct order count (0 without facts), most first."""
    return (
        wh.dim_customer.join(_orders_per_customer(wh), "customer_key", "left")
        .select(
            "customer_id",
            "customer_name",
            "segment",
            F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
        )
        .orderBy(F.desc("order_count"), "customer_id")
    )


def _monthly_sales(wh: Warehouse) -> DataFrame:
    return wh.fact_sales.groupBy(_year().alias("calendar_year"), _month().alias("_month")).agg(
        F.sum("sales").alias("total_sales")
    )


def top_months(wh: Warehouse, n: int = 5) -> DataFrame:
    """Months ranked by sales, keeping every month ranked ``n`` or better (ties included)."""
    w = Window.orderBy(F.desc("total_sales"))
    return (
        _monthly_sales(wh)
        .withColumn("sales_rank", F.rank().over(w))
        .where(F.col("sales_rank") <= n)
        .select(
            "calendar_year",
            _month_name_of(F.col("calendar_year"), F.col("_month")).alias("month_name"),
            "total_sales",
            "sales_rank",
        )
        .orderBy("sales_rank", "calendar_year", "month_name")
    )


def top_customers(wh: Warehouse, n: int = 10) -> DataFrame:
    """The ``n`` largest spenders (ties at the cut by customer id), then ranked.

    The limit runs first as a distributed top-k; the rank window then sees
    only ``n`` rows.
    """
    spend = (
        wh.fact_sales.groupBy("customer_key")
        .agg(F.sum("sales").alias("total_spend"))
        .join(wh.dim_customer, "customer_key")
        .orderBy(F.desc("total_spend"), "customer_id")
        .limit(n)
    )
    w = Window.orderBy(F.desc("total_spend"))
    return spend.select(
        "customer_id",
        "customer_name",
        "segment",
        "total_spend",
        F.rank().over(w).alias("spend_rank"),
    ).orderBy("spend_rank", "customer_id")


def subcategory_margins(wh: Warehouse, thin: int = 10) -> DataFrame:
    """Sales, profit, margin % and margin tier per category and sub-category, worst first.

    The tier compares the unrounded margin exactly: margin < thin %
    ⇔ 100 · profit < thin · sales for positive sales.
    """
    agg = (
        _with_product(wh, "category", "sub_category")
        .groupBy("category", "sub_category")
        .agg(F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit"))
    )
    p, s = F.col("total_profit"), F.col("total_sales")
    thin_margin = F.when(s > 0, p * 100 < s * thin).when(s < 0, p * 100 > s * thin).otherwise(F.lit(False))
    tier = F.when(p < 0, "Loss-Making").when(thin_margin, "Thin Margin").otherwise("Profitable")
    return agg.select(
        "category",
        "sub_category",
        "total_sales",
        "total_profit",
        percent(p, s).alias("margin_pct"),
        tier.alias("margin_tier"),
    ).orderBy("margin_pct", "category", "sub_category")


def discount_by_outcome(wh: Warehouse) -> DataFrame:
    """Line count and mean discount of loss-making (profit < 0) versus profitable facts."""
    outcome = F.when(F.col("profit") < 0, "Loss-Making").otherwise("Profitable")
    return (
        wh.fact_sales.groupBy(outcome.alias("order_outcome"))
        .agg(F.count(F.lit(1)).alias("num_order_lines"), F.sum("discount").alias("_d"))
        .select("order_outcome", "num_order_lines", round_ratio("_d", "num_order_lines", 3).alias("avg_discount"))
    )


def customer_type(orders: Column) -> Column:
    return F.when(orders == 1, "One-Time Customer").when(orders > 1, "Repeat Customer")


def repeat_customers(wh: Warehouse) -> DataFrame:
    """How many customers with facts ordered once, and how many more than once."""
    return (
        _orders_per_customer(wh)
        .groupBy(customer_type(F.col("order_count")).alias("customer_type"))
        .agg(F.count(F.lit(1)).alias("num_customers"))
    )


def segment_summary(wh: Warehouse) -> DataFrame:
    """Per segment: customers with facts, distinct orders, sales and average order value."""
    per_order = (
        wh.fact_sales.groupBy("customer_key", "order_id")
        .agg(F.sum("sales").alias("_sales"))
        .join(wh.dim_customer.select("customer_key", "segment"), "customer_key")
    )
    agg = per_order.groupBy("segment").agg(
        F.countDistinct("customer_key").alias("num_customers"),
        F.countDistinct("order_id").alias("num_orders"),
        F.sum("_sales").cast("decimal(20,4)").alias("total_sales"),
    )
    return agg.select(
        "segment",
        "num_customers",
        "num_orders",
        "total_sales",
        round_ratio("total_sales", "num_orders", 2).alias("avg_order_value"),
    ).orderBy(F.desc("total_sales"))


def yearly_trend(wh: Warehouse) -> DataFrame:
    """Sales and profit per order year, ascending."""
    return (
        wh.fact_sales.groupBy(_year().alias("calendar_year"))
        .agg(F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit"))
        .orderBy("calendar_year")
    )


def monthly_growth(wh: Warehouse) -> DataFrame:
    """Monthly sales with the previous row's sales and month-over-month growth %.

    "Previous" is the previous month having facts, across years and gaps;
    growth is null on the first row and after a zero month.
    """
    w = Window.orderBy("calendar_year", "_month")
    m = _monthly_sales(wh).withColumn("prev_month_sales", F.lag("total_sales").over(w))
    return m.select(
        "calendar_year",
        _month_name_of(F.col("calendar_year"), F.col("_month")).alias("month_name"),
        "total_sales",
        "prev_month_sales",
        percent(F.col("total_sales") - F.col("prev_month_sales"), "prev_month_sales").alias("mom_growth_pct"),
        "_month",
    ).orderBy("calendar_year", "_month").drop("_month")


def category_yoy_growth(wh: Warehouse) -> DataFrame:
    """Per category and year: sales, the previous calendar year's sales and growth %."""
    cur = (
        _with_product(wh, "category")
        .groupBy("category", _year().alias("calendar_year"))
        .agg(F.sum("sales").alias("total_sales"))
    )
    prev = cur.select(
        "category",
        (F.col("calendar_year") + 1).alias("calendar_year"),
        F.col("total_sales").alias("prev_year_sales"),
    )
    return cur.join(prev, ["category", "calendar_year"], "left").select(
        "category",
        "calendar_year",
        "total_sales",
        "prev_year_sales",
        percent(F.col("total_sales") - F.col("prev_year_sales"), "prev_year_sales").alias("yoy_growth_pct"),
    )


def customer_summary(wh: Warehouse) -> DataFrame:
    """One row per dimension customer: orders, lines, sales, profit, first and last
    order date, one-time or repeat, and average order value."""
    per_order = wh.fact_sales.groupBy("customer_key", "order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("sales").alias("_sales"),
        F.sum("profit").alias("_profit"),
        F.min("order_date_key").alias("_first"),
        F.max("order_date_key").alias("_last"),
    )
    per_customer = per_order.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("num_orders"),
        F.sum("_lines").alias("num_lines"),
        F.sum("_sales").alias("total_sales"),
        F.sum("_profit").alias("total_profit"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
    joined = wh.dim_customer.join(per_customer, "customer_key", "left")
    orders = F.coalesce("num_orders", F.lit(0)).cast("long")
    return joined.select(
        "customer_id",
        "customer_name",
        "segment",
        orders.alias("num_orders"),
        F.coalesce("num_lines", F.lit(0)).cast("long").alias("num_lines"),
        F.col("total_sales").cast("decimal(20,4)").alias("total_sales"),
        F.col("total_profit").cast("decimal(20,4)").alias("total_profit"),
        key_to_date("_first").alias("first_order_date"),
        key_to_date("_last").alias("last_order_date"),
        customer_type(orders).alias("customer_type"),
        round_ratio("total_sales", "num_orders", 2).alias("avg_order_value"),
    )


def loss_share_by_subcategory(wh: Warehouse) -> DataFrame:
    """Per category and sub-category: facts, loss-making facts, their share, and the
    mean discount of loss-making versus other facts (3 places)."""
    loss = F.col("profit") < 0
    agg = (
        _with_product(wh, "category", "sub_category")
        .groupBy("category", "sub_category")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(loss).alias("loss_lines"),
            F.sum(F.when(loss, F.col("discount"))).alias("_dl"),
            F.sum(F.when(~loss, F.col("discount"))).alias("_do"),
        )
    )
    return agg.select(
        "category",
        "sub_category",
        "lines",
        "loss_lines",
        (F.col("loss_lines") / F.col("lines")).alias("loss_share"),
        round_ratio("_dl", "loss_lines", 3).alias("avg_discount_loss"),
        round_ratio("_do", F.col("lines") - F.col("loss_lines"), 3).alias("avg_discount_other"),
    )


def customer_retention(wh: Warehouse) -> DataFrame:
    """Quarterly cohorts of customers by first order, and how many of each order again in every later quarter.

    ``quarters_since`` runs from 0 to the quarter of the latest order of all;
    quarters in which nobody of a cohort ordered have a row too. Facts are
    summed per customer and quarter before a customer's quarters meet, so a
    customer never brings more rows there than the calendar has quarters.
    """
    quarter = _year() * 4 + F.floor((_month() - 1) / 3).cast("int")
    per_customer = wh.fact_sales.groupBy("customer_key", quarter.alias("quarter")).agg(F.sum("sales").alias("sales"))
    cohort = F.min("quarter").over(Window.partitionBy("customer_key"))
    active = (
        per_customer.withColumn("cohort", cohort)
        .groupBy("cohort", "quarter")
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("sales").alias("sales"))
    )
    # From here on rows are pairs of quarters.
    active = active.withColumn("last", F.max("quarter").over(Window.partitionBy()))
    cohorts = active.where(F.col("quarter") == F.col("cohort")).select(
        "cohort", F.col("active_customers").alias("customers"), F.explode(F.sequence("cohort", "last")).alias("quarter")
    )
    return cohorts.join(active.drop("last"), ["cohort", "quarter"], "left").select(
        F.make_date(F.floor(F.col("cohort") / 4).cast("int"), F.col("cohort") % 4 * 3 + 1, F.lit(1)).alias("cohort_quarter"),
        (F.col("quarter") - F.col("cohort")).alias("quarters_since"),
        "customers",
        F.coalesce("active_customers", F.lit(0)).cast("long").alias("active_customers"),
        F.coalesce("sales", F.lit(0)).cast("decimal(20,4)").alias("sales"),
        (F.coalesce("active_customers", F.lit(0)) / F.col("customers")).alias("retention"),
    )


def discount_cap_effect(wh: Warehouse, cap: float | str = "0.20") -> DataFrame:
    """Per sub-category, sales and profit as loaded and as they were with discounts of at most ``cap``, units unchanged.

    A line above the cap is repriced from its full price, and its profit
    changes by as much as its sales. At a discount of 1 or more no full price
    can be known, so such lines stay as they are. Sales are summed exactly per
    discount level first; only these sums are repriced.
    """
    highest = F.lit(str(cap)).cast("decimal(10,6)")
    repriced = (F.col("discount") > highest) & (F.col("discount") < 1)
    levels = (
        _with_product(wh, "category", "sub_category")
        .groupBy("category", "sub_category", "discount")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
    )
    discount = F.col("discount").cast("double")
    gain = F.when(repriced, F.col("sales").cast("double") * (discount - highest.cast("double")) / (1 - discount)).otherwise(0.0)
    totals = levels.groupBy("category", "sub_category").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(repriced, F.col("n")).otherwise(0)).alias("repriced_lines"),
        F.sum("sales").cast("decimal(20,4)").alias("total_sales"),
        F.sum("profit").cast("decimal(20,4)").alias("total_profit"),
        F.sum(gain).alias("_gain"),
    )
    return totals.select(
        "*",
        (F.col("total_sales").cast("double") + F.col("_gain")).alias("capped_sales"),
        (F.col("total_profit").cast("double") + F.col("_gain")).alias("capped_profit"),
    ).drop("_gain")


def subcategories_bought_together(wh: Warehouse) -> DataFrame:
    """Pairs of sub-categories that share orders, and how much more often than chance (``lift``).

    Orders with the same set of sub-categories are counted together before
    any pair is formed, so pairs come from the few different baskets.
    """
    orders = _with_product(wh, "sub_category").groupBy("order_id").agg(F.sort_array(F.collect_set("sub_category")).alias("basket"))
    baskets = cut_lineage(orders.groupBy("basket").agg(F.count(F.lit(1)).alias("orders")), "baskets")
    each = baskets.select(F.explode("basket").alias("sub_category"), "orders").groupBy("sub_category").agg(F.sum("orders").alias("n"))
    later = F.slice("basket", F.col("place") + 2, F.size("basket"))
    pairs = (
        baskets.select("basket", "orders", F.posexplode("basket").alias("place", "subcategory_a"))
        .select("subcategory_a", "orders", F.explode(later).alias("subcategory_b"))
        .groupBy("subcategory_a", "subcategory_b")
        .agg(F.sum("orders").alias("orders_together"))
    )
    everything = baskets.agg(F.sum("orders")).scalar()
    return (
        pairs.join(each.select(F.col("sub_category").alias("subcategory_a"), F.col("n").alias("orders_a")), "subcategory_a")
        .join(each.select(F.col("sub_category").alias("subcategory_b"), F.col("n").alias("orders_b")), "subcategory_b")
        .select(
            "subcategory_a",
            "subcategory_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (F.col("orders_together").cast("double") * everything / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


def approx_distinct_customers_by_month(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers and orders per order month (HyperLogLog++).

    Sketches merge map-side, so the estimate costs one pass and a small
    shuffle regardless of how many distinct values exist. A customer key
    stands for its customer id (one key per id).
    """
    month = F.make_date(_year(), _month(), F.lit(1))
    return wh.fact_sales.groupBy(month.alias("year_month")).agg(
        F.approx_count_distinct("customer_key", rsd).alias("customers_approx"),
        F.approx_count_distinct("order_id", rsd).alias("orders_approx"),
    )


def orphan_facts(wh: Warehouse) -> DataFrame:
    """Per foreign key of the fact, how many facts have no parent row.

    One scan of the fact: each dimension's key set is left-joined with a
    presence flag, and one aggregation counts the missing flags.
    """
    refs = (
        ("fk_order_date", "order_date_key", wh.dim_date, "date_key"),
        ("fk_ship_date", "ship_date_key", wh.dim_date, "date_key"),
        ("fk_customer", "customer_key", wh.dim_customer, "customer_key"),
        ("fk_product", "product_key", wh.dim_product, "product_key"),
        ("fk_location", "location_key", wh.dim_location, "location_key"),
        ("fk_ship_mode", "ship_mode_key", wh.dim_ship_mode, "ship_mode_key"),
    )
    f = wh.fact_sales.select(*{r[1] for r in refs})
    for name, fk, dim, pk in refs:
        keys = dim.select(F.col(pk).alias(fk)).distinct().withColumn(f"_has_{name}", F.lit(True))
        f = f.join(keys, fk, "left")
    counts = f.agg(*[F.count_if(F.col(f"_has_{r[0]}").isNull()).alias(r[0]) for r in refs])
    stack = ", ".join(f"'{r[0]}', `{r[0]}`" for r in refs)
    return counts.select(F.expr(f"stack({len(refs)}, {stack}) as (constraint_name, orphans)"))


def fact_partition_summary(fact: DataFrame) -> DataFrame:
    """Per order year of a written fact table: facts, sales and the date-key range."""
    return fact.groupBy(F.col("order_year").cast("int").alias("order_year")).agg(
        F.count(F.lit(1)).alias("fact_count"),
        F.sum("sales").alias("total_sales"),
        F.min("order_date_key").alias("min_order_date_key"),
        F.max("order_date_key").alias("max_order_date_key"),
    )
