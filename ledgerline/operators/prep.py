"""Cleaning and feature building for the exploration track.

The chain prepares order lines for exploration: drop index columns,
fill missing values, cap outliers at IQR fences, then derive
shipping days, profit margin, calendar parts and a sales tier. Quantiles are
exact (see :func:`ledgerline.functions.quantiles.exact_quantiles`) and money
stays decimal, so fences and capped values are exact. The few scalars a
step needs (fences, tier edges) are computed as one small aggregate and
passed on as literals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.quantiles import approx_quantiles, exact_quantiles
from ledgerline.session import cut_lineage
from ledgerline.sources.tables import first_received

FENCE_TYPE = T.DecimalType(18, 7)


def drop_index_columns(df: DataFrame, columns: Sequence[str] = ("unnamed_0", "row_id")) -> DataFrame:
    """Drop the listed index-like columns that are present; rows are untouched."""
    return df.drop(*[c for c in columns if c in df.columns])


def fill_missing(df: DataFrame, values: Mapping[str, object] | None = None) -> DataFrame:
    """Fill nulls of each listed column with a constant; unknown columns are skipped."""
    if not values:
        return df
    fills = {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in values.items() if c in df.columns}
    return df.withColumns(fills) if fills else df


def _stacked(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows (column_name, value) for the given columns, as one long table."""
    parts = ", ".join(f"'{c}', `{c}`" for c in columns)
    return df.select(F.expr(f"stack({len(columns)}, {parts}) as (column_name, value)"))


def iqr_fences(
    df: DataFrame,
    columns: Sequence[str],
    factor: float | str = "1.5",
    exact: bool = True,
) -> DataFrame:
    """Quartiles, IQR and fences ``q1 - factor·iqr`` and ``q3 + factor·iqr`` per column.

    Exact mode returns decimals (input scale + 3 places) computed without
    rounding; approximate mode returns doubles from quantile sketches. A
    column without any value has null quartiles and fences.
    """
    listed = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    return listed.join(_fences(_stacked(df, columns), factor, exact), "column_name", "left")


def _fences(long: DataFrame, factor: float | str, exact: bool) -> DataFrame:
    if exact:
        q = exact_quantiles(long, "value", ["0.25", "0.75"], ["column_name"])
        fac = F.lit(Decimal(str(factor)))
        q1, q3 = F.col("q0").cast(FENCE_TYPE), F.col("q1").cast(FENCE_TYPE)
        iqr = (q3 - q1).cast(FENCE_TYPE)
        return q.select(
            "column_name",
            q1.alias("q1"),
            q3.alias("q3"),
            iqr.alias("iqr"),
            (q1 - fac * iqr).cast(FENCE_TYPE).alias("lower_fence"),
            (q3 + fac * iqr).cast(FENCE_TYPE).alias("upper_fence"),
        )
    q = approx_quantiles(long, "value", [0.25, 0.75], ["column_name"])
    fac = float(factor)
    iqr = F.col("q1") - F.col("q0")
    return q.select(
        "column_name",
        F.col("q0").alias("q1"),
        F.col("q1").alias("q3"),
        iqr.alias("iqr"),
        (F.col("q0") - fac * iqr).alias("lower_fence"),
        (F.col("q1") + fac * iqr).alias("upper_fence"),
    )


def _fence_values(fences: DataFrame) -> dict[str, tuple[object, object]]:
    """The fences as driver-side scalars: one small row per column."""
    return {r.column_name: (r.lower_fence, r.upper_fence) for r in fences.collect()}


def _clamp(c: Column, lo: object, hi: object, out_type: T.DataType) -> Column:
    lo_c, hi_c = F.lit(lo).cast(out_type), F.lit(hi).cast(out_type)
    value = c.cast(out_type)
    return F.when(value < lo_c, lo_c).when(value > hi_c, hi_c).otherwise(value)


def cap_outliers_iqr(df: DataFrame, columns: Sequence[str], factor: float | str = "1.5") -> DataFrame:
    """Clamp each column to its own IQR fences; nulls stay null.

    Columns are independent: every column's fences come from the input rows.
    Decimal columns become decimal(18,7) so capped values stay exact.
    """
    fences = _fence_values(iqr_fences(df, columns, factor))
    out = {}
    for c in columns:
        lo, hi = fences.get(c, (None, None))
        dtype = df.schema[c].dataType
        out_type = FENCE_TYPE if isinstance(dtype, T.DecimalType) else T.DoubleType()
        out[c] = F.col(c).cast(out_type) if lo is None else _clamp(F.col(c), lo, hi, out_type)
    return df.withColumns(out)


def remove_outliers_iqr(df: DataFrame, columns: Sequence[str], factor: float | str = "1.5") -> DataFrame:
    """Keep rows inside each column's inclusive IQR fences, one column after another.

    Sequential: a column's quartiles are computed on the rows kept by the
    columns before it, so the column order matters. Rows with a null value
    in a filtered column are dropped. Each step's survivors are checkpointed
    so the next step's quantile passes do not replay the earlier filters.
    """
    kept = df
    for c in columns:
        fences = _fence_values(iqr_fences(kept, [c], factor))
        lo, hi = fences[c]
        v = F.col(c).cast(FENCE_TYPE)
        kept = cut_lineage(kept.where((v >= F.lit(lo).cast(FENCE_TYPE)) & (v <= F.lit(hi).cast(FENCE_TYPE))))
    return kept


def add_date_features(df: DataFrame, start: str = "order_date", end: str = "ship_date") -> DataFrame:
    """Shipping days (negatives kept), order month, order year and the month's first day."""
    s = F.col(start).cast("date")
    e = F.col(end).cast("date")
    return df.withColumns(
        {
            "shipping_days": F.datediff(e, s),
            "order_month": F.month(s),
            "order_year": F.year(s),
            "year_month": F.trunc(s, "month"),
        }
    )


def add_profit_margin(df: DataFrame, profit: str = "profit", sales: str = "sales") -> DataFrame:
    """Profit over sales per line as a floating-point ratio; a zero or missing operand gives 0."""
    ratio = F.try_divide(F.col(profit).cast("double"), F.col(sales).cast("double"))
    return df.withColumn("profit_margin", F.coalesce(ratio, F.lit(0.0)))


def add_quantile_tiers(
    df: DataFrame,
    column: str,
    probs: Sequence[str] = ("0.33", "0.66"),
    labels: Sequence[str] = ("Low", "Medium", "High"),
    out_col: str = "sales_tier",
) -> DataFrame:
    """Label each value by the interpolated quantile edges it does not exceed.

    ``Low`` up to and including the first edge, ``Medium`` up to the second,
    else ``High``; null stays null. Equal edges cannot form tiers and fail
    the job when the column is evaluated.
    """
    row = exact_quantiles(df, column, list(probs)).first()
    edges = [getattr(row, f"q{i}") if row else None for i in range(len(probs))]
    v = F.col(column)
    if any(e is None for e in edges):
        return df.withColumn(out_col, F.lit(None).cast("string"))
    if any(a == b for a, b in zip(edges, edges[1:])):
        fail = F.raise_error(F.lit(f"quantile edges of {column} are equal: {edges}"))
        return df.withColumn(out_col, F.when(v.isNotNull(), fail.cast("string")))
    tier = None
    for edge, label in zip(edges, labels):
        cond = v <= F.lit(edge)
        tier = F.when(cond, label) if tier is None else tier.when(cond, label)
    tier = tier.when(v.isNotNull(), labels[len(edges)])
    return df.withColumn(out_col, tier)


PREPARED_COLUMNS = (
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "quantity",
    "discount",
    "profit",
    "shipping_days",
    "profit_margin",
    "order_month",
    "order_year",
    "year_month",
    "sales_tier",
)


def prepare_orders(
    lines: DataFrame,
    fill: Mapping[str, object] | None = None,
    outlier_columns: Sequence[str] = ("sales", "profit"),
    drop: Sequence[str] = ("row_id", "batch_id", "received_at"),
    deduplicate: bool = True,
) -> DataFrame:
    """The preparation pipeline over delivered order lines.

    One row per ``row_id`` (its earliest-received copy); index and delivery
    columns dropped; postal code filled with '5401' unless ``fill`` says
    otherwise; sales and profit capped at their IQR fences; then shipping
    days, profit margin, calendar parts and the sales tier from the capped
    values. Pass ``deduplicate=False`` for stored lines already reduced to one
    per row id. The quantile steps read the lines several times, so they are
    stored after deduplication, and only then.
    """
    fill = {"postal_code": "5401"} if fill is None else fill
    base = cut_lineage(first_received(lines)) if deduplicate else lines
    base = fill_missing(drop_index_columns(base, drop), fill)
    capped = cap_outliers_iqr(base, outlier_columns)
    featured = add_profit_margin(add_date_features(capped))
    tiered = add_quantile_tiers(featured, "sales")
    return tiered.select(*[c for c in PREPARED_COLUMNS if c in tiered.columns])


def narrow_types(df: DataFrame, tolerance: float = 0.0005) -> tuple[DataFrame, DataFrame]:
    """Smallest integer type for each integer column; float for a double column
    whose values all move by at most ``tolerance`` when cast.

    Returns (plan, narrowed): one row per considered column with its current
    and chosen type, and ``df`` cast to those types. One aggregation computes
    every column's bounds and cast error.
    """
    ints = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))]
    dbls = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    aggs = []
    for c in ints:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    for c in dbls:
        err = F.abs(F.col(c).cast("float").cast("double") - F.col(c))
        aggs.append(F.max(err).alias(f"{c}__err"))
    stats = df.agg(*aggs).first() if aggs else None
    ranges = (("tinyint", -(2**7), 2**7 - 1), ("smallint", -(2**15), 2**15 - 1), ("int", -(2**31), 2**31 - 1))
    plan: list[tuple[str, str, str]] = []
    for c in ints:
        lo, hi = stats[f"{c}__min"], stats[f"{c}__max"]
        to = "bigint"
        for name, rmin, rmax in ranges:
            if lo is None or (rmin <= lo and hi <= rmax):
                to = name
                break
        plan.append((c, df.schema[c].dataType.simpleString(), to))
    for c in dbls:
        err = stats[f"{c}__err"]
        to = "float" if err is None or err <= tolerance else "double"
        plan.append((c, df.schema[c].dataType.simpleString(), to))
    casts = {c: F.col(c).cast(to) for c, _, to in plan}
    narrowed = df.withColumns(casts) if casts else df
    report = df.sparkSession.createDataFrame(plan, "column_name string, from_type string, to_type string")
    return report, narrowed
