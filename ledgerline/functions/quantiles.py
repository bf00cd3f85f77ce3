"""Exact and approximate quantiles that stay distributed.

Spark's exact ``percentile`` builds a map of every distinct value in a single
task per group, which does not survive a large, high-cardinality column. The
exact quantiles here use selection instead:

1. one pass computes each group's count and approximate quantiles just
   below and just above every target probability (``percentile_approx``;
   its rank error is at most ``n / accuracy``); when the largest group is
   so large that a bracket would hold more than about ten million values,
   the pass is repeated with a sharper sketch;
2. a second pass counts, per group, the values below each lower bound and up
   to each upper bound, and widens a bound to unbounded in the rare case the
   approximation missed the target ranks (small groups);
3. a third pass keeps only the values inside each bracket, counts them per
   distinct value and ranks that short list with a window, which finds the
   exact order statistics.

The result uses linear interpolation between order statistics at position
``p * (n - 1)`` counted from 0, the rule of pandas and of SQL
``percentile_cont``. Decimal input gives an exact decimal result.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.sizing import bounded_broadcast
from ledgerline.session import cut_lineage

DEFAULT_ACCURACY = 10_000
# Largest number of values ranked in one task per group and probability;
# the sketch accuracy grows with the largest group to keep brackets this narrow.
SLICE_ROWS = 10_000_000
MAX_ACCURACY = 100_000_000


def _prob_literal(p: float | str | Decimal) -> Column:
    d = Decimal(str(p))
    digits = max(-d.as_tuple().exponent, 1)
    return F.lit(d).cast(T.DecimalType(digits + 1, digits))


def _attach(big: DataFrame, small: DataFrame, keys: list[str], global_: bool) -> DataFrame:
    """Join per-group scalars onto rows.

    The global case has one row and is always broadcast. Per-group tables
    have one row per group; they are broadcast after a size check, so a
    low-cardinality group key (one group may hold a third of the rows) never
    becomes a sort-merge join that sends a whole group to one task.
    """
    if global_:
        return big.join(F.broadcast(small), keys)
    return big.join(bounded_broadcast(small), keys)


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float | str],
    group_cols: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group.

    Returns one row per group with the group columns, ``n`` (non-null count)
    and one column ``q{i}`` per probability, in the order given. A group with
    no values gives null quantiles. Decimal input keeps exactness: the result
    scale is the input scale plus the probability's scale.
    """
    global_ = not group_cols
    groups = ["_g"] if global_ else list(group_cols)
    base = df.withColumn("_g", F.lit(0)) if global_ else df
    vals = base.select(*groups, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    k = range(len(probs))

    def brackets(acc: int) -> DataFrame:
        """Pass 1: count and approximate brackets around every target rank (stored; small)."""
        delta = 3.0 / acc
        bracket_probs: list[float] = []
        for p in probs:
            pf = float(p)
            bracket_probs += [max(0.0, pf - delta), min(1.0, pf + delta)]
        approx = vals.groupBy(*groups).agg(
            F.count(F.lit(1)).alias("_n"),
            F.percentile_approx("_v", bracket_probs, acc).alias("_b"),
        )
        targets = []
        for i, p in enumerate(probs):
            pos = _prob_literal(p) * (F.col("_n") - 1)
            lo_rank = F.floor(pos).cast("long")
            targets += [
                F.col("_b")[2 * i].alias(f"_lo{i}"),
                F.col("_b")[2 * i + 1].alias(f"_hi{i}"),
                lo_rank.alias(f"_r{i}"),
                F.least(lo_rank + 1, F.col("_n") - 1).alias(f"_rh{i}"),
                (pos - F.floor(pos)).alias(f"_f{i}"),
            ]
        return cut_lineage(approx.select(*groups, "_n", *targets), "quantile_bounds")

    bounds = brackets(accuracy)
    # A bracket holds about 6·n/accuracy values; sharpen the sketch when the
    # largest group would put more than SLICE_ROWS values into one ranking task.
    largest = bounds.agg(F.max("_n")).first()[0] or 0
    needed = -(-6 * largest // SLICE_ROWS)
    if needed > accuracy:
        bounds = brackets(int(min(needed, MAX_ACCURACY)))

    # Pass 2: verify that every bracket holds its target ranks; widen it if not.
    checks = []
    for i in k:
        checks += [
            F.count_if(F.col("_v") < F.col(f"_lo{i}")).alias(f"_below{i}"),
            F.count_if(F.col("_v") <= F.col(f"_hi{i}")).alias(f"_upto{i}"),
        ]
    counted = _attach(vals, bounds, groups, global_).groupBy(*groups).agg(*checks)
    checked = bounds.join(counted, groups, "left")
    fixed_cols = []
    for i in k:
        lo_ok = F.col(f"_below{i}") <= F.col(f"_r{i}")
        hi_ok = F.col(f"_upto{i}") >= F.col(f"_rh{i}") + 1
        fixed_cols += [
            F.when(lo_ok, F.col(f"_lo{i}")).alias(f"_lo{i}"),
            F.when(hi_ok, F.col(f"_hi{i}")).alias(f"_hi{i}"),
            F.when(lo_ok, F.col(f"_below{i}")).otherwise(F.lit(0)).cast("long").alias(f"_below{i}"),
            f"_r{i}",
            f"_rh{i}",
            f"_f{i}",
        ]
    fixed = cut_lineage(checked.select(*groups, "_n", *fixed_cols), "quantile_brackets")

    # Pass 3: rank the distinct values inside each bracket and pick the order statistics.
    in_bracket = []
    for i in k:
        lo_in = F.col(f"_lo{i}").isNull() | (F.col("_v") >= F.col(f"_lo{i}"))
        hi_in = F.col(f"_hi{i}").isNull() | (F.col("_v") <= F.col(f"_hi{i}"))
        in_bracket.append(F.when(lo_in & hi_in, F.lit(i)))
    sliced = (
        _attach(vals, fixed, groups, global_)
        .select(*groups, "_v", F.explode(F.array(*in_bracket)).alias("_i"))
        .where(F.col("_i").isNotNull())
        .groupBy(*groups, "_i", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w = Window.partitionBy(*groups, "_i").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rank_cols = [c for i in k for c in (f"_below{i}", f"_r{i}", f"_rh{i}")]
    ranked = _attach(
        sliced.withColumn("_cum", F.sum("_c").over(w)),
        fixed.select(*groups, *rank_cols),
        groups,
        global_,
    )
    picks = []
    for i in k:
        end = F.col(f"_below{i}") + F.col("_cum")
        start = end - F.col("_c")
        mine = F.col("_i") == i
        for tag, rank in (("a", F.col(f"_r{i}")), ("b", F.col(f"_rh{i}"))):
            hit = mine & (start <= rank) & (rank < end)
            picks.append(F.max(F.when(hit, F.col("_v"))).alias(f"_{tag}{i}"))
    order_stats = ranked.groupBy(*groups).agg(*picks)

    result = fixed.select(*groups, "_n", *[f"_f{i}" for i in k]).join(order_stats, groups, "left")
    out = []
    for i in k:
        a, b, f = F.col(f"_a{i}"), F.col(f"_b{i}"), F.col(f"_f{i}").cast("decimal(11,10)")
        out.append((a + f * (b - a)).alias(f"q{i}"))
    keep = [] if global_ else list(group_cols)
    return result.select(*keep, F.col("_n").alias("n"), *out)


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Approximate quantiles (observed values, rank error at most n / accuracy).

    One pass with map-side combining of quantile sketches; use it where exact
    order statistics are not required.
    """
    groups = list(group_cols)
    agg = (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy).alias("_q"),
        )
    )
    return agg.select(*groups, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])
