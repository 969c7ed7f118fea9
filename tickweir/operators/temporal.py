"""Temporal operators that Spark lacks: as-of lookups, trailing sums and splitting intervals by period."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweir.functions.instants import micros, period_index, period_start, add_duration
from tickweir.operators.ordered import Slices, repeat_rows


def max_as_of(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], at: str, value_col: str
) -> DataFrame:
    """Add to each probe row the maximum ``value_col`` of the events with the same key at or before it, or null.

    Both inputs must have the ``keys`` columns and ``at``, a timestamp or numeric column. They are unioned into
    one ordered scan, so the cost is linear however many events precede a probe. Heavily duplicated probes
    are collapsed into one row with a count and expanded again at the end.
    """
    extra_cols = [name for name in probes.columns if name not in (*keys, at)]
    events = events.dropna(subset=list(keys)).selectExpr(
        *keys, at, "bigint(NULL) AS turn", value_col
    )
    # `turn` is a salt that spreads probes with the same `at` across slices. It is null for events, so they sort first.
    salted_probes = probes.withColumn("turn", F.xxhash64(at, *extra_cols))
    slices = Slices(
        salted_probes.unionByName(events, allowMissingColumns=True), keys, [at, "turn"]
    )
    if slices.has_many_copies:
        salted_probes = salted_probes.groupBy(*salted_probes.columns).agg(
            F.count("*").alias("equal_probes")
        )
    combined_df = salted_probes.unionByName(
        slices.combine(events, F.max, **{value_col: value_col}),
        allowMissingColumns=True,
    )
    result_df = slices.running_max(combined_df, value_col, value_col).filter(
        F.col("turn").isNotNull()
    )
    if slices.has_many_copies:
        return repeat_rows(
            result_df.select(*probes.columns, value_col, "equal_probes"), "equal_probes"
        )
    return result_df.select(*probes.columns, value_col)


def trailing_sums(
    df: DataFrame, keys: Sequence[str], at: str, span: timedelta, **amounts: Column
) -> DataFrame:
    """For each key and distinct timestamp ``T``, sum ``amounts`` over the rows in ``(T - span, T]``.

    Time is bucketed into periods of length ``span``, so each window is a prefix of one period plus a suffix
    of the previous one. Both are running sums, so nothing is subtracted and one very large value cannot
    degrade the precision of later results. Periods skewed by a burst of rows are split into slices.
    """

    def explode_to_current_and_next_period(input_df: DataFrame) -> DataFrame:
        return (
            input_df.withColumn("is_own", F.explode(F.array(F.lit(True), F.lit(False))))
            .withColumn("period", period_index(at, span) + (~is_own_period).cast("int"))
            .withColumn("phase", F.pmod(F.unix_micros(at), micros(span)))
        )

    is_own_period = F.col("is_own")
    # A row exactly one span earlier sorts before the current row, which excludes it from the suffix sum.
    slices = Slices(
        explode_to_current_and_next_period(df),
        ["period", *keys],
        ["phase"],
        ties=["is_own"],
    )
    totals_df = df.groupBy(at, *keys).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    prefix_cols = {
        f"{name}_head": F.when(is_own_period, F.col(name)).otherwise(0)
        for name in amounts
    }
    suffix_cols = {
        f"{name}_tail": F.when(is_own_period, 0).otherwise(F.col(name))
        for name in amounts
    }
    sum_cols = (F.expr(f"{name}_head + {name}_tail AS {name}") for name in amounts)
    return (
        slices.sums_both_ways(
            explode_to_current_and_next_period(totals_df), prefix_cols, suffix_cols
        )
        .filter(is_own_period)
        .select(*keys, at, *sum_cols)
    )


def explode_periods(
    df: DataFrame,
    period_col: str,
    start: Column | str,
    end: Column | str,
    duration: timedelta,
) -> DataFrame:
    """Explode each row into one row per period overlapping ``[start, end]``, with the period start in ``period_col``."""
    period_indices = F.sequence(
        period_index(start, duration), period_index(end, duration)
    )
    return df.withColumn(period_col, F.explode(period_indices)).withColumn(
        period_col, period_start(period_col, duration)
    )


def overlap_micros(
    start: Column | str, end: Column | str, period_col: str, duration: timedelta
) -> Column:
    """Return the overlap in microseconds between ``[start, end)`` and the period starting at ``period_col``."""
    overlap_us = F.unix_micros(
        F.least(end, add_duration(period_col, duration))
    ) - F.unix_micros(F.greatest(start, period_col))
    return F.greatest(overlap_us, F.lit(0))
