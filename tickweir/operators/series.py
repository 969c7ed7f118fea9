"""Range queries over monitoring samples.

``to_series`` converts stored samples to a series table: one ``sample_value`` per series and ``ts``,
with all other columns identifying the series. The range operators take and return series tables, so
they can be chained. They evaluate at every multiple ``T`` of ``step``, over the samples in ``(T - span, T]``.

The operators also support streaming DataFrames in append mode. ``ts`` remains the event-time column
across chained operators, each step is emitted once when the watermark reaches it, and samples at or
behind the watermark are dropped. Identify streaming series by label columns, because
``with_series_names`` would have to keep all of its results in state.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweir.defaults import OFFSET_METRIC, SAMPLE_ALLOWED_LATENESS, SAMPLE_STEP
from tickweir.functions.amounts import is_finite, is_number
from tickweir.functions.instants import to_interval_string, micros, add_duration
from tickweir.functions.labels import get_label, sorted_label_entries, format_label_set
from tickweir.operators.greatest import filter_max_candidates, max_row_per_key
from tickweir.operators.ordered import Slices
from tickweir.session import repartition_by_size

SERIES_ID = ("series_high", "series_low")

# Block length as a multiple of the range. Each series is split into blocks that can be evaluated in separate tasks.
_RANGES_PER_BLOCK = 12

# Target input size per task. A sample takes a few bytes on disk, but hundreds once exploded into steps and aggregated.
TASK_BYTES = 2 * 2**20

# The column metadata key that Spark uses to mark a stream's event-time column.
_WATERMARK_METADATA_KEY = "spark.watermarkDelayMs"


def select_series(samples: DataFrame, metric: str, /, **labels: str) -> DataFrame:
    """Filter to the samples of one metric whose labels exactly match the given values."""
    filtered_df = samples.filter(F.col("metric") == metric)
    for name, value in labels.items():
        filtered_df = filtered_df.filter(get_label(name) == value)
    return filtered_df


def select_counters(samples: DataFrame) -> DataFrame:
    """Filter to the samples of counter metrics."""
    return samples.filter(is_counter())


def is_counter() -> Column:
    """Return whether ``metric`` is a counter (monotonic between resets): the end offset metric or any ``*_total``."""
    return (F.col("metric") == OFFSET_METRIC) | F.col("metric").endswith("_total")


def serialize_labels(samples: DataFrame) -> DataFrame:
    """Replace the label map with its string representation, ``series``."""
    return samples.select(
        "metric",
        format_label_set(sorted_label_entries()).alias("series"),
        "ts",
        "sample_value",
    )


def to_series(samples: DataFrame, *labels: str) -> DataFrame:
    """Convert the finite samples to a series table, with a column for each of ``labels``.

    Samples with the same series and timestamp are deduplicated by keeping the maximum value. A series is
    identified by ``SERIES_ID``, a 128-bit fingerprint of its metric and labels that is much cheaper to
    shuffle and compare. A stream without a watermark on ``ts`` gets one with a delay of ``SAMPLE_ALLOWED_LATENESS``.
    """
    finite_df = samples.filter(is_finite("sample_value"))
    if (
        finite_df.isStreaming
        and _WATERMARK_METADATA_KEY not in finite_df.schema["ts"].metadata
    ):
        finite_df = finite_df.withWatermark(
            "ts", to_interval_string(SAMPLE_ALLOWED_LATENESS)
        )
    return (
        finite_df.select(
            *_series_fingerprint(sorted_label_entries()),
            *(get_label(name).alias(name) for name in labels),
            "ts",
            "sample_value",
        )
        .groupBy(*SERIES_ID, *labels, "ts")
        .agg(F.max("sample_value").alias("sample_value"))
    )


def series_labels(samples: DataFrame) -> DataFrame:
    """Return the ``SERIES_ID``, ``metric`` and sorted label ``entries`` of each distinct series."""
    distinct_df = samples.select(
        "metric", sorted_label_entries().alias("entries")
    ).distinct()
    return distinct_df.select(
        *_series_fingerprint(F.col("entries")), "metric", "entries"
    )


def with_series_names(results: DataFrame, samples: DataFrame) -> DataFrame:
    """Replace ``SERIES_ID`` with ``metric`` and the label string ``series``, looked up in the source samples."""
    names_df = series_labels(samples).select(
        *SERIES_ID, "metric", format_label_set("entries").alias("series")
    )
    return results.join(names_df, list(SERIES_ID)).select(
        "metric", "series", *results.drop(*SERIES_ID).columns
    )


def series_columns(series: DataFrame) -> list[str]:
    """Return the key columns that identify a series in a series table."""
    return [name for name in series.columns if name not in ("ts", "sample_value")]


def series_slices(samples: DataFrame) -> Slices:
    """Build ``Slices`` keyed by ``SERIES_ID`` and ordered by ``ts``, for scanning the full history of each series."""
    return Slices(
        samples.select(*_series_fingerprint(sorted_label_entries()), "ts"),
        SERIES_ID,
        ["ts"],
    )


def range_windows(
    series: DataFrame, span: timedelta, step: timedelta = SAMPLE_STEP
) -> DataFrame:
    """Explode each sample into one row per step ``ts`` whose range contains it.

    The sample's own timestamp becomes ``sampled_at``. ``growth`` is the increase since the previous sample
    in the range, ``growth_seconds`` earlier. It is counted from zero after a counter reset, and is null for
    the first sample in a range.

    Samples are repartitioned by series and block of steps before being exploded, so grouping by the series,
    ``block`` and ``ts`` needs no further shuffle. The partition count scales with the input file size,
    which keeps the number of steps per task roughly constant.
    """
    if series.isStreaming:
        return _sliding_windows(series, span, step)
    keys = series_columns(series)
    span_us = micros(span)
    step_us = micros(step)
    block_us = -(-span_us // step_us) * step_us * _RANGES_PER_BLOCK
    block_window = Window.partitionBy(*keys, "block").orderBy("sampled_at")
    in_any_range = F.expr("first_step <= last_step")
    blocks_df = (
        series.withColumnRenamed("ts", "sampled_at")
        .withColumn("at", F.unix_micros("sampled_at"))
        .selectExpr(
            "*",
            f"at + pmod(-at, {step_us}) AS first_step",
            f"at + {span_us - 1} - pmod(at + {span_us - 1}, {step_us}) AS last_step",
        )
        .withColumn("first_block", F.expr(f"first_step - pmod(first_step, {block_us})"))
        .withColumn(
            "block",
            F.explode(
                F.when(
                    in_any_range,
                    F.sequence("first_block", "last_step", F.lit(block_us)),
                )
            ),
        )
    )
    lagged_df = repartition_by_size(blocks_df, TASK_BYTES, *keys, "block").withColumns(
        {
            "previous_at": F.lag("at").over(block_window),
            "before": F.lag("sample_value").over(block_window),
        }
    )
    steps_sql = f"sequence(greatest(first_step, block), least(last_step, block + {block_us - 1}), {step_us})"
    return lagged_df.selectExpr("*", f"explode({steps_sql}) AS step").select(
        *keys,
        "block",
        F.timestamp_micros("step").alias("ts"),
        "sampled_at",
        "sample_value",
        F.when(
            F.expr(f"previous_at > step - {span_us}"), growth(F.col("before"))
        ).alias("growth"),
        F.expr("(at - previous_at) / 1e6 AS growth_seconds"),
    )


def growth(before: Column) -> Column:
    """Return a counter's increase from ``before`` to ``sample_value``, treating a decrease as a reset to zero."""
    value = F.col("sample_value")
    return F.when(value < before, value).otherwise(value - before)


def aggregate_over_time(
    series: DataFrame,
    span: timedelta,
    step: timedelta = SAMPLE_STEP,
    **aggregations: Column,
) -> DataFrame:
    """Aggregate the rows of ``range_windows`` per series and step. Empty ranges produce no row."""
    return (
        range_windows(series, span, step)
        .groupBy(*series_columns(series), "block", "ts")
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
        .drop("block")
    )


def latest_sample_value() -> Column:
    """Return an aggregate expression for ``aggregate_over_time`` that selects the latest value in a range."""
    return F.max_by("sample_value", "sampled_at")


def last_over_time(
    series: DataFrame, span: timedelta, step: timedelta = SAMPLE_STEP
) -> DataFrame:
    """Resample each series at every ``step``, forward-filling its latest value for less than ``span``."""
    return aggregate_over_time(series, span, step, sample_value=latest_sample_value())


def increase(
    series: DataFrame, span: timedelta, step: timedelta = SAMPLE_STEP
) -> DataFrame:
    """Compute each counter's increase over ranges with at least two samples, adjusted for resets.

    The observed increase is linearly extrapolated to the range boundaries. If a boundary is at least 1.1
    average sample intervals away, the series is assumed to start or end within the range and is extrapolated
    by only half an interval. Backward extrapolation stops where the counter would have been zero.
    """
    return increases(series, [span], step).drop("range_s")


def increases(
    series: DataFrame, spans: Sequence[timedelta], step: timedelta = SAMPLE_STEP
) -> DataFrame:
    """Compute ``increase`` for several spans, identified by ``range_s``, in a single pass over the longest."""

    def build_extrapolation_sql(distance: str) -> str:
        return f"if(10 * ({distance}) * intervals >= 11 * covered, covered / intervals / 2, {distance})"

    sampled_at_us = F.unix_micros("sampled_at")
    age_us = F.unix_micros("ts") - sampled_at_us
    growth_in_range = F.when(
        age_us + F.rint(F.col("growth_seconds") * 1e6) < F.col("span"), F.col("growth")
    )
    range_stats_df = (
        range_windows(series, max(spans), step)
        .withColumn("span", F.explode(F.lit(sorted(set(map(micros, spans))))))
        .filter(age_us < F.col("span"))
        .groupBy(*series_columns(series), "block", "ts", "span")
        .agg(
            F.count(growth_in_range).alias("intervals"),
            F.sum(growth_in_range).alias("delta"),
            F.min_by("sample_value", sampled_at_us).alias("first_value"),
            F.min(sampled_at_us).alias("first_at"),
            F.max(sampled_at_us).alias("last_at"),
        )
        .filter("intervals > 0")
        .selectExpr("*", "last_at - first_at AS covered", "unix_micros(ts) AS edge")
        .selectExpr(
            "*",
            f"{build_extrapolation_sql('first_at - edge + span')} AS head",
            f"{build_extrapolation_sql('edge - last_at')} AS tail",
        )
    )
    clamped_head_sql = "if(delta > 0 AND first_value >= 0, least(head, covered * first_value / delta), head)"
    extrapolated_value = F.expr(
        f"delta * ((covered + {clamped_head_sql} + tail) / covered) AS sample_value"
    )
    return range_stats_df.select(
        *series_columns(series),
        F.expr("int(span DIV 1000000) AS range_s"),
        "ts",
        extrapolated_value,
    )


def per_second(series: DataFrame, span: timedelta) -> DataFrame:
    """Convert values per ``span`` to values per second."""
    return series.withColumn(
        "sample_value", F.col("sample_value") / span.total_seconds()
    )


def rate(
    series: DataFrame, span: timedelta, step: timedelta = SAMPLE_STEP
) -> DataFrame:
    """Compute each counter's per-second rate of increase over ``span``."""
    return per_second(increase(series, span, step), span)


def instant_rate(
    series: DataFrame, span: timedelta, step: timedelta = SAMPLE_STEP
) -> DataFrame:
    """Compute each counter's per-second rate between the last two samples of each range."""
    latest_rate = F.max_by(F.expr("growth / growth_seconds"), "sampled_at")
    return aggregate_over_time(series, span, step, sample_value=latest_rate).filter(
        "sample_value IS NOT NULL"
    )


def sum_by(series: DataFrame, *labels: str, **extra_aggregations: Column) -> DataFrame:
    """Sum ``sample_value`` grouped by ``labels`` and ``ts``, along with any extra aggregations."""
    aggregations = {"sample_value": F.sum("sample_value"), **extra_aggregations}
    return series.groupBy(*labels, "ts").agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregations.items())
    )


def subquery(
    series: DataFrame,
    inner_query: Callable[[DataFrame, timedelta], DataFrame],
    span: timedelta,
    step: timedelta = SAMPLE_STEP,
    **aggregations: Column,
) -> DataFrame:
    """Evaluate ``inner_query(series, step)`` at every step, then aggregate its results over trailing ranges."""
    return aggregate_over_time(inner_query(series, step), span, step, **aggregations)


def last_not_null(series: DataFrame) -> DataFrame:
    """Return each series' latest value that is neither null nor NaN, breaking ties by the highest value.

    Also accepts stored samples instead of a series table. These are grouped by ``SERIES_ID`` and returned
    with ``metric`` and ``series`` columns.
    """
    numeric_df = series.filter(is_number("sample_value"))
    if "labels" in series.columns:
        candidates_df = serialize_labels(
            filter_max_candidates(
                numeric_df.select("*", *_series_fingerprint(sorted_label_entries())),
                SERIES_ID,
                "ts",
            )
        )
    else:
        candidates_df = filter_max_candidates(numeric_df, series_columns(series), "ts")
    return max_row_per_key(candidates_df, series_columns(candidates_df), ["ts"])


def _sliding_windows(series: DataFrame, span: timedelta, step: timedelta) -> DataFrame:
    """Compute ``range_windows`` for a stream. Each range keeps its samples in state until the watermark closes it.

    Spark windows are start-inclusive but these ranges are end-inclusive, so timestamps are shifted back
    one microsecond before windowing.
    """
    keys = series_columns(series)
    event_time_metadata = series.schema["ts"].metadata
    shifted_ts = add_duration("ts", -timedelta(microseconds=1)).alias(
        "early", metadata=event_time_metadata
    )
    window_duration = -(-span // step) * step
    windowed_df = (
        series.select(
            *keys,
            shifted_ts,
            F.expr("struct(unix_micros(ts) AS at, sample_value) AS sample"),
        )
        .groupBy(
            *keys,
            F.window(
                "early", to_interval_string(window_duration), to_interval_string(step)
            ),
        )
        .agg(F.sort_array(F.collect_list("sample")).alias("samples"))
        .withColumn(
            "samples",
            F.expr(
                f"filter(samples, s -> s.at > unix_micros(window.end) - {micros(span)})"
            ),
        )
    )
    lagged_samples_sql = "inline(transform(samples, (s, i) -> struct(s.at, s.sample_value, get(samples, i - 1) AS previous)))"
    return windowed_df.select(
        *keys,
        F.col("window.end").alias("ts", metadata=event_time_metadata),
        F.expr(lagged_samples_sql),
    ).select(
        *keys,
        F.unix_micros("ts").alias("block"),
        "ts",
        F.timestamp_micros("at").alias("sampled_at"),
        "sample_value",
        growth(F.col("previous.sample_value")).alias("growth"),
        F.expr("(at - previous.at) / 1e6 AS growth_seconds"),
    )


def _series_fingerprint(label_entries: Column) -> list[Column]:
    return [
        F.xxhash64(F.lit(id_col), "metric", label_entries).alias(id_col)
        for id_col in SERIES_ID
    ]
