"""Skew-resistant running aggregates and lag/lead, for keys too large for one task.

``Window.partitionBy("symbol")`` sorts all of a symbol's rows in one task, and fixed time buckets
still skew when a burst lands in one of them. This module range-partitions large keys into slices
of roughly equal row count. Window functions run within each slice, and values from other slices
are joined in from a summary with one row per key and slice.
"""

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickweir.functions import to_column, once, expand_struct
from tickweir.functions.instants import period_index, add_duration
from tickweir.session import get_shuffle_partitions

SLICE_COLUMN = "slice_no"

# A key is split if it exceeds both this row count and this fraction of the rows per task.
MAX_UNCUT_ROWS = 50_000
_MAX_UNSPLIT_SHARE = 1 / 8

# About 10,000 rows per key at one row per minute.
SLICE_WIDTH = timedelta(weeks=1)

_SAMPLES_PER_TASK = 64
_SAMPLES_PER_SLICE = 2
_MAX_SAMPLES = 131_072
_COPIES_PER_CHUNK = 100_000


class _CrossSliceAggregate(NamedTuple):
    """An aggregate of ``value`` over a key's earlier slices, later slices or all slices, as set by ``reach``."""

    aggregate: Callable
    value: Column | str
    reach: Literal["earlier", "later", "total"]


class _SlicedScans(ABC):
    """Base class for window operations over sliced keys. The ``place`` columns uniquely identify a slice."""

    _has_cuts = True

    def __init__(
        self,
        keys: Sequence[str],
        order_by: Sequence[str],
        place: Sequence[str],
        ties: Sequence[str] = (),
    ):
        self.keys = list(keys)
        self.order = list(order_by)
        self.window = Window.partitionBy(*place).orderBy(*order_by, *ties)
        self._backwards = self.window.orderBy(*map(F.desc, (*order_by, *ties)))
        self._place = list(place)

    @abstractmethod
    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``, which is non-decreasing in each key's sort order."""

    def running_sum(self, df: DataFrame, **amounts: Column | str) -> DataFrame:
        """For each amount, add its inclusive running sum as ``NAME`` and its per-key total as ``NAME_total``."""
        totals = {
            f"{name}_total": _CrossSliceAggregate(F.sum, amount, "total")
            for name, amount in amounts.items()
        }
        return self._sums(df, amounts, {}, totals)

    def sums_both_ways(
        self, df: DataFrame, prefix: Mapping[str, Column], suffix: Mapping[str, Column]
    ) -> DataFrame:
        """Add named prefix sums of ``prefix`` and suffix sums of ``suffix``, both including the current row."""
        return self._sums(df, prefix, suffix, {})

    def running_max(self, df: DataFrame, name: str, value: Column | str) -> DataFrame:
        """Add ``name``, the maximum non-null value up to and including the current row."""
        earlier_col = f"{name}_earlier"
        in_slice = {name: F.max(value).over(_cumulative_window(self.window))}
        scanned = self._scan(
            df, in_slice, {earlier_col: _CrossSliceAggregate(F.max, value, "earlier")}
        )
        return scanned.withColumn(name, F.greatest(name, earlier_col)).drop(earlier_col)

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous``, a struct of the order columns and ``columns`` of the key's preceding row."""
        return self._neighbours(df, columns, "previous")

    def with_next(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``next``, a struct of the order columns and ``columns`` of the key's following row."""
        return self._neighbours(df, columns, "next")

    def with_neighbours(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add both ``previous`` and ``next`` in one pass."""
        return self._neighbours(df, columns, "previous", "next")

    def _neighbours(
        self, df: DataFrame, columns: Sequence[str], *sides: str
    ) -> DataFrame:
        row = F.struct(*self.order, *columns)
        lag_lead = {"previous": F.lag(row), "next": F.lead(row)}
        fallbacks = {
            "previous": _CrossSliceAggregate(F.max, row, "earlier"),
            "next": _CrossSliceAggregate(F.min, row, "later"),
        }
        cross_slice = {f"{side}_beyond": fallbacks[side] for side in sides}
        scanned = self._scan(
            df, {side: lag_lead[side].over(self.window) for side in sides}, cross_slice
        )
        return scanned.withColumns(
            {side: F.coalesce(side, f"{side}_beyond") for side in sides}
        ).drop(*cross_slice)

    def _sums(
        self,
        df: DataFrame,
        prefix: Mapping,
        suffix: Mapping,
        extra_aggs: Mapping[str, _CrossSliceAggregate],
    ) -> DataFrame:
        in_slice, cross_slice = {}, {}
        for amounts, window, reach in (
            (prefix, self.window, "earlier"),
            (suffix, self._backwards, "later"),
        ):
            for name, amount in amounts.items():
                in_slice[name] = F.sum(amount).over(_cumulative_window(window))
                cross_slice[f"{name}_beyond"] = _CrossSliceAggregate(
                    F.sum, amount, reach
                )
        sums = {
            name: F.expr(f"{name} + coalesce({name}_beyond, 0)") for name in in_slice
        }
        return (
            self._scan(df, in_slice, {**cross_slice, **extra_aggs})
            .withColumns(sums)
            .drop(*cross_slice)
        )

    def _scan(
        self,
        df: DataFrame,
        in_slice: Mapping[str, Column],
        cross_slice: Mapping[str, _CrossSliceAggregate],
    ) -> DataFrame:
        """Add the ``in_slice`` window columns and the ``cross_slice`` aggregates."""
        sliced = self.assign(df)
        unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
        if not self._has_cuts:
            single_slice_aggs = {
                name: (
                    aggregate(value).over(self.window.rowsBetween(*unbounded_frame))
                    if reach == "total"
                    else F.lit(None)
                )
                for name, (aggregate, value, reach) in cross_slice.items()
            }
            return sliced.withColumns({**in_slice, **single_slice_aggs})

        key_window = Window.partitionBy(*self.keys)
        frames = {
            "earlier": key_window.orderBy(SLICE_COLUMN).rowsBetween(
                Window.unboundedPreceding, -1
            ),
            "later": key_window.orderBy(F.desc(SLICE_COLUMN)).rowsBetween(
                Window.unboundedPreceding, -1
            ),
            "total": key_window.orderBy(SLICE_COLUMN).rowsBetween(*unbounded_frame),
        }
        summary_cols = [
            spec.aggregate(name).over(frames[spec.reach]).alias(name)
            for name, spec in cross_slice.items()
        ]
        summary = (
            sliced.groupBy(SLICE_COLUMN, *self.keys)
            .agg(
                *(
                    spec.aggregate(spec.value).alias(name)
                    for name, spec in cross_slice.items()
                )
            )
            .select(*self._place, *summary_cols)
            # Block pushdown of the join's null filters into this branch so both branches can reuse the same shuffles.
            .select(expand_struct(F.struct("*")))
        )
        return sliced.withColumns(dict(in_slice)).join(summary, self._place, "left")


class Slices(_SlicedScans):
    """Range-partitions rows, sorted by ``order_by`` within ``keys``, into consecutive slices.

    Slice boundaries are sampled in one scan of ``df``. They affect only load balancing, never the
    result, so they can be reused for any DataFrame derived from ``df`` that has the same columns.
    The number of boundaries scales with ``spark.sql.shuffle.partitions``.

    Keys must not be null, and the order columns must be numeric or timestamps. Rows with equal key
    and order values share a slice, so pass them through ``combine`` or an aggregation first.
    ``ties`` lists tiebreaker columns of any type for such rows.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        ties: Sequence[str] = (),
    ):
        super().__init__(keys, order_by, [*keys, SLICE_COLUMN], ties)

        dtypes = dict(df.dtypes)
        position_exprs = [f"xxhash64({', '.join(keys) or 0}) AS key_hash"]
        position_exprs += [
            f"unix_micros({name}) AS {name}" if dtypes[name] == "timestamp" else name
            for name in order_by
        ]
        self._position = F.expr(f"struct({', '.join(position_exprs)})")

        positions = df.selectExpr(*position_exprs)
        num_buckets = min(
            _SAMPLES_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_SAMPLES
        )
        samples = _sample_positions(positions, num_buckets)
        key_sizes = Counter()
        for sample in samples:
            key_sizes[sample.position.key_hash] += sample.weight
        rows_per_task = key_sizes.total() / num_buckets * _SAMPLES_PER_TASK
        split_threshold = max(rows_per_task * _MAX_UNSPLIT_SHARE, MAX_UNCUT_ROWS)

        boundaries = [
            sample.text
            for sample in samples[::_SAMPLES_PER_SLICE]
            if key_sizes[sample.position.key_hash] > split_threshold
        ]
        self._levels = _build_search_tree_levels(
            boundaries, ArrayType(positions.schema)
        )
        self._has_cuts = bool(boundaries)
        self.has_many_copies = any(
            sample.weight > split_threshold for sample in samples
        )

    def combine(
        self, df: DataFrame, agg_func: Callable = F.sum, /, **values: Column | str
    ) -> DataFrame:
        """Select the keys, order columns and ``values``, pre-aggregating duplicate positions if they would cause skew.

        Aggregating costs a shuffle, so it is skipped when sampling found no heavily duplicated position.
        Callers must produce the same result either way.
        """
        projected = df.select(
            *self.keys,
            *self.order,
            *(to_column(value).alias(name) for name, value in values.items()),
        )
        if not self.has_many_copies:
            return projected
        agg_exprs = [agg_func(name).alias(name) for name in values]
        return (
            projected.groupBy(*self.keys, *self.order).agg(*agg_exprs)
            if agg_exprs
            else projected.distinct()
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``, the number of boundaries at or before the row, using binary search."""
        if SLICE_COLUMN in df.columns:
            return df
        search_df = df.withColumns({"position": self._position, SLICE_COLUMN: F.lit(0)})
        for level in self._levels:
            branch_bit = F.when(
                F.get(level, SLICE_COLUMN) <= F.col("position"), 1
            ).otherwise(0)
            search_df = search_df.withColumn(
                SLICE_COLUMN, F.col(SLICE_COLUMN) * 2 + branch_bit
            )
        return search_df.withColumn(SLICE_COLUMN, once(F.col(SLICE_COLUMN))).drop(
            "position"
        )


class TimeSlices(_SlicedScans):
    """Fixed slices of ``SLICE_WIDTH`` on the timestamp column ``at``, which orders each key's rows. Keys may be null.

    These need no sampling scan and suit data already aggregated to a few rows per key and minute, where bursts
    cannot cause skew. Window partition size is then independent of the length of the history.
    """

    def __init__(self, keys: Sequence[str], at: str):
        super().__init__(keys, [at], place=[SLICE_COLUMN])

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``, a struct of the keys and the slice number, so that joins on it are null-safe."""
        # Block column pruning so the slices and their summary can reuse the upstream aggregation's shuffle.
        unpruned = df.select(expand_struct(F.struct("*")))
        return unpruned.withColumn(
            SLICE_COLUMN,
            F.struct(
                *self.keys, period_index(self.order[0], SLICE_WIDTH).alias(SLICE_COLUMN)
            ),
        )

    def with_recent(
        self, df: DataFrame, name: str, value: str, count: int
    ) -> DataFrame:
        """Add ``name``, the values of up to ``count`` preceding rows, newest first, regardless of their age."""

        def take_latest(timestamped_values: Column) -> Column:
            return F.slice(F.sort_array(timestamped_values, asc=False), 1, count)

        sliced = self.assign(df)
        timestamped_value = F.struct(*self.order, value)
        # Every slice has at least one row, so looking back ``count`` slices is enough.
        lookback_window = (
            Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN).rowsBetween(-count, -1)
        )
        summary = (
            sliced.groupBy(SLICE_COLUMN, *self.keys)
            .agg(take_latest(F.collect_list(timestamped_value)).alias(name))
            .select(
                SLICE_COLUMN,
                take_latest(
                    F.flatten(F.collect_list(name).over(lookback_window))
                ).alias(name),
            )
        )
        in_slice = F.collect_list(timestamped_value).over(
            self.window.rowsBetween(-count, -1)
        )
        return sliced.join(summary, SLICE_COLUMN).withColumn(
            name, take_latest(F.concat(in_slice, name))[value]
        )


def with_previous_period(
    df: DataFrame, keys: Sequence[str], at: str, width: timedelta
) -> DataFrame:
    """Add ``before``, the key's row for the immediately preceding period, and drop rows that have none.

    Expects one row per key and period. Each time slice's last period is copied to the next, so no window spans slices.
    """
    current_slice, next_period_slice = (
        period_index(ts, SLICE_WIDTH) for ts in (at, add_duration(at, width))
    )
    return (
        df.withColumn(
            SLICE_COLUMN,
            F.explode(F.array_distinct(F.array(current_slice, next_period_slice))),
        )
        .withColumn(
            "before",
            F.lag(F.struct(*df.columns)).over(
                Window.partitionBy(SLICE_COLUMN, *keys).orderBy(at)
            ),
        )
        .filter(F.col("before")[at] == add_duration(at, -width))
        .drop(SLICE_COLUMN)
    )


def exact_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return each key's exact ``median`` and ``count`` of a non-null numeric column. Large keys span multiple tasks."""
    value_counts = df.groupBy(*keys, value).count()
    ranked = Slices(df, keys, [value]).running_sum(value_counts, rank="count")
    middle_values = ranked.filter("rank_total BETWEEN 2 * (rank - count) AND 2 * rank")
    return middle_values.groupBy(*keys).agg(
        F.avg(value).alias("median"), F.max("rank_total").alias("count")
    )


def repeat_rows(df: DataFrame, copies: str, share_out: bool = True) -> DataFrame:
    """Replicate each row by the positive count in column ``copies``, then drop that column.

    Rows are exploded in chunks. ``share_out`` repartitions the chunks so no task has to generate all copies of a row.
    """
    chunks = df.withColumn(
        copies, F.expr(f"explode(sequence({copies}, 1, -{_COPIES_PER_CHUNK}))")
    )
    if share_out:
        chunks = chunks.repartition(
            get_shuffle_partitions(df.sparkSession), *chunks.columns
        )
    return chunks.withColumn(
        copies, F.expr(f"explode(sequence(1, least({copies}, {_COPIES_PER_CHUNK})))")
    ).drop(copies)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _sample_positions(positions: DataFrame, num_buckets: int) -> list[Row]:
    """Return a sorted sample of at most ``num_buckets`` positions, each representing ``weight`` rows.

    Rows are hashed into buckets and one row is picked at random from each. Duplicates of a position
    share a bucket, so a heavily duplicated position shows up as a high-weight sample. Sampling runs
    once and the job sees only literals, so slice assignment is deterministic across task retries.
    """
    sample_fields = ", ".join(
        f"min_by({name}, lot) AS {name}" for name in positions.columns
    )
    samples = (
        positions.withColumn("lot", F.rand(0))
        .groupBy(F.pmod(F.xxhash64(*positions.columns), num_buckets))
        .agg(
            F.expr(f"struct({sample_fields}) AS position"), F.expr("count(*) AS weight")
        )
        .selectExpr("position", "to_json(position) AS text", "weight")
    )
    return sorted(
        samples.collect(),
        key=lambda sample: [(field is not None, field) for field in sample.position],
    )


def _build_search_tree_levels(
    boundaries: list[str], array_type: ArrayType
) -> list[Column]:
    """Build a binary search tree from sorted JSON boundaries, as one constant array per level, root first."""
    strides = (2**power for power in reversed(range(len(boundaries).bit_length())))
    return [
        F.from_json(
            F.lit(f"[{','.join(boundaries[stride - 1 :: 2 * stride])}]"), array_type
        )
        for stride in strides
    ]
