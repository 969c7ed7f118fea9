"""Streaming one-minute bar aggregation, either updated by late ticks or immutable once closed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweir import schemas
from tickweir.defaults import HOUR, MINUTE
from tickweir.functions.instants import floor_to, add_duration
from tickweir.operators.bars import (
    bar_columns,
    bar_state_aggregates,
    bar_merge_aggregates,
)
from tickweir.operators.ticks import traded
from tickweir.operators.wire import split_ticks
from tickweir.session import cached
from tickweir.sources.stores import BatchStateStore
from tickweir.sources.table import Batch, TimePartitionedTable, LowVolumeTable
from tickweir.streaming.ledger import foreach_batch_deduplicated
from tickweir.streaming.revisions import get_affected_ranges
from tickweir.streaming.service import WatermarkClock, Service, foreach_batch

_TICK_ORDER_COLUMNS = (
    "timestamp_ms",
    "received_at",
    "partition_id",
    "record_offset",
    "price",
)
_TOPIC_TICK_SCHEMA = "timestamp_ms BIGINT, received_at TIMESTAMP, partition_id BIGINT, record_offset BIGINT, price DOUBLE"
_STORED_TICK_SCHEMA = "trade_ts TIMESTAMP, received_at TIMESTAMP, price DOUBLE"
_PARTIAL_BARS_SCHEMA_TEMPLATE = """
    symbol STRING, bar_start TIMESTAMP, open_tick STRUCT<{tick}>, high_price DOUBLE, low_price DOUBLE,
    close_tick STRUCT<{tick}>, volume DOUBLE, ticks BIGINT, turnover DOUBLE"""
_CLOSED_BARS_SCHEMA = """
    symbol STRING, bar_start TIMESTAMP, open_price DOUBLE, high_price DOUBLE, low_price DOUBLE,
    close_price DOUBLE, volume DOUBLE, ticks BIGINT"""


class UpdatingBarAggregator:
    """Aggregates bars directly from the topic, merging late ticks into stored bars with no lateness limit.

    Each batch appends only its own partial aggregates. These are merged on read, and compacted once
    their time partition has accumulated many of them.
    """

    def __init__(self, spark: SparkSession, home: str, period: timedelta = HOUR):
        self.home = home
        schema = _PARTIAL_BARS_SCHEMA_TEMPLATE.format(tick=_TOPIC_TICK_SCHEMA)
        self.table = TimePartitionedTable(
            spark, f"{home}/minute_bars", schema, "bar_start", period
        )

    def start(self, records: DataFrame) -> Service:
        """Start the streaming query, aggregating each record exactly once."""
        return foreach_batch_deduplicated(
            records, self._upsert, f"{self.home}/checkpoints/minute_bars"
        )

    def read(self) -> DataFrame:
        """Return the current bars, merged from their partial aggregates."""
        return _merge_partial_bars(self.table.read()).select(
            "symbol", "bar_start", *bar_columns()
        )

    def _upsert(self, decoded_df: DataFrame, batch: Batch) -> None:
        ticks = _with_bar_start(split_ticks(decoded_df)[0])
        if ranges := get_affected_ranges(ticks, "bar_start", self.table.width):
            self.table.append(
                ticks.groupBy("bar_start", "symbol").agg(
                    *bar_state_aggregates(_TICK_ORDER_COLUMNS)
                ),
                batch,
            )
            self.table.fold(ranges.periods, _merge_partial_bars)


class ClosedBarAggregator:
    """Appends each bar once, ``allowed_lateness`` after its minute ends, and stores late ticks separately.

    Bars close by arrival time, since a single future-dated trade would otherwise close them all. Open
    bars are kept in a state table, where a null-symbol row records the cutoff: the ``bar_start`` up to which
    all bars are closed. A Spark watermark would drop late ticks; here each tick goes to a bar or to ``late_ticks``.
    """

    def __init__(
        self, spark: SparkSession, home: str, allowed_lateness: timedelta = MINUTE
    ):
        self.home = home
        self.patience = allowed_lateness
        self.bars = LowVolumeTable(spark, f"{home}/closed_bars", _CLOSED_BARS_SCHEMA)
        self.open_bars = BatchStateStore(
            spark,
            f"{home}/open_bars",
            _PARTIAL_BARS_SCHEMA_TEMPLATE.format(tick=_STORED_TICK_SCHEMA),
        )
        self.late_ticks = LowVolumeTable(spark, f"{home}/late_ticks", schemas.TICKS)
        self.clock = WatermarkClock(spark, f"{home}/clocks/closed_bars")

    def start(
        self, ticks: DataFrame, max_out_of_order: timedelta = timedelta()
    ) -> Service:
        """Consume ticks whose micro-batches are ordered by ``received_at`` to within ``max_out_of_order``."""
        arrivals = ticks.withColumn(
            "reached", add_duration("received_at", -max_out_of_order)
        )
        combined_df = arrivals.unionByName(
            self.clock.stream().toDF("reached"), allowMissingColumns=True
        )
        return foreach_batch(
            combined_df, self._advance, f"{self.home}/checkpoints/closed_bars"
        )

    def _advance(self, batch_df: DataFrame, batch: Batch) -> None:
        # Open bars are written last, so a batch that fails partway is retried from the same state.
        if self.open_bars.has_applied(batch):
            return
        close_delay = MINUTE + self.patience
        state_df = self.open_bars.before(batch)
        (prev_cutoff_us,) = (
            state_df.filter("symbol IS NULL")
            .selectExpr("max(unix_micros(bar_start))")
            .first()
        )
        (batch_cutoff_us,) = batch_df.select(
            F.max(F.unix_micros(add_duration("reached", -close_delay)))
        ).first()
        prev_cutoff = F.timestamp_micros(F.lit(prev_cutoff_us).cast("long"))
        cutoff = F.greatest(
            prev_cutoff, F.timestamp_micros(F.lit(batch_cutoff_us).cast("long"))
        )

        ticks = _with_bar_start(batch_df)
        bar_start = F.col("bar_start")
        is_late = bar_start <= F.greatest(
            add_duration("received_at", -close_delay), prev_cutoff
        )
        self.late_ticks.append(ticks.filter(is_late), batch)
        partial_bars = (
            ticks.filter(~is_late)
            .groupBy("bar_start", "symbol")
            .agg(*bar_state_aggregates())
        )
        with cached(
            _merge_partial_bars(
                partial_bars.unionByName(state_df.filter("symbol IS NOT NULL"))
            )
        ) as bars:
            self.bars.append(
                bars.filter(bar_start <= cutoff).select(
                    "symbol", "bar_start", *bar_columns()
                ),
                batch,
            )
            cutoff_df = batch_df.sparkSession.range(1, numPartitions=1).select(
                cutoff.alias("bar_start")
            )
            self.open_bars.hand_on(
                bars.filter(bar_start > cutoff).unionByName(cutoff_df, True), batch
            )


def _with_bar_start(ticks: DataFrame) -> DataFrame:
    return traded(ticks).withColumn("bar_start", floor_to("trade_ts", MINUTE))


def _merge_partial_bars(parts: DataFrame) -> DataFrame:
    return parts.groupBy("bar_start", "symbol").agg(*bar_merge_aggregates())
