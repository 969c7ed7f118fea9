"""Forward as-of join between a stream of price requests and the tick stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweir.defaults import HOUR
from tickweir.operators.prices import MAX_WAIT, next_price
from tickweir.operators.ticks import TRADE_ORDER, filter_valid_prices
from tickweir.session import cached
from tickweir.sources.table import Batch, TimePartitionedTable
from tickweir.streaming.revisions import AffectedRanges, get_affected_ranges
from tickweir.streaming.service import Service, foreach_batch

_LOOKUP_COLUMNS = ("lookup_id", "symbol", "asked_at")
_ARRIVALS_SCHEMA = (
    "symbol STRING, trade_ts TIMESTAMP, received_at TIMESTAMP, price DOUBLE"
)
_RESPONSES_SCHEMA = "lookup_id BIGINT, symbol STRING, asked_at TIMESTAMP, price DOUBLE, received_at TIMESTAMP, wait_us BIGINT"


class NextPriceLookup:
    """Matches each request to the first price that arrives within ``max_wait`` after it.

    A stream-stream join would pair a request with every tick in its range and drop late rows.
    Instead, each batch stores its prices and re-evaluates the requests that it can affect, so
    either stream may run ahead of the other. Responses are appended, and the latest revision wins.
    """

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        max_wait: timedelta = MAX_WAIT,
        period: timedelta = HOUR,
    ):
        if period < max_wait:
            raise ValueError("The storage period must be at least as long as the wait.")
        self.home = home
        self.max_wait = max_wait
        self.arrivals = TimePartitionedTable(
            spark, f"{home}/arrivals", _ARRIVALS_SCHEMA, "received_at", period
        )
        self.answers = TimePartitionedTable(
            spark,
            f"{home}/answers",
            f"{_RESPONSES_SCHEMA}, revision BIGINT",
            "asked_at",
            period,
        )

    def start(self, lookups: DataFrame, ticks: DataFrame) -> Service:
        """Write a response for each incoming request, and update it as ticks arrive."""
        prices = filter_valid_prices(ticks).select("symbol", *TRADE_ORDER)
        combined_df = lookups.select(*_LOOKUP_COLUMNS).unionByName(
            prices, allowMissingColumns=True
        )
        return foreach_batch(
            combined_df, self._match, f"{self.home}/checkpoints/answers"
        )

    def read(self) -> DataFrame:
        """Return each request with its latest response, which is null until a matching price arrives."""
        return _get_latest_responses(self.answers.read()).drop("revision")

    def _match(self, batch_df: DataFrame, batch: Batch) -> None:
        # Filters are not pushed down to a micro-batch's sources, so without caching each use would rescan both in full.
        with cached(batch_df):
            timestamps = batch_df.select(
                F.coalesce("asked_at", "received_at").alias("at")
            )
            ranges = get_affected_ranges(
                timestamps, "at", self.answers.width, back=self.max_wait
            )
            if not ranges:
                return
            self._revise(batch_df, ranges, batch)
        self.arrivals.fold(ranges.periods)
        self.answers.fold(ranges.periods, _get_latest_responses)

    def _revise(
        self, batch_df: DataFrame, ranges: AffectedRanges, batch: Batch
    ) -> None:
        """Store the batch's prices and recompute the responses for new and affected requests.

        Only earlier batches' prices are read back. A retried batch sees its own twice, which does not affect the result.
        """
        stored_prices = self.arrivals.read(
            ranges.periods | {period + 1 for period in ranges.periods}
        )
        stored_prices = stored_prices.filter(
            ranges.covers("received_at", ahead=self.max_wait)
        )
        new_prices = batch_df.filter("asked_at IS NULL").select(*stored_prices.columns)
        self.arrivals.append(new_prices, batch)

        affected_df = self.answers.read(ranges.periods).filter(
            ranges.covers("asked_at")
        )
        lookups = (
            batch_df.filter("asked_at IS NOT NULL")
            .select(*_LOOKUP_COLUMNS)
            .union(affected_df.select(*_LOOKUP_COLUMNS))
            .distinct()
        )
        prices = stored_prices.union(new_prices.filter("received_at IS NOT NULL"))
        with cached(lookups):
            responses = next_price(lookups, prices, self.max_wait)
            self.answers.append(
                responses.withColumn("revision", F.lit(batch.number)), batch
            )


def _get_latest_responses(answers: DataFrame) -> DataFrame:
    latest_values = (
        F.max_by(name, "revision").alias(name)
        for name in answers.columns
        if name not in _LOOKUP_COLUMNS
    )
    return answers.groupBy(*_LOOKUP_COLUMNS).agg(*latest_values)
