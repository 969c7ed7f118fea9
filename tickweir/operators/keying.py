"""Repartition an unkeyed log by symbol into partitions of roughly equal size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweir.operators.ordered import SLICE_COLUMN, Slices
from tickweir.operators.wire import deduplicate_records
from tickweir.schemas import LOG_POSITION_COLUMNS
from tickweir.session import broadcast_if_small, materialize


def assign_partitions(symbol_counts: DataFrame, num_partitions: int) -> DataFrame:
    """Map ``(symbol, ticks)`` rows to ``(symbol, new_partition)``.

    A symbol large enough to fill a partition gets a dedicated one. The others are sorted largest first and
    range-partitioned over the remaining partitions by the cumulative tick count before each symbol. No partition
    therefore exceeds an equal share by more than one symbol's ticks. Only the counts of the largest symbols,
    at most ``num_partitions`` of them, are collected to the driver.
    """
    symbol_counts = materialize(
        symbol_counts.selectExpr(
            "symbol", "ticks", "-ticks AS largest_first", "xxhash64(symbol) AS lot"
        )
    )
    (total_ticks,) = symbol_counts.agg(F.sum("ticks")).first()
    num_dedicated = dedicated_ticks = 0
    for (tick_count,) in (
        symbol_counts.orderBy("largest_first").select("ticks").take(num_partitions - 1)
    ):
        if (
            tick_count * (num_partitions - num_dedicated)
            < total_ticks - dedicated_ticks
        ):
            break
        num_dedicated = num_dedicated + 1
        dedicated_ticks = dedicated_ticks + tick_count

    ranked = Slices(symbol_counts, [], ["largest_first", "lot"]).running_sum(
        symbol_counts, place=F.lit(1), through="ticks"
    )
    shared_partition_sql = f"{num_dedicated} + (through - ticks - {dedicated_ticks}) * {num_partitions - num_dedicated} DIV (through_total - {dedicated_ticks})"
    return materialize(
        ranked.selectExpr(
            "symbol",
            f"int(if(place <= {num_dedicated}, place - 1, {shared_partition_sql})) AS new_partition",
        )
    )


def repartition_by_symbol(
    records: DataFrame, num_partitions: int, topic: str
) -> DataFrame:
    """Rewrite records that have a ``symbol`` column as records of a new topic keyed by symbol.

    Records are deduplicated. A null symbol and an empty symbol are distinct keys. Offsets start at 0 in each
    partition, ordered by send time and then by the original log position, which is kept in ``source_partition``
    and ``source_offset``. Values are shuffled once, by partition and slice, so a hot symbol is spread across tasks.
    """
    symbol_counts = (
        deduplicate_records(records.select(*LOG_POSITION_COLUMNS, "symbol"))
        .groupBy("symbol")
        .agg(F.count("*").alias("ticks"))
    )
    assignments = broadcast_if_small(
        assign_partitions(symbol_counts, num_partitions).withColumnRenamed(
            "symbol", "key"
        )
    )
    assigned = records.join(assignments, F.col("symbol").eqNullSafe(F.col("key"))).drop(
        "key"
    )
    slices = Slices(assigned, ["new_partition"], ["sent_at", *LOG_POSITION_COLUMNS])
    deduplicated = deduplicate_records(
        slices.assign(assigned).repartition("new_partition", SLICE_COLUMN)
    )
    return slices.running_sum(deduplicated, place=F.lit(1)).select(
        F.lit(topic).alias("topic"),
        F.expr("bigint(new_partition) AS partition_id"),
        F.expr("place - 1 AS record_offset"),
        F.expr("binary(symbol) AS record_key"),
        "record_value",
        "sent_at",
        F.col("partition_id").alias("source_partition"),
        F.col("record_offset").alias("source_offset"),
    )
