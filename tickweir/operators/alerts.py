"""Alerts for prices that have moved by a threshold since the symbol's previous alert.

Each alert sets the anchor price for the next, which would normally require a sequential scan per
symbol. However, for any initial anchor, a slice's first alert must be a running high or low of that
slice, and that tick determines all later alerts. Each slice therefore precomputes, in parallel, the
outcome of every candidate first alert. Anchors are propagated through these summaries per symbol,
and each slice is then replayed from its actual initial anchor.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweir.operators.ordered import SLICE_COLUMN, Slices
from tickweir.operators.ticks import filter_valid_prices

MOVE_THRESHOLD = 0.01
MOVES_SCHEMA = "symbol STRING, alert_no BIGINT, received_at TIMESTAMP, price DOUBLE, anchor_price DOUBLE"

_ARRIVAL_ORDER = ["received_us", "traded_us", "price"]
_BLOCK_SIZE = 256


def detect_price_moves(
    ticks: DataFrame,
    anchors: DataFrame | None = None,
    threshold: float = MOVE_THRESHOLD,
) -> DataFrame:
    """Return the ticks that set a new anchor price for their symbol, evaluated in arrival order.

    A symbol's first tick has ``alert_no`` 0 and is not an alert. Each later row differs from its
    ``anchor_price`` by at least ``threshold`` in log price. To resume from an earlier run, pass
    ``get_latest_moves`` of its output as ``anchors``.
    """
    if threshold <= 0:
        raise ValueError("The threshold must be above zero.")
    valid_ticks = filter_valid_prices(ticks).selectExpr(
        "symbol",
        "unix_micros(received_at) AS received_us",
        "unix_micros(trade_ts) AS traded_us",
        "price",
    )
    slices = Slices(valid_ticks, ["symbol"], _ARRIVAL_ORDER)
    slice_keys = ["symbol", SLICE_COLUMN]
    sliced_ticks = slices.assign(slices.combine(valid_ticks)).repartition(*slice_keys)

    summaries = sliced_ticks.groupBy(*slice_keys).applyInArrow(
        lambda table: _summarize_slice(table, threshold),
        f"symbol STRING, {SLICE_COLUMN} BIGINT, openings ARRAY<DOUBLE>, endings ARRAY<DOUBLE>, moves ARRAY<BIGINT>",
    )
    if anchors is not None:
        seed_exprs = (
            f"-1 AS {SLICE_COLUMN}",
            "array(price) AS openings",
            "array(price) AS endings",
        )
        summaries = summaries.union(
            anchors.selectExpr("symbol", *seed_exprs, "array(alert_no + 1) AS moves")
        )
    initial_states = summaries.groupBy("symbol").applyInArrow(
        lambda table: _propagate_anchors(table, threshold),
        f"symbol STRING, {SLICE_COLUMN} BIGINT, anchor DOUBLE, moves_before BIGINT",
    )
    moves = (
        sliced_ticks.join(
            initial_states.withColumn(SLICE_COLUMN, F.col(SLICE_COLUMN).cast("int")),
            slice_keys,
        )
        .groupBy(*slice_keys)
        .applyInArrow(
            lambda table: _replay_slice(table, threshold),
            MOVES_SCHEMA.replace("TIMESTAMP", "BIGINT"),
        )
    )
    return moves.withColumn("received_at", F.timestamp_micros("received_at"))


def get_latest_moves(moves: DataFrame) -> DataFrame:
    """Return each symbol's latest row from ``detect_price_moves``, whose price is the current anchor."""
    latest_move = F.max(F.struct("alert_no", "received_at", "price", "anchor_price"))
    return (
        moves.groupBy("symbol")
        .agg(latest_move.alias("last"))
        .select("symbol", "last.*")
    )


def _breaches_threshold(
    prices: np.ndarray, anchor: float, threshold: float
) -> np.ndarray:
    """Return a mask of the prices that breach the threshold. A missing (NaN) anchor matches every price."""
    return ~(np.abs(np.log(prices / anchor)) < threshold)


class _PricePath:
    """One slice's prices, with a min/max index per block to skip blocks that contain no move."""

    def __init__(self, prices: np.ndarray, threshold: float):
        self.prices = prices
        self.threshold = threshold
        block_starts = np.arange(0, len(prices), _BLOCK_SIZE)
        self.extremes = np.stack(
            [
                np.minimum.reduceat(prices, block_starts),
                np.maximum.reduceat(prices, block_starts),
            ]
        )

    def next_move(self, start: int, anchor: float) -> int | None:
        """Return the first index at or after ``start`` whose price breaches the threshold, or None."""
        next_block = start // _BLOCK_SIZE + 1
        tick_mask = _breaches_threshold(
            self.prices[start : next_block * _BLOCK_SIZE], anchor, self.threshold
        )
        if tick_mask.any():
            return start + int(tick_mask.argmax())
        block_mask = _breaches_threshold(
            self.extremes[:, next_block:], anchor, self.threshold
        ).any(axis=0)
        return (
            self.next_move(
                (next_block + int(block_mask.argmax())) * _BLOCK_SIZE, anchor
            )
            if block_mask.any()
            else None
        )


def _sort_by_arrival(table: pa.Table) -> pa.Table:
    return (
        table.select(_ARRIVAL_ORDER)
        .combine_chunks()
        .sort_by([(name, "ascending") for name in _ARRIVAL_ORDER])
    )


def _summarize_slice(table: pa.Table, threshold: float) -> pa.Table:
    """Compute the final anchor and move count for each candidate first move in a slice."""
    prices = _sort_by_arrival(table)["price"].to_numpy()
    path = _PricePath(prices, threshold)
    running_min = np.minimum.accumulate(prices)[:-1]
    running_max = np.maximum.accumulate(prices)[:-1]
    # Once prices span twice the threshold, any anchor has been replaced. The extra 0.001 is a safety margin.
    within_range = np.log(running_max / running_min) < 2.001 * threshold
    candidates = np.flatnonzero(
        np.r_[
            True,
            within_range & ((prices[1:] < running_min) | (prices[1:] > running_max)),
        ]
    )

    outcomes: dict[int, tuple[float, int]] = {}
    for index in candidates:
        visited = []
        while index is not None and index not in outcomes:
            visited.append(index)
            index = path.next_move(index + 1, prices[index])
        final_anchor, move_count = (
            (prices[visited[-1]], 0) if index is None else outcomes[index]
        )
        outcomes.update(
            (move_index, (final_anchor, move_count + count))
            for count, move_index in enumerate(reversed(visited), 1)
        )

    final_anchors, move_count = zip(*(outcomes[index] for index in candidates))
    slice_key = table.select(["symbol", SLICE_COLUMN])[:1].to_pydict()
    return pa.table(
        {
            **slice_key,
            "openings": [prices[candidates]],
            "endings": [final_anchors],
            "moves": [move_count],
        }
    )


def _propagate_anchors(summaries: pa.Table, threshold: float) -> pa.Table:
    """Return the initial anchor and preceding move count for each slice that contains a move."""
    initial_states = []
    anchor = np.nan
    move_count = 0
    for summary in summaries.sort_by(SLICE_COLUMN).to_struct_array():
        breaches = _breaches_threshold(
            summary["openings"].values.to_numpy(), anchor, threshold
        )
        if breaches.any():
            slice_key = {name: summary[name] for name in ("symbol", SLICE_COLUMN)}
            initial_states.append(
                {**slice_key, "anchor": anchor, "moves_before": move_count}
            )
            anchor = summary["endings"][breaches.argmax()].as_py()
            move_count += summary["moves"][breaches.argmax()].as_py()
    return pa.Table.from_pylist(initial_states)


def _replay_slice(table: pa.Table, threshold: float) -> pa.Table:
    """Replay a slice from its initial anchor and return its moves."""
    (initial_state,) = table[:1].to_pylist()
    ticks = _sort_by_arrival(table)
    path = _PricePath(ticks["price"].to_numpy(), threshold)
    move_indices = []
    anchors = [initial_state["anchor"]]
    index = -1
    while (index := path.next_move(index + 1, anchors[-1])) is not None:
        move_indices.append(index)
        anchors.append(path.prices[index])
    return pa.table(
        {
            "symbol": pa.repeat(initial_state["symbol"], len(move_indices)),
            "alert_no": initial_state["moves_before"] + np.arange(len(move_indices)),
            "received_at": ticks["received_us"].take(move_indices),
            "price": anchors[1:],
            "anchor_price": pa.array(np.array(anchors[:-1]), from_pandas=True),
        }
    )
