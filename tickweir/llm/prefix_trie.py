"""Build a trie of shared conversation prefixes to measure the savings from prefix caching or tree-structured batches.

The implementation is a burst trie; see Heinz, Zobel and Williams, "Burst Tries" (2002). Each conversation is a path of
turn ids, and all paths start in one container. An oversized container bursts: its node becomes a head node, and its
paths are split into one new container per next turn id. The remaining containers are hash-partitioned, sorted and
scanned to produce nodes. Only the few head nodes need their statistics aggregated across partitions.

Paths are split into fixed-depth tiers, so no row or task has to hold all of an arbitrarily long conversation.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweir.llm.batches import iter_batches, iter_rows
from tickweir.llm.tables import join_lookup, materialize
from tickweir.operators.ordered import Slices

CONTAINER_TURNS = 256
TIER_DEPTH = 256

_ID_BYTES = 16
_SUFFIX_KEY = ["tier", "conv_id"]
_TOTAL_COLUMNS = ("n_children", "n_leaves", "saved_bytes")
_NODE_STAT_COLUMNS = (
    "tier",
    "level",
    "conv_id",
    "parent_conv_id",
    "first_ending",
    "n_convs",
    *_TOTAL_COLUMNS,
)


class Trie(NamedTuple):
    """A prefix trie. Nodes are keyed by minimum ``conv_id`` and ``depth``, which also locate their last turn's text.

    ``nodes`` has the key columns, ``parent_conv_id``, the conversation count ``n_convs``, ``n_children``, and two
    subtree totals: the leaf count ``n_leaves`` and the ``saved_bytes`` from storing shared text only once.
    ``first_ending`` is the minimum id of the conversations that end at the node, if any. ``endings`` maps each
    ``conv_id`` to the ``first_ending`` and ``depth`` of the node where that conversation ends.
    """

    nodes: DataFrame
    endings: DataFrame


def build(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    container_turns: int = CONTAINER_TURNS,
    tier_depth: int = TIER_DEPTH,
) -> Trie:
    """Build the trie from ``(conv_id, turn, role, text)`` rows. ``conversations`` may add ids that have no turns.

    Turns are equal if their role and text match, treating null as empty. They are ordered by ``turn``, nulls first,
    with ties broken by turn id. Duplicate rows count as separate turns, and rows with a null ``conv_id`` are dropped.
    Texts of any length are only hashed and measured, never shuffled. Extra columns are ignored. Empty input produces
    no nodes, not even a root. ``container_turns`` and ``tier_depth`` affect only how the work is partitioned.
    """
    if min(container_turns, tier_depth) < 1:
        raise ValueError("Containers and tiers must hold at least one turn")
    segments = materialize(_build_segments(turns, conversations, tier_depth), "paths")
    default_totals = {
        "first_ending": F.lit(None).cast("long"),
        **dict.fromkeys(_TOTAL_COLUMNS, F.lit(0)),
    }
    with_totals = segments.withColumns(default_totals)
    deep_segments = segments.withColumns(default_totals).filter("tier > 0")
    if not deep_segments.isEmpty():
        with_totals = _propagate_subtree_totals(
            segments,
            _build_nodes(deep_segments, container_turns, tier_depth).filter(
                "level = 0"
            ),
        )
    depth = (F.col("tier") * tier_depth + F.col("level")).alias("depth")
    tier_nodes = _build_nodes(with_totals, container_turns, tier_depth).filter(
        "tier = 0 OR level > 0"
    )
    nodes = tier_nodes.select(
        "conv_id", depth, "parent_conv_id", "n_convs", *_TOTAL_COLUMNS, "first_ending"
    )

    last_segments = segments.filter(F.size("sizes") < tier_depth).withColumn(
        "level", F.size("sizes")
    )
    end_nodes = last_segments.select(
        "conv_id", depth, F.expr("unhex(sha2(concat(origin, path), 256)) AS node")
    )
    first_endings = end_nodes.groupBy("node").agg(
        F.min("conv_id").alias("first_ending")
    )
    return Trie(
        nodes,
        join_lookup(end_nodes, first_endings, "node").select(
            "conv_id", "first_ending", "depth"
        ),
    )


def summarize_trie(trie: Trie) -> DataFrame:
    """Return a per-node summary for comparing two corpora, with savings counted as one token per byte.

    ``ends_sha256`` is the digest of the sorted, comma-separated conversation ids that end at a node. Partial digests
    cannot be merged, so id ranges are serialized in parallel and then streamed through a single hash.
    """
    node_key = ["first_ending", "depth"]

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_digests() -> Iterator[tuple]:
            for key, buckets in groupby(iter_rows(batches), itemgetter(*node_key)):
                hasher = hashlib.sha256(next(buckets)["ids"].encode())
                for bucket in buckets:
                    hasher.update(f",{bucket['ids']}".encode())
                yield *key, hasher.hexdigest()

        return iter_batches(
            iter_digests(),
            pa.schema({**dict.fromkeys(node_key, pa.int64()), "digest": pa.string()}),
        )

    digests = (
        trie.endings.groupBy(*node_key, F.shiftright("conv_id", 12).alias("lot"))
        .agg(
            F.expr(
                "array_join(cast(sort_array(collect_list(conv_id)) AS ARRAY<STRING>), ',') AS ids"
            )
        )
        .repartition(*node_key)
        .sortWithinPartitions(*node_key, "lot")
        .mapInArrow(hash_partition, "first_ending BIGINT, depth BIGINT, digest STRING")
    )
    # Avoid skew from null join keys: where no conversation ends, use the node's conv_id, which matches no digest.
    nodes = trie.nodes.withColumn("first_ending", F.coalesce("first_ending", "conv_id"))
    return nodes.join(digests, node_key, "left").selectExpr(
        *trie.nodes.drop("saved_bytes", "first_ending").columns,
        "saved_bytes AS saved_tokens",
        "coalesce(digest, sha2('', 256)) AS ends_sha256",
    )


def _build_segments(
    turns: DataFrame, conversations: DataFrame | None, tier_depth: int
) -> DataFrame:
    """Return one row per conversation and tier, with its ``path`` of turn ids and their text ``sizes``.

    ``origin`` is a fingerprint of the preceding tiers. The last segment is never full, so it may be empty.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    turn_id = F.unhex(
        F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256).substr(
            1, 2 * _ID_BYTES
        )
    )
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    hashed_turns = turns.filter("conv_id IS NOT NULL").select(
        conv_id, "turn", turn_id.alias("turn_id"), F.octet_length(text).alias("size")
    )
    numbered = Slices(hashed_turns, ["conv_id"], ["turn"], ["turn_id"]).running_sum(
        hashed_turns, place=F.lit(1)
    )
    # Append an end marker after the last turn. It starts a new tier if that turn filled the current one.
    positions_sql = "if(place = place_total, array(place - 1, place), array(place - 1))"
    steps = numbered.select(
        "*", F.posexplode(F.expr(positions_sql)).alias("is_end", "at")
    ).selectExpr(
        "conv_id",
        f"at DIV {tier_depth} AS tier",
        "if(is_end = 0, struct(at, turn_id, size), NULL) AS step",
    )
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(conv_id, F.lit(0).alias("tier")).dropna(), True
        )
    segments = (
        steps.groupBy("conv_id", "tier")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .withColumn(
            "path",
            F.expr("unhex(array_join(transform(steps.turn_id, id -> hex(id)), ''))"),
        )
    )
    preceding_tiers = (
        Window.partitionBy("conv_id")
        .orderBy("tier")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), "tier", "path")).over(preceding_tiers)
        for seed in range(2)
    )
    origin = F.concat_ws(":", "tier", *prefix_hashes).cast("binary").alias("origin")
    return segments.select(
        "conv_id", "tier", origin, "path", F.col("steps.size").alias("sizes")
    )


def _propagate_subtree_totals(segments: DataFrame, roots: DataFrame) -> DataFrame:
    """Propagate the statistics of each deeper tier's root up through the segments of its minimum ``conv_id``."""
    deepest_first = Window.partitionBy("conv_id").orderBy(F.desc("tier"))
    deeper_tiers = deepest_first.rowsBetween(Window.unboundedPreceding, -1)
    propagated = {
        name: F.lag(name).over(deepest_first) for name in ("first_ending", "n_children")
    }
    propagated |= {
        name: F.sum(name).over(deeper_tiers) for name in ("n_leaves", "saved_bytes")
    }
    return (
        segments.join(roots.select(*_SUFFIX_KEY, *propagated), _SUFFIX_KEY, "left")
        .withColumns(propagated)
        .fillna(0, list(_TOTAL_COLUMNS))
    )


def _build_nodes(
    segments: DataFrame, container_turns: int, tier_depth: int
) -> DataFrame:
    """Build each tier's nodes, with their ``level`` in the tier, from segments that carry their subtree totals."""
    total_aggs = [
        F.min("first_ending").alias("first_ending"),
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
    ]
    conv_aggs = F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    with_endings = segments.withColumn(
        "first_ending", F.expr(f"if(size(sizes) < {tier_depth}, conv_id, first_ending)")
    )
    suffixes = materialize(
        with_endings.groupBy("tier", "origin", "path", "sizes").agg(
            *conv_aggs, *total_aggs
        ),
        "suffixes",
    )
    with_heads = suffixes.join(
        _burst_containers(suffixes, container_turns), _SUFFIX_KEY, "left"
    )
    with_heads = with_heads.withColumn("heads", F.coalesce("heads", F.array()))
    container_key = F.xxhash64(
        "origin", F.expr(f"substring(path, 1, size(heads) * {_ID_BYTES})")
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = groupby(iter_rows(batches), itemgetter("origin"))
        nodes = (
            tuple(vars(node).values())
            for _, tree in trees
            for node in _scan_sorted_suffixes(tree, tier_depth)
        )
        return iter_batches(
            nodes,
            pa.schema(
                {"is_head": pa.bool_(), **dict.fromkeys(_NODE_STAT_COLUMNS, pa.int64())}
            ),
        )

    partitioned = with_heads.repartition(container_key).sortWithinPartitions(
        "origin", "path"
    )
    partial_nodes = materialize(
        partitioned.mapInArrow(
            scan_partition,
            f"is_head BOOLEAN, {' BIGINT, '.join(_NODE_STAT_COLUMNS)} BIGINT",
        ),
        "nodes",
    )
    head_aggs = F.min("parent_conv_id").alias("parent_conv_id"), F.sum("n_convs").alias(
        "n_convs"
    )
    heads = (
        partial_nodes.filter("is_head")
        .groupBy("tier", "level", "conv_id")
        .agg(*head_aggs, *total_aggs)
    )
    return (
        partial_nodes.filter("NOT is_head")
        .select(*_NODE_STAT_COLUMNS)
        .unionByName(heads)
    )


def _burst_containers(suffixes: DataFrame, container_turns: int) -> DataFrame:
    """For each suffix under a head node, return ``heads``: the minimum ``conv_id`` of each head on its path, top-down.

    Each pass measures container sizes for several levels at once, twice as many as the previous pass. Only suffixes
    whose deepest container has burst continue to the next pass.
    """
    head_key = F.expr(
        f"unhex(sha2(concat(origin, substring(path, 1, level * {_ID_BYTES})), 256)) AS head"
    )
    pending = suffixes
    pass_results = []
    min_level = 0
    max_level = 3
    while True:
        levels = pending.withColumn(
            "level",
            F.expr(f"explode(sequence({min_level}, least({max_level}, size(sizes))))"),
        )
        levels = levels.select(
            *_SUFFIX_KEY, "level", head_key, F.expr("size(sizes) - level AS remaining")
        )
        oversized = (
            levels.groupBy("head")
            .agg(
                F.min("conv_id").alias("member"),
                F.sum("remaining").alias("turns"),
                F.count("*").alias("suffixes"),
            )
            .filter(f"turns > {container_turns} AND suffixes > 1")
        )
        burst_levels = materialize(
            join_lookup(levels, oversized.select("head", "member"), "head")
            .dropna()
            .drop("head"),
            "bursts",
        )
        pass_results.append(burst_levels)
        unresolved = burst_levels.filter(f"level = {max_level} AND remaining > 0")
        if unresolved.isEmpty():
            # A child's minimum conv_id is never less than its parent's, so ascending order is top-down order.
            heads = F.sort_array(F.collect_list("member")).alias("heads")
            return (
                reduce(DataFrame.union, pass_results).groupBy(*_SUFFIX_KEY).agg(heads)
            )
        pending, min_level, max_level = (
            suffixes.join(unresolved, _SUFFIX_KEY, "left_semi"),
            max_level + 1,
            max_level + 2 * (max_level - min_level + 1),
        )


@dataclass
class _Node:
    """A node's statistics, accumulated while scanning its subtree. A head node's counts cover only this partition."""

    is_head: bool
    tier: int
    level: int
    conv_id: int
    parent_conv_id: int | None = None
    first_ending: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_bytes: int = 0


@dataclass
class _StackFrame:
    """An open node, its last turn's size in bytes, its minimum ``conv_id`` so far, and the children awaiting its id."""

    node: _Node
    size: int
    smallest: int
    waiting: list[_Node]


def _scan_sorted_suffixes(suffixes: Iterable[dict], tier_depth: int) -> Iterator[_Node]:
    """Yield the nodes for sorted suffixes that share an origin. The stack holds only the path to the current suffix."""
    stack: list[_StackFrame] = []

    def pop_node() -> Iterator[_Node]:
        frame = stack.pop()
        node = frame.node
        node.conv_id = min(node.conv_id, frame.smallest)
        # To avoid double counting a head node, only the partition with its minimum conv_id adds once-per-node terms.
        is_owner = node.conv_id == frame.smallest
        node.saved_bytes += (node.n_convs - is_owner) * frame.size
        node.n_leaves += not (
            node.is_head or node.n_children or node.level == tier_depth
        )
        for child in frame.waiting:
            child.parent_conv_id = node.conv_id
            yield child
        if stack:
            parent = stack[-1]
            parent.smallest = min(parent.smallest, frame.smallest)
            parent.node.n_convs += node.n_convs
            parent.node.n_children += is_owner
            parent.node.n_leaves += node.n_leaves
            parent.node.saved_bytes += node.saved_bytes
            node.parent_conv_id = parent.node.conv_id
        if stack and not stack[-1].node.is_head:
            stack[-1].waiting.append(node)
        else:
            yield node

    previous_path = b""
    for suffix in suffixes:
        path = suffix["path"]
        heads = suffix["heads"]
        conv_id = suffix["conv_id"]
        sizes = [0, *suffix["sizes"]]
        while len(stack) > 1 and not path.startswith(
            previous_path[: (len(stack) - 1) * _ID_BYTES]
        ):
            yield from pop_node()
        for level in range(len(stack), len(sizes)):
            is_head = level < len(heads)
            node = _Node(
                is_head, suffix["tier"], level, heads[level] if is_head else conv_id
            )
            stack.append(_StackFrame(node, sizes[level], conv_id, []))
        # A path sorts before every path that extends it, so its last node is always new.
        for name in ("first_ending", "n_convs", *_TOTAL_COLUMNS):
            setattr(stack[-1].node, name, suffix[name])
        previous_path = path
    while stack:
        yield from pop_node()
