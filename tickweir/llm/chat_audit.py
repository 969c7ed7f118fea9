"""Compute checksums from the text of formatted conversations for reconciliation against the source data."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from tickweir.llm.batches import pieces
from tickweir.llm.chat import parse_turns, unescape

_CHECKSUMS_TYPE = pa.struct(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_ROWS_PER_BATCH = 4096


def checksums(formatted_df: DataFrame) -> DataFrame:
    """Return one checksum row per conversation rendered by ``format_conversations`` in the default format.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the loss mask. Single-part conversations are hashed before the
    shuffle. SHA-256 cannot be parallelized, so the parts of a longer conversation stream through a single task,
    which keeps only a few in memory at a time.
    """
    schema = from_arrow_type(_CHECKSUMS_TYPE)
    partial_df = formatted_df.mapInArrow(
        _checksum_single_part_conversations,
        StructType([*formatted_df.schema]).add("checksums", schema),
    )
    return (
        partial_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .mapInArrow(_checksum_remaining_conversations, schema)
    )


def _checksum_single_part_conversations(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add checksums to single-part conversations and clear their text. Other parts get null checksums."""
    for batch in pieces(batches, "text"):
        digests = pa.array(
            [_checksum_conversation([part]) for part in batch.to_pylist()],
            _CHECKSUMS_TYPE,
        )
        is_complete = pc.equal(digests.field("n_turns"), batch["total_turns"])
        pruned = batch.set_column(
            batch.column_names.index("text"),
            "text",
            pc.if_else(is_complete, "", batch["text"]),
        )
        yield pruned.append_column("checksums", pc.if_else(is_complete, digests, None))


def _checksum_remaining_conversations(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def get_or_compute_checksums(conv_parts: Iterator[dict]) -> dict:
        first_part = next(conv_parts)
        return first_part["checksums"] or _checksum_conversation(
            chain([first_part], conv_parts)
        )

    parts = (part for batch in pieces(batches, "text") for part in batch.to_pylist())
    rows = (
        get_or_compute_checksums(conv_parts)
        for _, conv_parts in groupby(parts, itemgetter("conv_id"))
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _CHECKSUMS_TYPE))


def _checksum_conversation(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    row = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        row["conv_id"] = part["conv_id"]
        row["formatted_chars"] += len(part["text"])
        for role, text in parse_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            row["n_turns"] += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            row["loss_chars"] += len(loss_text)
    return {
        **row,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
