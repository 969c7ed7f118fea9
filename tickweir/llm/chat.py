"""Render conversation turns as training text with a loss mask."""

import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweir.llm.templates import Template
from tickweir.operators.ordered import SLICE_COLUMN, Slices

TURN_TEMPLATE = r"""
{%- for message in messages -%}
    {{ turn_start ~ message.role ~ text_start }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content }}{% endgeneration %}
    {%- else -%}
        {{ message.content }}
    {%- endif -%}
    {{ turn_end ~ '\n' }}
{%- endfor -%}
"""
TURN_MARKERS = {"turn_start": "<turn>", "text_start": "<say>", "turn_end": "</turn>"}

_TURN_PATTERN = re.compile(
    "{turn_start}(.*?){text_start}(.*?){turn_end}\n".format(**TURN_MARKERS), re.DOTALL
)
_FORMATTED_SCHEMA = """
    conv_id BIGINT, first_turn BIGINT, total_turns BIGINT, text STRING,
    loss_spans ARRAY<STRUCT<start BIGINT, end BIGINT>>"""
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


class ChatFormat:
    """A compiled chat template that escapes roles and texts to prevent control token injection."""

    def __init__(
        self,
        source: str,
        control_tokens: Sequence[str],
        **constants: str | int | bool | None,
    ):
        if any(len(token) < 2 or "\\" in token for token in control_tokens):
            raise ValueError(
                "Control strings need two or more characters and no backslash"
            )
        self._template = Template(source, **constants)
        prefix_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_tokens
        )
        # Match case-insensitively so that a case-changing template filter cannot turn text into a control token.
        self._to_break = re.compile("|".join([r"\\", *prefix_patterns]), re.IGNORECASE)

    def escape(self, text: str) -> str:
        """Double each backslash and insert a backslash after the first character of each control token."""
        return self._to_break.sub(r"\g<0>\\", text)

    def render(
        self,
        turns: Sequence[tuple[str, str]],
        first_turn: int = 0,
        total_turns: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Escape the ``(role, text)`` pairs and render them with ``Template.render``."""
        messages = [
            {"role": self.escape(role), "content": self.escape(text)}
            for role, text in turns
        ]
        return self._template.render(messages, first_turn, total_turns)


def turn_format() -> ChatFormat:
    """Return the default format: ``<turn>role<say>text</turn>`` plus a newline, with loss on assistant text only."""
    return ChatFormat(TURN_TEMPLATE, list(TURN_MARKERS.values()), **TURN_MARKERS)


def unescape(text: str) -> str:
    """Undo ``ChatFormat.escape``."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def parse_turns(formatted_text: str) -> list[tuple[str, str]]:
    """Parse text in the default format into ``(role, text)`` pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted_text)
    ]


def format_conversations(
    turns_df: DataFrame, chat_format: ChatFormat | None = None, part_turns: int = 256
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows as ``(conv_id, first_turn, total_turns, text, loss_spans)``.

    A conversation with at most ``part_turns`` turns produces one row. Longer ones are split into parts and rendered
    in parallel; concatenate the parts in order of ``first_turn`` (the number of preceding turns) to get the full
    text. ``loss_spans`` holds the ``(start, end)`` code point offsets within the part that the template marks as
    generated.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Rows with a
    duplicate ``turn`` are all kept and ordered deterministically by content, and a null ``turn`` sorts last. Other
    columns are ignored. Empty input produces no rows.
    """
    chat_format = chat_format or turn_format()

    def render_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.drop_columns("runs")
            texts = []
            loss_spans = []
            for part, runs in zip(parts.to_pylist(), batch["runs"]):
                turns = [
                    (run["role"], run["text"])
                    for run in runs.as_py()
                    for _ in range(run["start"], run["stop"])
                ]
                text, part_spans = chat_format.render(
                    turns, part["first_turn"], part["total_turns"]
                )
                texts.append(text)
                loss_spans.append(part_spans)
            rendered = parts.append_column("text", pa.array(texts, pa.string()))
            yield rendered.append_column(
                "loss_spans", pa.array(loss_spans, _SPANS_TYPE)
            )

    return _split_into_parts(turns_df, part_turns).mapInArrow(
        render_batches, _FORMATTED_SCHEMA
    )


def _split_into_parts(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Return one row per part, with ``runs`` of identical turns as ``[start, stop)`` ranges within ``total_turns``."""
    normalized_df = turns_df.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conversation"),
        F.coalesce("turn", F.lit(2**63 - 1)).alias("turn"),
        *(
            F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
            for name in ("role", "text")
        ),
    ).withColumn("tie", F.xxhash64("role", "text"))
    slices = Slices(normalized_df, ["conversation"], ["turn", "tie"])
    # Keeping parts within their slice avoids a second shuffle. Only heavily duplicated rows need repartitioning.
    if slices.has_many_copies:
        runs_df = normalized_df.groupBy(*normalized_df.columns).count()
        group_keys = ["conversation", "part"]
    else:
        runs_df = normalized_df.withColumn("count", F.lit(1))
        group_keys = ["conversation", SLICE_COLUMN, "part"]
    start = F.expr(f"greatest(seen - count, part * {part_turns}) AS start")
    stop = F.expr(f"least(seen, (part + 1) * {part_turns}) AS stop")
    return (
        slices.running_sum(runs_df, seen="count")
        .withColumn(
            "part",
            F.expr(
                f"explode(sequence((seen - count) DIV {part_turns}, (seen - 1) DIV {part_turns}))"
            ),
        )
        .groupBy(*group_keys, "seen_total")
        .agg(
            F.sort_array(F.collect_list(F.struct(start, stop, "role", "text"))).alias(
                "runs"
            )
        )
        .selectExpr(
            "try_cast(conversation AS BIGINT)", "runs[0].start", "seen_total", "runs"
        )
        .toDF("conv_id", "first_turn", "total_turns", "runs")
    )
