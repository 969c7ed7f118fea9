"""Parse raw feed frames into typed ticks.

A trade frame is ``{"type": "trade", "data": [{"s": symbol, "p": price, "v": volume, "t": ms}, ...]}``.
Each element yields exactly one tick or one reject. A missing key or an invalid timestamp is fatal
for the frame: earlier elements are kept, and that element and all later ones are rejected.

Except for ``profile_schema_drift`` and the delivery counts, these operators are stateless and work
on both batch and streaming DataFrames.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweir.defaults import MINUTE
from tickweir.functions import let, once, expand_struct
from tickweir.functions.instants import MAX_MILLIS, MIN_MILLIS, floor_to
from tickweir.functions.strict_json import (
    is_valid_document,
    member_kinds,
    parse_document,
    parse_members,
    value_kind,
)
from tickweir.operators.wire import with_event_time
from tickweir.schemas import TICK_COLUMNS

DELIVERY_COUNT_COLUMNS = ("frames", "sent_records", "lost_elements", "lost_frames")

_TRADE_SCHEMA = "s STRING, p DOUBLE, v DOUBLE, t BIGINT"
_FATAL_ERRORS = ("missing_key", "bad_time")
_IS_LOST_FRAME = "corrupt OR (is_trade AND data IS NULL)"

# Match strings that consist of exactly one JSON integer or one JSON number.
_JSON_INTEGER = r"\A-?(0|[1-9][0-9]*)\z"
_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def fill_arrival_time(frames: DataFrame, now: datetime | None = None) -> DataFrame:
    """Fill null ``received_at`` values with ``now``, which defaults to the time of the run or micro-batch."""
    fallback = F.current_timestamp() if now is None else F.lit(now)
    return frames.withColumn("received_at", F.coalesce("received_at", fallback))


def parse_frames(frames: DataFrame) -> DataFrame:
    """Parse the ``raw`` JSON and add these columns:

    - ``corrupt``: true if ``raw`` is not exactly one JSON object.
    - ``frame_type`` and ``is_trade``: the ``type`` member as a string, and whether it equals ``trade``.
    - ``data``: an array of ``(s, p, v, t, fault, raw)`` structs, or null if the frame has no array.
      ``fault`` is null for a valid tick; otherwise it is a reject reason (see ``split_rejects``).

    Nearly all frames take the fast path and are parsed once. Frames with nulls are parsed again, because
    a typed parse cannot distinguish a null from a missing key. Only invalid frames are parsed element by element.
    """
    typed = parse_document(
        "raw",
        f"type STRING, data ARRAY<STRUCT<{_TRADE_SCHEMA}, fault STRING, raw STRING>>",
    )
    return frames.withColumn("typed", typed).select(
        *frames.columns, expand_struct(_build_parsed_frame())
    )


def filter_trades(parsed: DataFrame) -> DataFrame:
    """Keep the frames whose type is exactly ``trade``."""
    return parsed.filter("is_trade")


def explode_trades(parsed: DataFrame) -> DataFrame:
    """Return one row per ``data`` element: ``frame_id``, ``received_at``, zero-based ``pos`` and its fields."""
    elements = parsed.select(
        "frame_id", "received_at", F.posexplode("data").alias("pos", "element")
    )
    return elements.select("frame_id", "received_at", "pos", "element.*")


def split_rejects(
    parsed: DataFrame, *passthrough_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Split parsed frames into valid trade elements and ``(frame_id, pos, reason, raw)`` rejects.

    Frame-level rejects have a null ``pos`` and the reason ``bad_json``, or ``no_data`` for a trade frame
    without an array. ``missing_key`` and ``bad_time`` are fatal: later elements of the frame are rejected
    as ``after_bad_element``. ``bad_type`` (a non-numeric price or volume) rejects only that element.
    The frame's ``passthrough_cols`` are appended to its rejects.
    """
    accepted = (
        explode_trades(filter_trades(parsed))
        .filter("fault IS NULL")
        .drop("fault", "raw")
    )
    rejects_sql = f"""
        CASE WHEN {_IS_LOST_FRAME}
             THEN array(struct(int(NULL) AS pos, if(corrupt, 'bad_json', 'no_data') AS reason, raw))
             WHEN is_trade AND array_max(data.fault) IS NOT NULL
             THEN transform(data, (e, i) -> struct(i AS pos, e.fault AS reason, e.raw AS raw))
        END"""
    rejects = parsed.select(
        "frame_id", F.inline(F.expr(rejects_sql)), *passthrough_cols
    ).filter("reason IS NOT NULL")
    return accepted, rejects


def repair_rejects(rejects: DataFrame) -> DataFrame:
    """Revalidate each rejected element independently, casting a quoted ``p``, ``v`` or ``t`` to a number.

    Adds ``is_tick`` and, for valid ticks, the tick columns and ``repaired`` (whether any value was unquoted).
    A string is accepted only if it is exactly one JSON number. Frame-level rejects and rejects without a
    ``received_at`` never become ticks.
    """
    field_texts = {key: F.col("texts")[key] for key in "spvt"}
    field_types = _trade_field_types(F.reverse("members"))
    millis = F.when(
        field_texts["t"].rlike(_JSON_INTEGER), field_texts["t"].try_cast("bigint")
    )
    is_valid_price, is_valid_volume = (
        field_texts[key].isNull() | field_texts[key].rlike(_JSON_NUMBER) for key in "pv"
    )
    is_tick = (
        F.concat(*field_types.values()).isNotNull()
        & millis.between(MIN_MILLIS, MAX_MILLIS)
        & is_valid_price
        & is_valid_volume
    )
    element = F.expr("if(pos IS NOT NULL AND received_at IS NOT NULL, raw, NULL)")
    validated = (
        rejects.withColumn(
            "texts",
            once(parse_members(element, "s STRING, p STRING, v STRING, t STRING")),
        )
        .withColumn("members", once(member_kinds(element)))
        .select(
            *rejects.columns,
            is_tick.eqNullSafe(True).alias("is_tick"),
            millis.alias("timestamp_ms"),
            field_texts["s"].alias("symbol"),
            field_texts["p"].try_cast("double").alias("price"),
            field_texts["v"].try_cast("double").alias("volume"),
            F.lit("string")
            .isin(*(field_types[key] for key in "pvt"))
            .alias("repaired"),
        )
    )
    return with_event_time(validated)


def delivery_counts(
    parsed: DataFrame, symbols: DataFrame | Sequence[str] | None = None
) -> DataFrame:
    """Compute ``DELIVERY_COUNT_COLUMNS`` per feed and arrival minute.

    Ticks for unsubscribed symbols count as neither sent nor lost.
    """
    with_minute = parsed.withColumn("minute_start", floor_to("received_at", MINUTE))
    frame_counts = with_minute.selectExpr(
        "feed_id",
        "minute_start",
        "1 AS frames",
        "if(is_trade, array_size(array_compact(data.fault)), 0) AS lost_elements",
        f"int({_IS_LOST_FRAME}) AS lost_frames",
        "if(is_trade, array_size(data), 0) AS elements",
    )
    if symbols is None:
        return sum_delivery_counts(
            frame_counts.withColumn("sent_records", F.expr("elements - lost_elements"))
        )
    elements = filter_trades(with_minute).select(
        "feed_id", "minute_start", F.inline("data")
    )
    ticks = elements.filter("fault IS NULL").selectExpr(
        "feed_id", "minute_start", "s AS symbol", "1 AS sent_records"
    )
    return sum_delivery_counts(
        frame_counts.unionByName(
            filter_subscribed(ticks, symbols).drop("symbol"), allowMissingColumns=True
        )
    )


def sum_delivery_counts(counts: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum ``delivery_counts`` rows grouped by feed, minute and ``extra_keys``. Totals are never null."""
    totals = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in DELIVERY_COUNT_COLUMNS
    )
    return counts.groupBy("feed_id", "minute_start", *extra_keys).agg(*totals)


def project_ticks(elements: DataFrame) -> DataFrame:
    """Project accepted elements to the tick schema. ``frame_id`` and ``pos`` are retained but never published."""
    renamed = elements.withColumnsRenamed(
        {"t": "timestamp_ms", "s": "symbol", "p": "price", "v": "volume"}
    )
    return with_event_time(renamed).select("frame_id", "pos", *TICK_COLUMNS)


def filter_subscribed(
    ticks: DataFrame, symbols: DataFrame | Sequence[str]
) -> DataFrame:
    """Keep the rows whose symbol exactly matches one of ``symbols``. Spark broadcasts a small symbols table."""
    if isinstance(symbols, DataFrame):
        return ticks.join(symbols.select("symbol"), "symbol", "left_semi").select(
            *ticks.columns
        )
    return ticks.filter(F.col("symbol").isin(list(symbols)))


def normalize_ticks(
    frames: DataFrame,
    symbols: DataFrame | Sequence[str] | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Extract ticks from raw frames, optionally filtered to ``symbols``. Duplicate and late ticks are kept."""
    accepted, _ = split_rejects(parse_frames(fill_arrival_time(frames, now)))
    ticks = project_ticks(accepted)
    return ticks if symbols is None else filter_subscribed(ticks, symbols)


def mark_heartbeats(frames: DataFrame) -> DataFrame:
    """Return ``(feed_id, received_at, is_beat, elements)`` for each frame with an arrival time.

    A heartbeat is a trade frame whose ``data`` array, even if empty, was parsed without a fatal error.
    """
    has_fatal_error = F.exists(
        "data.fault", lambda error: error.isin(*_FATAL_ERRORS)
    ).eqNullSafe(True)
    return parse_frames(frames.filter("received_at IS NOT NULL")).select(
        "feed_id",
        "received_at",
        (F.expr("is_trade AND data IS NOT NULL") & ~has_fatal_error).alias("is_beat"),
        F.array_size("data").alias("elements"),
    )


def profile_schema_drift(frames: DataFrame) -> DataFrame:
    """Profile trade elements by field name and JSON type: element count, feed count, and first and last seen."""
    document = F.col("document")

    def get_member_types(members: Column) -> Column:
        value_types = F.transform(F.map_values(members), value_kind)
        return F.arrays_zip(F.map_keys(members), value_types).cast(
            "ARRAY<STRUCT<key STRING, kind STRING>>"
        )

    def parse_per_element(envelope: Column) -> Column:
        element_members = F.transform(_element_texts(F.col("raw")), member_kinds)
        return F.when(
            is_valid_document(envelope, "raw") & (envelope["type"] == "trade"),
            element_members,
        )

    fast_path = F.when(
        document["type"] == "trade", F.transform(document["data"], get_member_types)
    )
    element_members = F.when(is_valid_document(document, "raw"), fast_path).otherwise(
        let(parse_document("raw", "type STRING"), parse_per_element)
    )
    return (
        frames.withColumn(
            "document",
            parse_document("raw", "type STRING, data ARRAY<MAP<STRING, VARIANT>>"),
        )
        .select("feed_id", "received_at", F.explode(element_members).alias("members"))
        .select(
            "feed_id", "received_at", F.inline(_deduplicate_members(F.col("members")))
        )
        .groupBy(F.col("key").alias("field_name"), F.col("kind").alias("value_kind"))
        .agg(
            F.count("*").alias("elements"),
            F.count_distinct("feed_id").alias("feeds"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def _deduplicate_members(members: Column) -> Column:
    """Deduplicate a JSON object's members by key, keeping the last occurrence."""
    keys = members["key"]

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, F.filter(members, is_last_occurrence)).otherwise(
        members
    )


def _has_required_fields(trade: Column) -> Column:
    return trade["s"].isNotNull() & trade["p"].isNotNull() & trade["v"].isNotNull()


def _has_valid_timestamp(trade: Column) -> Column:
    return trade["t"].between(MIN_MILLIS, MAX_MILLIS).eqNullSafe(True)


def _element_texts(raw: Column) -> Column:
    """Return the JSON text of each element in a well-formed frame's ``data`` array."""
    texts = parse_members(raw, "data ARRAY<STRING>")["data"]

    # The parser unquotes string elements, so a string containing trade JSON would look like an object.
    # Padding every opening brace with a space tells them apart: the parser preserves spaces only inside strings.
    def restore_quotes(text: Column, padded: Column) -> Column:
        is_quoted_object = text.rlike(r"\A\s*\{") & ~padded.startswith("{")
        return F.when(is_quoted_object, F.to_json(text.cast("variant"))).otherwise(text)

    padded_raw = F.regexp_replace(
        F.regexp_replace(raw, r"\{", " {"), "u007[bB]", "u0020"
    )
    restored = F.zip_with(
        texts, parse_members(padded_raw, "data ARRAY<STRING>")["data"], restore_quotes
    )
    return F.when(raw.contains("\\"), restored).otherwise(texts)


def _trade_field_types(members: Column) -> dict[str, Column]:
    """Map each trade field to its JSON type, or null if absent. For duplicate keys, the first member is used."""
    positions = {
        key: F.array_position(members["key"], key).cast("int") for key in "spvt"
    }
    return {
        key: F.get(members["kind"], position - 1) for key, position in positions.items()
    }


def _validate_element(text: Column) -> Column:
    """Parse and validate one element independently, returning ``(s, p, v, t, fault, raw)``."""

    def validate(trade: Column) -> Column:
        def classify_error(members: Column) -> Column:
            field_types = _trade_field_types(members)
            return (
                F.when(F.concat(*field_types.values()).isNull(), "missing_key")
                .when(
                    (field_types["t"] != "number") | ~_has_valid_timestamp(trade),
                    "bad_time",
                )
                .when(
                    ~(
                        field_types["p"].isin("number", "null")
                        & field_types["v"].isin("number", "null")
                    ),
                    "bad_type",
                )
            )

        members = F.reverse(member_kinds(text))
        is_clean = (
            trade["flaw"].isNull()
            & _has_required_fields(trade)
            & _has_valid_timestamp(trade)
        )
        error = F.when(~is_clean, let(members, classify_error))
        values = (trade[key].alias(key) for key in "spvt")
        return F.struct(
            *values, error.alias("fault"), F.coalesce(text, F.lit("null")).alias("raw")
        )

    return let(parse_members(text, _TRADE_SCHEMA), validate)


def _reject_after_fatal_error(elements: Column) -> Column:
    """Mark every element after the first fatal error as ``after_bad_element``."""

    def reject_after(first_fatal_pos: Column) -> Column:
        def mark_element(element: Column, pos: Column) -> Column:
            rejected = element.withField("fault", F.lit("after_bad_element"))
            return F.when(first_fatal_pos.between(1, pos), rejected).otherwise(element)

        return F.transform(elements, mark_element)

    fatal_flags = F.transform(
        elements["fault"], lambda error: error.isin(*_FATAL_ERRORS)
    )
    return let(F.array_position(fatal_flags, True), reject_after)


@cache
def _build_parsed_frame() -> Column:
    """Build the struct of columns that ``parse_frames`` adds, from ``typed`` if it is clean, else from ``raw``."""
    raw = F.col("raw")
    typed = F.col("typed")

    def build_struct(is_valid: Column, frame_type: Column, data: Column) -> Column:
        return F.struct(
            (~is_valid).alias("corrupt"),
            F.when(is_valid, frame_type).alias("frame_type"),
            (is_valid & frame_type.eqNullSafe("trade")).alias("is_trade"),
            F.when(is_valid, data).alias("data"),
        )

    def parse_per_element(envelope: Column) -> Column:
        elements = let(
            F.transform(_element_texts(raw), _validate_element),
            _reject_after_fatal_error,
        )
        return build_struct(
            is_valid_document(envelope, raw),
            envelope["type"],
            F.when(envelope["data"].startswith("["), elements),
        )

    # Parsing as VARIANT distinguishes explicit nulls from missing keys.
    variant_trades = parse_members(
        raw, "data ARRAY<STRUCT<s VARIANT, p VARIANT, v VARIANT>>"
    )["data"]
    all_timestamps_valid = F.forall(
        typed["data"],
        lambda trade: _has_valid_timestamp(trade) & trade["fault"].isNull(),
    )
    all_clean = typed["data"].isNull() | (
        all_timestamps_valid
        & (
            F.forall(typed["data"], _has_required_fields)
            | F.forall(variant_trades, _has_required_fields)
        )
    )
    fast_path = build_struct(F.lit(True), typed["type"], typed["data"])
    slow_path = let(parse_document(raw, "type STRING, data STRING"), parse_per_element)
    return F.when(is_valid_document(typed, raw) & all_clean, fast_path).otherwise(
        slow_path
    )
