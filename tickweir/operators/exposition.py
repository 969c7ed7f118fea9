"""Parsing of scraped metrics in text exposition format into labelled samples.

A sample line is ``name{label="text",...} number`` or ``name number``.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweir.functions import once
from tickweir.functions.amounts import finite_or_null

# Possessive quantifiers prevent backtracking, which keeps matching linear and avoids stack overflows on long lines.
_NAME = r"[A-Za-z_][A-Za-z0-9_]*+"
_LABEL_VALUE = r'(?:[^"\\]++|\\[\\"n])*+'
_LABEL_PAIR = rf'{_NAME}="{_LABEL_VALUE}"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|NaN|[+-]Inf"
_SAMPLE_LINE = (
    rf"\A{_NAME}(?:\{{(?:{_LABEL_PAIR}(?:,{_LABEL_PAIR})*+)?\}})? (?:{_NUMBER})\z"
)
_LABEL = rf'[{{,]({_NAME})="({_LABEL_VALUE})"'

_TARGET_LABELS = ("job", "instance")


def parse_scrapes(scrapes: DataFrame, targets: DataFrame) -> DataFrame:
    """Parse scrapes into one row per non-empty, non-comment line, or one row per scrape of an unknown target.

    Valid samples have a null ``reason`` and populate ``metric``, ``labels`` and ``sample_value``. For rejected
    rows, ``reason`` is ``bad_line`` or ``unknown_target``, and ``raw`` holds the line or the whole body.
    """
    is_known_target = F.col("job").isNotNull()
    body_lines = F.when(is_known_target, F.split("body", "\n")).otherwise(
        F.array("body")
    )
    line = F.col("line")
    lines = (
        scrapes.join(targets, "target_id", "left")
        .select(
            "scrape_id",
            "scraped_at",
            *_TARGET_LABELS,
            F.posexplode(body_lines).alias("index", "line"),
        )
        .filter(~is_known_target | ((line != "") & ~line.startswith("#")))
    )
    label_names = F.when(
        is_known_target & line.rlike(_SAMPLE_LINE),
        F.regexp_extract_all(line, F.lit(_LABEL), 1),
    )
    is_valid = F.expr(
        "(array_size(array_distinct(names)) = array_size(names)) <=> true"
    )
    raw_values = F.regexp_extract_all(line, F.lit(_LABEL), 2)
    label_values = F.when(
        line.contains("\\"), F.transform(raw_values, _unescape)
    ).otherwise(raw_values)
    return lines.withColumn("names", once(label_names)).select(
        "scrape_id",
        F.when(is_known_target, F.col("index") + 1).alias("line_no"),
        F.when(
            is_valid, F.substring_index(F.substring_index(line, "{", 1), " ", 1)
        ).alias("metric"),
        F.when(is_valid, _with_target_labels(F.col("names"), label_values)).alias(
            "labels"
        ),
        F.col("scraped_at").alias("ts"),
        F.when(
            is_valid,
            finite_or_null(F.substring_index(line, " ", -1).try_cast("double")),
        ).alias("sample_value"),
        F.when(~is_known_target, "unknown_target")
        .when(~is_valid, "bad_line")
        .alias("reason"),
        F.when(~is_valid, line).alias("raw"),
    )


def split_samples(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``parse_scrapes`` into valid samples and rejected rows."""
    lineage_cols = ("scrape_id", "line_no")
    samples = parsed.filter("reason IS NULL").select(
        *lineage_cols, "metric", "labels", "ts", "sample_value"
    )
    return samples, parsed.filter("reason IS NOT NULL").select(
        *lineage_cols, "reason", "raw"
    )


def _with_target_labels(names: Column, values: Column) -> Column:
    """Merge a line's labels with the target's labels.

    The line's own ``job`` and ``instance`` are renamed to ``exported_*``, overwriting any labels with those names.
    """

    def is_not_overwritten(name: Column, _: Column) -> Column:
        overwrite_conditions = [
            (name == f"exported_{key}") & F.array_contains(names, key)
            for key in _TARGET_LABELS
        ]
        return ~reduce(or_, overwrite_conditions)

    def prefix_if_conflicting(name: Column, _: Column) -> Column:
        return F.when(
            name.isin(*_TARGET_LABELS), F.concat(F.lit("exported_"), name)
        ).otherwise(name)

    target_names = F.lit(list(_TARGET_LABELS))
    target_values = F.array(*_TARGET_LABELS)
    renamed_labels = F.transform_keys(
        F.map_filter(F.map_from_arrays(names, values), is_not_overwritten),
        prefix_if_conflicting,
    )
    with_conflict = F.map_concat(
        renamed_labels, F.map_from_arrays(target_names, target_values)
    )
    without_conflict = F.map_from_arrays(
        F.concat(names, target_names), F.concat(values, target_values)
    )
    return F.when(F.arrays_overlap(names, target_names), with_conflict).otherwise(
        without_conflict
    )


def _unescape(text: Column) -> Column:
    """Unescape a label value, splitting on escaped backslashes first so they cannot start another escape sequence."""

    def unescape_part(part: Column) -> Column:
        return F.replace(
            F.replace(part, F.lit(r"\""), F.lit('"')), F.lit(r"\n"), F.lit("\n")
        )

    return F.array_join(F.transform(F.split(text, r"\\\\"), unescape_part), "\\")
