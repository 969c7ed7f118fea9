"""Per-file licence detection, using only built-in functions.

Headers, licence files and notices are matched against templates by TF-IDF cosine similarity. A file that declares no
licence inherits it from the nearest ancestor directory that contains a licence file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweir.functions import let
from tickweir.llm.license_matching import UNRECOGNIZED, LicenseMatcher
from tickweir.llm.license_templates import PROPRIETARY_LICENSE_ID, TEMPLATES
from tickweir.llm.tables import join_lookup, materialize

_FAMILY_PATTERN = r"(?:(?:mit|bsd|isc|apache|mpl|[al]?gpl|lesser|(?-i:[A-Z]{3,}))(?:-?v?\d+(?:\.\d+)?)?)"
_VARIANT_PATTERN = rf"(?:[-_][a-z\d-]+(?:\.\d+)?|\.{_FAMILY_PATTERN})"
_LICENSE_FILE_PATTERN = rf"(?i)^(?:{_FAMILY_PATTERN}[-_.])?(?:(?:un)?licen[cs]e|copying){_VARIANT_PATTERN}?(?:\.(?:txt|md|rst))?$"
_SPDX_TAG_PATTERN = r"SPDX-License-Identifier:[ \t(]*+([\w.+-]++(?:[ \t()]++(?i:AND|OR|WITH)[ \t()]++[\w.+-]++)*+)"
_HEADER_COMMENT_PATTERN = (
    r"\A(?:\s*+(?:/\*[\s\S]*?\*/|<!--[\s\S]*?-->|(?://|#|--|;|%).*))++"
)
# Match each comment style separately so that a stray opening delimiter, as in "dir/*", cannot mask other styles.
_COMMENT_BLOCK_PATTERNS = (
    r"(?s)/\*.*?(?:\*/|\z)",
    r"(?s)<!--.*?(?:-->|\z)",
    r"(?s)(\"{3}|'{3}).*?(?:\1|\z)",
    r"(?m)(?:^[ \t]*+(?://|#|--|;|%).*+\R?)++",
)
_PARAGRAPH_BREAK_PATTERN = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"
_GRANT_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "released",
    "permission",
    "redistribut",
    "commons",
)
# These keywords only generate extra candidate passages from running text; a passage is scored even without one.
_LEGAL_KEYWORDS = (*_GRANT_KEYWORDS, "warrant", "liable", "liability", "damage")
# Matches spans of whole lines in which legal keywords occur as densely as they do in a licence.
_LEGAL_SPAN_PATTERN = r"(?im)^.*?(?:{0})(?:[\s\S]{{0,400}}?(?:{0}))*+.*".format(
    "|".join(_LEGAL_KEYWORDS)
)
_NO_TEXT_SENTINEL = "\uffff"


def load_standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as ``(license, text)`` rows."""
    license_ids, texts = (F.lit(list(values)) for values in zip(*TEMPLATES))
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.arrays_zip(license_ids, texts)))
        .toDF("license", "text")
    )


def scan(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.7
) -> DataFrame:
    """Detect the licence of each ``(doc_id, path, text)`` row.

    Returns ``doc_id``, ``path``, ``license``, its ``origin`` (``file`` or ``directory``), the minimum template
    ``similarity`` and the ``license_path`` that declares it; the last four are null if no licence applies. Multiple
    licences in one file, or in sibling licence files, are joined with ``AND``. A match is suppressed only by a better
    one that overlaps it and has related wording, and any licence overrides "All rights reserved". Ambiguous cases give
    ``NOASSERTION``, which also stops the search of ancestor directories: a tie between licences, an SPDX tag with no
    corresponding template, or a licence file that matches no template.

    Null text declares no licence, and long text is scanned without truncation. Rows with a null path neither inherit
    nor propagate a licence. Null ids and duplicate rows are preserved, extra columns are ignored, and empty input
    gives empty output.
    """
    matcher = LicenseMatcher(
        load_standard_templates(files.sparkSession) if templates is None else templates,
        min_similarity,
    )
    candidates_df = materialize(_extract_candidate_passages(files, matcher), "passages")
    passages_df = candidates_df.select("row_id", F.inline("passages")).withColumn(
        "passage", F.md5("text")
    )
    matches_df = matcher.closest(passages_df.select("passage", "text").distinct())
    spans_df = passages_df.selectExpr(
        "row_id", "passage", "start", "start + length(text) AS end"
    )
    declared_df = _select_best_matches(
        join_lookup(spans_df, matches_df, "passage").dropna(subset="license")
    ).unionByName(_resolve_spdx_tags(candidates_df, matcher))
    declared_df = declared_df.groupBy("row_id").agg(
        *map(F.expr, ["collect_set(license) AS found", "min(similarity) AS least"])
    )

    effective_licenses = F.when(
        F.size("found") > 1, F.array_remove("found", PROPRIETARY_LICENSE_ID)
    ).otherwise(F.col("found"))
    license_ids = F.coalesce(
        effective_licenses, F.when(F.col("is_license_file"), F.lit([UNRECOGNIZED]))
    ).alias("names")
    file_licenses_df = candidates_df.join(
        declared_df.withColumnRenamed("least", "similarity"), "row_id", "left"
    )
    file_licenses_df = materialize(
        file_licenses_df.select(
            "doc_id", "path", "directory", "is_license_file", license_ids, "similarity"
        ),
        "stated-licenses",
    )
    file_license = _build_license_struct(
        F.col("names"), "file", F.col("similarity"), F.col("path")
    )
    resolved_license = (
        F.when(F.isnotnull("names"), file_license)
        .otherwise(F.col("inherited"))
        .alias("verdict")
    )
    resolved_df = join_lookup(
        file_licenses_df, _resolve_inherited_licenses(file_licenses_df), "directory"
    ).select("doc_id", "path", resolved_license)
    return resolved_df.select("doc_id", "path", "verdict.*")


def _extract_candidate_passages(files: DataFrame, matcher: LicenseMatcher) -> DataFrame:
    """Extract each file's location, SPDX ``tags`` and the ``passages`` that could match a template, with start offsets.

    A passage is a whole licence file, the header comment of any other file, any comment or docstring, a section of one
    of these or of the full text (see ``_split_sections``), or a single line.
    """
    path_parts = F.filter(F.split("path", r"[/\\]"), lambda part: ~part.isin("", "."))
    is_license_file = (
        F.try_element_at(path_parts, F.lit(-1))
        .rlike(_LICENSE_FILE_PATTERN)
        .eqNullSafe(True)
    )
    text = F.col("text")
    header = F.when(is_license_file, text).otherwise(
        F.regexp_extract(text, _HEADER_COMMENT_PATTERN, 0)
    )
    blocks = F.concat(
        F.array(header),
        *(
            F.regexp_extract_all(text, F.lit(pattern), 0)
            for pattern in _COMMENT_BLOCK_PATTERNS
        ),
    )
    block_passages = F.transform(
        F.array_remove(blocks, ""),
        lambda block: F.array_append(_split_sections(block), block),
    )
    candidates = F.array_distinct(
        F.concat(F.flatten(block_passages), _split_sections(text), F.split(text, "\n"))
    )
    prefiltered = F.filter(candidates, matcher.may_reach)
    passages_with_offsets = F.transform(
        prefiltered,
        lambda passage: F.struct(
            passage.alias("text"), F.instr(text, passage).alias("start")
        ),
    )
    return files.select(
        F.monotonically_increasing_id().alias("row_id"),
        "doc_id",
        "path",
        F.array_join(
            F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))), "/"
        ).alias("directory"),
        is_license_file.alias("is_license_file"),
        F.regexp_extract_all(text, F.lit(_SPDX_TAG_PATTERN), 1).alias("tags"),
        # The full text contains every term of its passages, so if it fails the prefilter, they all do.
        F.when(matcher.may_reach(text), passages_with_offsets).alias("passages"),
    )


def _split_sections(text: Column) -> Column:
    """Split text into paragraphs, runs of adjacent legal paragraphs, and legal spans, which need no paragraph break."""

    def append_legal_sections(paragraphs: Column) -> Column:
        def mask_non_legal(paragraph: Column, separator: Column) -> Column:
            return F.when(
                _has_legal_keywords(paragraph), F.concat_ws("", paragraph, separator)
            ).otherwise(_NO_TEXT_SENTINEL)

        separators = F.regexp_extract_all(text, F.lit(_PARAGRAPH_BREAK_PATTERN), 0)
        legal_runs = F.split(
            F.array_join(F.zip_with(paragraphs, separators, mask_non_legal), ""),
            f"{_NO_TEXT_SENTINEL}+",
        )
        legal_texts = F.array_distinct(
            F.array_append(F.filter(paragraphs, _has_legal_keywords), text)
        )
        legal_spans = F.transform(
            legal_texts,
            lambda part: F.regexp_extract_all(part, F.lit(_LEGAL_SPAN_PATTERN), 0),
        )
        return F.when(
            _has_legal_keywords(text),
            F.concat(paragraphs, legal_runs, F.flatten(legal_spans)),
        ).otherwise(paragraphs)

    return let(F.split(text, _PARAGRAPH_BREAK_PATTERN), append_legal_sections)


def _has_legal_keywords(passage: Column) -> Column:
    return let(
        F.lower(passage),
        lambda lowercased: F.greatest(
            *(lowercased.contains(keyword) for keyword in _LEGAL_KEYWORDS)
        ),
    )


def _select_best_matches(matches_df: DataFrame) -> DataFrame:
    """Drop matches that overlap a better, related match in the same file, ranking by similarity and then weight.

    This prevents false positives from a licence fragment that resembles a shorter related licence, or from a licence
    that is merely mentioned in another, while keeping an unrelated licence in the same passage.
    """
    suppression_condition = """
        other.start < own.end AND own.start < other.end
        AND struct(other.similarity, other.weight) > struct(own.similarity, own.weight)
        AND (other.template = own.template OR array_contains(own.akin, other.template)
             OR array_contains(other.akin, own.template))"""
    match_struct = F.struct(*matches_df.drop("row_id", "passage").columns)
    file_matches_df = matches_df.groupBy("row_id").agg(
        F.collect_list(match_struct).alias("matches")
    )
    best_df = file_matches_df.selectExpr(
        "row_id",
        f"inline(filter(matches, own -> NOT exists(matches, other -> {suppression_condition})))",
    )
    return best_df.select("row_id", "license", "similarity")


def _resolve_spdx_tags(candidates_df: DataFrame, matcher: LicenseMatcher) -> DataFrame:
    """Resolve SPDX tags to licences. Identifiers are exact, so they are matched by name rather than by similarity."""
    spdx_ids = F.split(
        F.regexp_replace(F.lower("tag"), r"\s+with\s+[\w.+-]+", ""),
        r"[ \t()]+(?:and|or)[ \t()]+",
    )
    tags_df = candidates_df.select("row_id", F.explode("tags").alias("tag")).select(
        "row_id", F.explode(spdx_ids).alias("name")
    )
    join_condition = F.regexp_replace(
        "name", r"(?:-only|-or-later)?[.+-]*$", ""
    ) == F.lower("license")
    joined_df = tags_df.join(matcher.licenses, join_condition, "left")
    similarity = F.when(F.isnotnull("license"), 1.0).alias("similarity")
    return joined_df.select(
        "row_id",
        F.coalesce("license", F.lit(UNRECOGNIZED)).alias("license"),
        similarity,
    )


def _build_license_struct(
    license_ids: Column, origin: str, similarity: Column, path: Column
) -> Column:
    values = (
        F.array_join(F.sort_array(license_ids), " AND "),
        F.lit(origin),
        similarity,
        path,
    )
    return F.struct(*values).cast(
        "STRUCT<license STRING, origin STRING, similarity DOUBLE, license_path STRING>"
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Resolve each directory's licence from its own licence files, or else those of its nearest ancestor with any."""
    directory_license = _build_license_struct(
        F.collect_set("name"), "directory", F.min("similarity"), F.min("path")
    ).alias("verdict")
    license_files_df = files.filter("is_license_file").withColumn(
        "name", F.explode("names")
    )
    directory_licenses_df = license_files_df.groupBy(
        F.col("directory").alias("above")
    ).agg(directory_license)
    path_parts = F.split("directory", "/")
    ancestor_paths = F.transform(
        F.sequence(F.lit(0), F.size(path_parts)),
        lambda depth: F.array_join(F.slice(path_parts, 1, depth), "/"),
    )
    ancestors_df = (
        files.select("directory")
        .dropna()
        .distinct()
        .select("*", F.posexplode(ancestor_paths).alias("depth", "above"))
    )
    licensed_ancestors_df = join_lookup(
        ancestors_df, directory_licenses_df, "above"
    ).dropna(subset="verdict")
    return licensed_ancestors_df.groupBy("directory").agg(
        F.max_by("verdict", "depth").alias("inherited")
    )
