"""Strict JSON parsing that accepts only standards-compliant input.

By default, ``from_json`` accepts single quotes and unquoted NaN, and ignores trailing text after the value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickweir.functions import to_column

_PARSER_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
_WHITESPACE = " \t\r\n"


def parse_members(text: Column | str, schema_ddl: str) -> Column:
    """Parse a JSON object known to be well formed. The corrupt-record field ``flaw`` is set on a type mismatch."""
    return F.from_json(text, f"{schema_ddl}, flaw STRING", _PARSER_OPTIONS)


def parse_document(text: Column | str, schema_ddl: str) -> Column:
    """Parse text that should be exactly one JSON object. Check the result with ``is_valid_document``.

    A sentinel member containing a hash of the text is inserted before the final brace. The parser reaches
    it only if that brace closes the top-level object. The sentinel is parsed as a string, so an existing
    member with the same name is harmless regardless of its value.
    """
    text = to_column(text)
    trimmed = F.when(text.endswith("}"), text).otherwise(
        F.btrim(text, F.lit(_WHITESPACE))
    )
    unclosed = F.when(
        trimmed.endswith("}"),
        F.substring(trimmed.cast("binary"), F.lit(1), F.octet_length(trimmed) - 1),
    )
    separator = F.when(text.contains('"'), ",").otherwise("")
    sentinel_suffix = F.concat(
        separator, F.lit('"sealed_at":'), _sentinel_hash(text), F.lit("}")
    )
    return parse_members(
        F.concat(unclosed.cast("string"), sentinel_suffix),
        f"{schema_ddl}, sealed_at STRING",
    )


def is_valid_document(document: Column, text: Column | str) -> Column:
    """Return whether the text passed to ``parse_document`` was a single object matching the schema. Never null."""
    return document["flaw"].isNull() & (
        document["sealed_at"] == _sentinel_hash(text)
    ).eqNullSafe(True)


def value_kind(variant: Column | str) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    json_types = F.expr(
        "map('STRI', 'string', 'BIGI', 'number', 'DECI', 'number', 'DOUB', 'number', 'BOOL', 'boolean', "
        "'VOID', 'null', 'ARRA', 'array', 'OBJE', 'object')"
    )
    return F.try_element_at(json_types, F.substring(F.schema_of_variant(variant), 1, 4))


def member_kinds(text: Column) -> Column:
    """Return ``(key, kind)`` for each member of a well-formed JSON object, including duplicate keys.

    Returns null for non-objects. Unlike variant parsing, this tolerates duplicate keys at any depth. Every
    JSON string is first prefixed with a marker and values are then read as strings, so the first character
    of a value identifies its JSON type.
    """
    prefixed_json = F.regexp_replace(text, r'"((?:[^"\\]++|\\.)*+")', '"s$1')
    json_types = F.expr(
        "map('s', 'string', 't', 'boolean', 'f', 'boolean', 'n', 'null', '[', 'array', '{', 'object')"
    )

    def classify_member(member: Column) -> Column:
        json_type = F.try_element_at(
            json_types, F.substring(F.coalesce(member["value"], F.lit("null")), 1, 1)
        )
        return F.struct(
            F.substr(member["key"], F.lit(2)).alias("key"),
            F.coalesce(json_type, F.lit("number")).alias("kind"),
        )

    return F.transform(
        F.map_entries(
            F.from_json(prefixed_json, "MAP<STRING, STRING>", _PARSER_OPTIONS)
        ),
        classify_member,
    )


def _sentinel_hash(text: Column | str) -> Column:
    return F.xxhash64(text).cast("string")
