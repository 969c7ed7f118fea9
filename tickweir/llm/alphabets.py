"""Unicode alphabets for substituting a character with another of the same script, category and case."""

import json
import unicodedata
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickweir.functions import let

# Pin Unicode 3.2.0: Python ships this database unchanged, and every Java version supports its letters.
_UNICODE_DB = unicodedata.ucd_3_2_0
_LAST_PLANE_END = 0x30000


@cache
def alphabets() -> list[range]:
    """Return code point ranges, each holding a single script's digits, lowercase letters or caseless letters.

    Where uppercase and lowercase letters alternate, the range has a step of 2.
    """
    ranges = []
    for _, code_points in groupby(
        (code for code in range(_LAST_PLANE_END) if _get_char_class(code)),
        _get_char_class,
    ):
        ranges.append(range(first := next(code_points), first + 1))
        for code in code_points:
            current, step = ranges[-1], code - ranges[-1][-1]
            if step == current.step or (len(current) == 1 and step == 2):
                ranges[-1] = range(current.start, code + 1, step)
            else:
                ranges.append(range(code, code + 1))
    return ranges


def locate(character: Column) -> Column:
    """Return a struct of the character's alphabet index (``digit``), alphabet size (``radix``) and ``spell`` metadata.

    An uppercase letter has the same digit as its lowercase form. A character outside every alphabet is treated as
    an alphabet of size 1.
    """
    range_specs = [
        {"first": r.start, "last": r[-1], "step": r.step, "size": len(r)}
        for r in alphabets()
    ]
    ranges = F.from_json(
        F.lit(json.dumps(range_specs)),
        "ARRAY<STRUCT<first INT, last INT, step INT, size INT>>",
    )

    def lookup_code(code: Column, is_capital: bool) -> Column:
        def contains_code(spec: Column) -> Column:
            return code.between(spec["first"], spec["last"]) & (
                (code - spec["first"]) % spec["step"] == 0
            )

        def to_position(spec: Column) -> Column:
            return _place(
                (code - spec["first"]) / spec["step"],
                spec["size"],
                spec["first"],
                spec["step"],
                is_capital,
            )

        return F.get(F.transform(F.filter(ranges, contains_code), to_position), 0)

    code = F.ascii(character)
    lower_code = F.ascii(F.lower(character))
    return F.coalesce(
        F.when(
            code.between(ord("0"), ord("9")),
            _place(code - ord("0"), 10, ord("0"), 1, False),
        ),
        F.when(
            character.rlike("[A-Za-z]"),
            _place(lower_code - ord("a"), 26, ord("a"), 1, code < ord("a")),
        ),
        let(code, lambda c: lookup_code(c, False)),
        F.when(
            F.upper(F.lower(character)) == character,
            let(lower_code, lambda c: lookup_code(c, True)),
        ),
        _place(0, 1, code, 1, False),
    )


def spell(place: Column, digit: Column) -> Column:
    """Return the character at index ``digit``, using the alphabet and case of a ``locate`` result."""
    character = F.decode(
        F.unhex(F.lpad(F.hex(place["first"] + digit * place["step"]), 8, "0")), "UTF-32"
    )
    return F.when(place["is_capital"], F.upper(character)).otherwise(character)


def _place(*values: Column | int | bool) -> Column:
    fields = "digit BIGINT, radix BIGINT, first INT, step INT, is_capital BOOLEAN"
    return F.struct(*map(F.lit, values)).cast(f"STRUCT<{fields}>")


def _get_char_class(code: int) -> tuple | None:
    """Return the key that groups code points into alphabets, or None for uppercase and non-alphanumeric characters."""
    character = chr(code)
    category = _UNICODE_DB.category(character)
    if (
        category not in ("Ll", "Lo", "Nd")
        or unicodedata.category(character)[0] != category[0]
    ):
        return None
    upper = character.upper()
    has_uppercase = (
        len(upper) == 1
        and _UNICODE_DB.category(upper) == "Lu"
        and upper.lower() == character
    )
    return _UNICODE_DB.name(character, "").partition(" ")[0], category, has_uppercase
