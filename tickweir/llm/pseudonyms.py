"""Replacing personal data by pseudonyms of the same format, in built-in functions only.

A value is read as a vector of digits, each with its own radix, such that every vector spells a valid value. A
keyed Feistel network permutes the vectors. So equal values get equal pseudonyms in every document without any
lookup table, different values never collide, and the key's holder can undo the change.
"""

import hashlib
from calendar import monthrange
from collections.abc import Callable, Collection
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweir.functions import let, expand_struct
from tickweir.llm import alphabets

FEISTEL_ROUNDS = 10

_FIRST_YEAR, _YEARS = 1900, 201
_YEAR = r"(?:(?:19|20)\d\d|2100)"
# These years have 44,470 days after the 12th of a month, which are numbered by two digits.
_LATE_DAY_RADICES = 10, 4447
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_EMAIL = r"[\p{LC}\p{N}][\p{LC}\p{N}._%+-]{0,63}+\p{Lo}{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
_PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ -]?\d){7,14}(?!\.\d)"

# A value may touch letters without case, since scripts such as Chinese leave no spaces, and a date may lead a time.
_VALUE_START = r"(?<![\p{LC}\p{N}])"
_VALUE_END = r"(?:(?![\p{LC}\p{N}])|(?<=\d{4}-\d\d-\d\d)(?=T\d\d))"
# From a value's start on, this reaches past every reading that can overlap it.
_CANDIDATE_SPAN = r"[\p{L}\p{N}._%+@/()-]++(?: (?=[A-Z\d(])[\p{L}\p{N}._%+@/()-]++)*+"
# At most this many other readings begin inside a doubtful value.
_MAX_OVERLAPPING_MATCHES = 3

# The countries whose IBANs end on a whole group of four characters, by length. Only the length tells their last
# group from a number or a word in capitals that follows it.
_IBAN_COUNTRIES = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
}


class Format(NamedTuple):
    """A kind of value. ``read`` gives its ``(digit, radix)`` pairs, and ``write`` puts other digits in their place.

    Of two valid readings that overlap, the one with less ``doubt`` wins, and otherwise the one that begins first.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = F.isnotnull
    doubt: int = 0


def pseudonymize(
    docs: DataFrame, key: str, kinds: Collection[str] | None = None, undo: bool = False
) -> DataFrame:
    """The same rows and columns, with the values of all or some ``kinds`` of ``FORMATS`` replaced in ``text``.

    Texts keep their length, and all else in them stays, look-alikes that fail validation included. Null and empty
    texts stay as they are, and very long ones are scanned whole. Every row is treated by itself, so ids and repeats do
    not matter, and an empty table stays empty. A digest of the key is part of the query plan, so guard the event logs.

    ``undo`` restores what the same key replaced. It can err where a value overlaps an invalid reading, as a card does
    among further groups of four digits, since the pseudonym may pass that reading's check by chance.
    """
    return docs.withColumn(
        "text", _pseudonymize_text(F.col("text"), key, kinds, undo)["text"]
    )


def pseudonymize_with_replacements(
    docs: DataFrame, key: str, kinds: Collection[str] | None = None
) -> DataFrame:
    """Per row: ``doc_id``, the ``text`` of ``pseudonymize``, and its ``(kind, pseudonym)`` pairs as ``replaced``."""
    return docs.select(
        "doc_id",
        expand_struct(_pseudonymize_text(F.col("text"), key, kinds, undo=False)),
    )


def permute_digits(pairs: Column, secret: Column, undo: bool = False) -> Column:
    """New digits for ``(digit, radix)`` pairs, by a Feistel network: each half in turn gets a hash of the other."""
    half = F.shiftright(F.size(pairs), 1)

    def one_round(state: Column, number: Column) -> Column:
        changes_left = number % 2 == 0
        fixed = F.when(changes_left, F.slice(state, half + 1, F.size(state))).otherwise(
            F.slice(state, 1, half)
        )

        def add_noise(seed: Column) -> Column:
            def shift(digit: Column, at: Column) -> Column:
                noise = F.conv(
                    F.substring(F.sha2(F.concat_ws(":", seed, at), 256), 1, 15), 16, 10
                ).cast("long")
                shifted = F.pmod(
                    digit - noise if undo else digit + noise, pairs[at]["radix"]
                )
                return F.when((at < half) == changes_left, shifted).otherwise(digit)

            return F.transform(state, shift)

        message = F.concat_ws(
            ":", secret, pairs["radix"].cast("string"), number, fixed.cast("string")
        )
        return let(F.sha2(message, 256), add_noise)

    rounds = F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS))
    return F.aggregate(
        F.reverse(rounds) if undo else rounds,
        pairs["digit"].cast("array<bigint>"),
        one_round,
    )


def _pseudonymize_text(
    text: Column, key: str, kinds: Collection[str] | None, undo: bool
) -> Column:
    known = {form.kind for form in FORMATS}
    kinds = known if kinds is None else set(kinds)
    if not key or not kinds or kinds - known:
        raise ValueError(f"Give a key, and one or more of the kinds {sorted(known)}")
    formats = [form for form in FORMATS if form.kind in kinds]
    secret = hashlib.sha256(key.encode()).hexdigest()
    start = f"{_VALUE_START}(?=(?:{'|'.join(form.pattern for form in formats)}){_VALUE_END})"
    # A zone takes in a decimal point before it, which some formats look back at.
    zone = rf"(?:\d\.)?{start}{_CANDIDATE_SPAN}"

    def result(zones: Column) -> Column:
        replaced = F.flatten(zones["replaced"]).alias("replaced")
        return F.struct(
            _replace_matches(text, zone, zones["text"]).alias("text"), replaced
        )

    def rewrite(padded: Column) -> Column:
        return let(
            _find_candidate_matches(padded, start, formats),
            lambda found: _rewrite_span(padded, found, formats, secret, undo),
        )

    zones = F.transform(
        _find_all(text, zone), lambda found: let(F.concat(F.lit(" "), found), rewrite)
    )
    untouched = F.struct(text.alias("text"), F.array().alias("replaced"))
    return F.when(text.rlike("[0-9@]"), let(zones, result)).otherwise(untouched)


def _find_candidate_matches(zone: Column, start: str, formats: list[Format]) -> Column:
    """For each place in a zone where any pattern matches, the ``stretch`` up to the next such place and its reading.

    That is the first ``format`` whose match there is valid, with its ``doubt`` and the ``value``, or null if none is.
    """

    def reading(matches: Column, number: int, form: Format) -> Column:
        value = matches[f"match_{number}"]
        found = F.struct(
            F.lit(number).alias("format"),
            F.lit(form.doubt).alias("doubt"),
            value.alias("value"),
        )
        return F.when(value != "", F.when(form.is_valid(value), found))

    def first_valid(matches: Column) -> Column:
        chosen = F.coalesce(
            *(reading(matches, number, form) for number, form in enumerate(formats))
        )
        return F.struct(matches["stretch"].alias("stretch"), chosen.alias("reading"))

    matches = (
        F.regexp_extract_all(
            zone, F.lit(f"{start}(?=((?:{form.pattern}){_VALUE_END}|))"), 1
        ).alias(f"match_{number}")
        for number, form in enumerate(formats)
    )
    stretches = F.filter(F.split(zone, start), lambda _, at: at > 0)
    return F.transform(F.arrays_zip(stretches.alias("stretch"), *matches), first_valid)


def _rewrite_span(
    zone: Column, places: Column, formats: list[Format], secret: str, undo: bool
) -> Column:
    """``(text, replaced)`` for a zone after one leading blank, given its ``_readings``."""

    def rewrite(place: Column, verdict: Column) -> Column:
        new = F.when(verdict > 0, _replace(place["reading"], formats, secret, undo))
        return F.struct(
            new.alias("new"),
            F.substr(place["stretch"], F.abs(verdict) + 1).alias("rest"),
        )

    def joined(parts: Column) -> Column:
        pieces = F.transform(
            parts, lambda part: F.concat_ws("", part["new"]["pseudonym"], part["rest"])
        )
        tail = F.array_join(pieces, "")
        text = let(
            tail,
            lambda new: F.concat(
                F.substr(zone, F.lit(2), F.length(zone) - F.length(new) - 1), new
            ),
        )
        return F.struct(
            text.alias("text"), F.filter(parts["new"], F.isnotnull).alias("replaced")
        )

    return let(F.zip_with(places, _resolve_overlaps(places), rewrite), joined)


def _resolve_overlaps(places: Column) -> Column:
    """For each place, the length of the value to replace there, or else minus what an earlier one covers."""

    def claim(place: Column, at: Column) -> Column:
        length = F.length(place["reading"]["value"])
        passed = F.length(place["stretch"])
        is_beaten = F.lit(False)
        for ahead in range(1, _MAX_OVERLAPPING_MATCHES + 1):
            rival = F.get(places, at + ahead)
            is_beaten |= (
                (passed < length)
                & (rival["reading"]["doubt"] < place["reading"]["doubt"])
            ).eqNullSafe(True)
            passed += F.length(rival["stretch"])
        claimed = F.coalesce(F.when(~is_beaten, length), F.lit(0))
        return F.struct(
            claimed.alias("length"), F.length(place["stretch"]).alias("stride")
        )

    def decide(state: Column, place: Column) -> Column:
        verdict = F.when(state["covered"] > 0, -state["covered"]).otherwise(
            place["length"]
        )
        return F.struct(
            F.concat(state["log"], F.lit(" "), verdict),
            F.abs(verdict) - place["stride"],
        ).cast(progress)

    progress = "STRUCT<log STRING, covered INT>"
    decided = F.aggregate(
        F.transform(places, claim), F.struct(F.lit(""), F.lit(0)).cast(progress), decide
    )
    return _find_all(decided["log"], r"\S+").cast("ARRAY<INT>")


def _replace(reading: Column, formats: list[Format], secret: str, undo: bool) -> Column:
    """``(kind, pseudonym)`` for a valid reading."""

    def select(part: Callable[[Format], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(reading["format"] == number, part(form))
                for number, form in enumerate(formats)
            )
        )

    kind = select(lambda form: F.lit(form.kind))
    value = reading["value"]
    own_secret = F.concat(F.lit(secret), kind)
    digits = let(
        select(lambda form: form.read(value)),
        lambda pairs: permute_digits(pairs, own_secret, undo),
    )
    pseudonym = let(digits, lambda new: select(lambda form: form.write(value, new)))
    return F.struct(kind.alias("kind"), pseudonym.alias("pseudonym"))


def _find_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, values: Column) -> Column:
    """The text with ``values`` in the places of the pattern's matches."""
    return F.array_join(
        F.zip_with(
            F.split(text, pattern), values, lambda gap, new: F.concat_ws("", gap, new)
        ),
        "",
    )


def _digit_radix_pair(digit: Column, radix: Column | int) -> Column:
    return F.struct(
        digit.cast("long").alias("digit"), F.lit(radix).cast("long").alias("radix")
    )


def _digit_format(kind: str, pattern: str, changing: str) -> Format:
    """A format in which the ``changing`` decimal digits are permuted."""
    return Format(
        kind,
        pattern,
        lambda value: F.transform(
            _find_all(value, changing), lambda digit: _digit_radix_pair(digit, 10)
        ),
        lambda value, digits: _replace_matches(
            value, changing, digits.cast("array<string>")
        ),
    )


def _email_format() -> Format:
    """Addresses in any script. Up to the top-level domain, each letter and digit changes within its alphabet."""
    changing = r"[\p{L}\p{N}](?=.*\.)"

    def places(value: Column) -> Column:
        return F.transform(_find_all(value, changing), alphabets.locate)

    return Format(
        "email",
        _EMAIL,
        lambda value: F.transform(
            places(value),
            lambda place: _digit_radix_pair(place["digit"], place["radix"]),
        ),
        lambda value, digits: _replace_matches(
            value, changing, F.zip_with(places(value), digits, alphabets.spell)
        ),
    )


def _luhn_format(kind: str, pattern: str, passes: bool, doubt: int = 0) -> Format:
    """Numbers that pass or fail the Luhn check. They keep their first digit and their Luhn remainder."""
    inner = _digit_format(kind, pattern, r"(?<=.)\d(?=.)")

    def remainder(number: Column) -> Column:
        digits = F.reverse(_find_all(number, r"\d")).cast("array<int>")
        terms = F.transform(
            digits,
            lambda n, at: F.when((at % 2 == 1) & (n < 9), n * 2 % 9).otherwise(n),
        )
        return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10

    def write(value: Column, digits: Column) -> Column:
        stem = F.left(inner.write(value, digits), F.length(value) - 1)
        return F.concat(
            stem, F.pmod(remainder(value) - remainder(F.concat(stem, F.lit("0"))), 10)
        )

    return inner._replace(
        write=write,
        is_valid=lambda value: (remainder(value) == 0) == passes,
        doubt=doubt,
    )


def _iban_format() -> Format:
    """Bank accounts that pass the check modulo 97. They keep their letters and get fitting check digits."""
    group = r"(?: ?[A-Z\d]{4})"
    known = "|".join(
        rf"(?<=(?:{names})\d\d){group}{{{length // 4 - 1}}}"
        for length, names in _IBAN_COUNTRIES.items()
    )
    inner = _digit_format(
        "iban",
        rf"[A-Z]{{2}}\d\d(?:{known}|{group}{{2,7}}(?: ?\d{{1,3}})?)",
        r"(?<=.{4})\d",
    )

    def remainder(iban: Column, check: Column) -> Column:
        rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(2)), check)
        codes = F.transform(
            _find_all(rotated, r"\w"), lambda character: F.conv(character, 36, 10)
        )
        return F.aggregate(
            codes, F.lit(0), lambda rest, code: F.concat(rest, code).cast("int") % 97
        )

    def with_check(iban: Column) -> Column:
        return F.overlay(
            iban, F.lpad((98 - remainder(iban, F.lit("00"))).cast("string"), 2, "0"), 3
        )

    return inner._replace(
        write=lambda value, digits: let(inner.write(value, digits), with_check),
        is_valid=lambda value: with_check(value) == value,
    )


def _ssn_format() -> Format:
    """Numbers that can be issued: the area is not 0, 666 or above 899, and neither other part is 0."""

    def read(value: Column) -> Column:
        area, group, serial = (
            F.split(value, "-")[part].cast("int") for part in range(3)
        )
        return F.array(
            _digit_radix_pair(area - 1 - (area > 666).cast("int"), 898),
            _digit_radix_pair(group - 1, 99),
            _digit_radix_pair(serial - 1, 9999),
        )

    def write(_: Column, digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)

    return Format("ssn", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", read, write)


def _ip_address_format() -> Format:
    """Each octet keeps its number of digits."""

    def by_width(octet: Column, choices: list[int]) -> Column:
        return F.lit(choices)[F.length(octet) - 1]

    least, radices = [0, 10, 100], [10, 90, 156]

    def read(value: Column) -> Column:
        octets = _find_all(value, r"\d+")
        return F.transform(
            octets,
            lambda old: _digit_radix_pair(
                old.cast("int") - by_width(old, least), by_width(old, radices)
            ),
        )

    def write(value: Column, digits: Column) -> Column:
        octets = F.zip_with(
            _find_all(value, r"\d+"),
            digits,
            lambda old, digit: by_width(old, least) + digit,
        )
        return F.array_join(octets.cast("array<string>"), ".")

    return Format("ip", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)", read, write)


def _date_format(layouts: dict[str, str]) -> Format:
    """Days of the calendar in any of some layouts, each given with its pattern. A day has one pseudonym in all.

    Days after the 12th are permuted among themselves. So 25/12/2000 can be read with the day first and 03/04/2000 with
    the month first, and each pseudonym is again read as its value was.
    """
    late_before = [
        0,
        *accumulate(monthrange(_FIRST_YEAR, month)[1] - 12 for month in range(1, 13)),
    ]
    per_year, (high, low) = late_before[-1], _LATE_DAY_RADICES
    first_leap_day = _YEARS * per_year

    def read_day(day: Column) -> Column:
        year = F.year(day) - _FIRST_YEAR
        month = F.month(day) - 1
        date = F.day(day)
        usual = year * per_year + F.lit(late_before)[month] + date - 13
        late = F.when(
            (month == 1) & (date == 29), first_leap_day + F.shiftright(year, 2) - 1
        ).otherwise(usual)
        early = F.array(
            _digit_radix_pair(12 * month + date - 1, 144),
            _digit_radix_pair(year, _YEARS),
        )
        return F.when(date <= 12, early).otherwise(
            F.array(
                _digit_radix_pair(F.floor(late / low), high),
                _digit_radix_pair(late % low, low),
            )
        )

    def late_day(number: Column) -> Column:
        year = _FIRST_YEAR + F.floor(number / per_year).cast("int")
        place = number % per_year
        month = F.size(F.filter(F.lit(late_before), lambda earlier: earlier <= place))
        usual = F.make_date(year, month, place - F.lit(late_before)[month - 1] + 13)
        leap = F.make_date(
            _FIRST_YEAR + 4 * (number - first_leap_day + 1), F.lit(2), F.lit(29)
        )
        return F.when(number < first_leap_day, usual).otherwise(leap)

    def in_own_layout(value: Column, use: Callable[[str], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(value.rlike(f"^{pattern}"), use(layout))
                for layout, pattern in layouts.items()
            )
        )

    def day_of(value: Column) -> Column:
        return in_own_layout(value, lambda layout: F.try_to_date(value, layout))

    def write(value: Column, digits: Column) -> Column:
        first = digits[0].cast("int")
        second = digits[1].cast("int")
        early = F.make_date(
            _FIRST_YEAR + second, F.floor(first / 12).cast("int") + 1, first % 12 + 1
        )
        day = F.when(F.day(day_of(value)) <= 12, early).otherwise(
            let(first * low + second, late_day)
        )
        return let(
            day,
            lambda new: in_own_layout(value, lambda layout: F.date_format(new, layout)),
        )

    pattern = "|".join(layouts.values())
    return Format(
        "date",
        pattern,
        lambda value: let(day_of(value), read_day),
        write,
        lambda v: day_of(v).isNotNull(),
    )


def _hex_secret_format() -> Format:
    """Keys and tokens of 128 bits or more, which mix digits with letters of one case."""

    def read(value: Column) -> Column:
        return F.transform(
            _find_all(value, "."),
            lambda character: _digit_radix_pair(F.conv(character, 16, 10), 16),
        )

    def write(value: Column, digits: Column) -> Column:
        capitals = F.array_join(F.transform(digits, lambda digit: F.hex(digit)), "")
        return F.when(value.rlike("[A-F]"), capitals).otherwise(F.lower(capitals))

    return Format(
        "secret",
        r"[\da-f]{32,}+|[\dA-F]{32,}+",
        read,
        write,
        lambda value: value.rlike(r"\d\D|\D\d"),
    )


FORMATS = (
    _email_format(),
    _hex_secret_format(),
    _iban_format(),
    _luhn_format(
        "card",
        r"[3-6]\d{3}(?:\d{9,15}|(?:[ -]?\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        passes=True,
    ),
    # Few cards begin otherwise, but years and decimal fractions do.
    _luhn_format(
        "card", r"(?<!\d\.)(?:2\d{12,18}|\d{4}(?:[ -]?\d{4}){3})", passes=True, doubt=1
    ),
    # Sixteen digits that fail the check are a mistyped card or another account, and just as personal.
    _luhn_format("account", r"(?<!\d\.)\d{4}(?:[ -]?\d{4}){3}", passes=False, doubt=2),
    _ssn_format(),
    _ip_address_format(),
    _date_format(
        {
            "yyyy-MM-dd": rf"{_YEAR}-\d\d-\d\d",
            "yyyy/MM/dd": rf"{_YEAR}/\d\d/\d\d",
            "MM/dd/yyyy": rf"(?:0\d|1[0-2])/\d\d/{_YEAR}",
            "dd/MM/yyyy": rf"(?:1[3-9]|[23]\d)/\d\d/{_YEAR}",
            "dd.MM.yyyy": rf"\d\d\.\d\d\.{_YEAR}",
        }
    ),
    _digit_format("phone", _PHONE, r"(?<!\+)\d"),
)
