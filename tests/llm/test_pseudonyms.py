import hashlib
import ipaddress
import random
import re
import unicodedata
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, load_recorded_rows
from tests.support import assert_rows_equal, get_data_dir, rows
from tickweir.llm import jobs, pseudonyms

# The key and all PII below are synthetic test data.
SECRET_KEY = "test key"
PII_VALUES = [
    ("card", "4111 1111 1111 1111"),
    ("card", "4111-1111-1111-1111"),
    ("card", "378282246310005"),
    ("account", "9807915762804490"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "DE89370400440532013000"),
    ("iban", "BE68 5390 0754 7034"),
    ("iban", "ES9121000418450200051332"),
    ("ssn", "667-01-0001"),
    ("ip", "203.0.113.25"),
    ("date", "2000-02-29"),
    ("date", "02/29/2000"),
    ("date", "29.02.2000"),
    ("date", "2000/02/29"),
    ("date", "29/02/2000"),
    ("date", "13/01/2000"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202.555.0143"),
    ("phone", "+44 20 7946 0958"),
    ("email", "Zoë.Doe+7@mail.example.org"),
    ("email", "zoë.doe+7@mail.example.org"),
    ("email", "иван.петров@пример.рф"),
    ("email", "Иван.Петров@пример.рф"),
    ("email", "łucja.żółć.δοκιμή7用户@例え.jp"),
    ("secret", "0123456789abcdef0123456789abcdef01234567"),
]
NON_PII_TEXT = """2001-02-29, 31/04/2000, 1899-12-31, 666-12-3456, 256.1.1.1, 1.2.3.4.5, 378282246310006, 1700000000000,
3.1415926535897932, DE89370400440532013001, a@b, version 2.0, id4111111111111111, aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa,
13/13/2000, 29/02/1900, 2000-02-29Tab, 203.0.113.25T10:00, é4111111111111111"""


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def luhn_checksum(value: str) -> int:
    return (
        sum(
            sum(divmod(int(d) * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(value)[::-1])
        )
        % 10
    )


def passes_luhn(value: str) -> bool:
    return luhn_checksum(value) == 0


@pytest.fixture(scope="module")
def rewritten(spark):
    texts = [f"Is it {value}? It is {value}." for _, value in PII_VALUES] + [
        NON_PII_TEXT
    ]
    return sorted(
        pseudonyms.pseudonymize_with_replacements(
            documents(spark, list(enumerate(texts))), SECRET_KEY
        ).collect()
    )


@pytest.fixture(scope="module")
def pseudonym_of(rewritten):
    return {
        value: row.replaced[0].pseudonym
        for (_, value), row in zip(PII_VALUES, rewritten)
    }


def test_feistel_network_is_an_invertible_permutation(spark):
    vectors = [list(vector) for vector in product(range(3), range(10), range(7))]

    def permute_column(col_name: str, key: str, undo: bool = False):
        pairs = F.arrays_zip(col_name, F.lit([3, 10, 7])).cast(
            "ARRAY<STRUCT<digit BIGINT, radix BIGINT>>"
        )
        return pseudonyms.permute_digits(pairs, F.lit(key), undo)

    digits_df = spark.createDataFrame([(vector,) for vector in vectors], ["digits"])
    permuted_df = digits_df.withColumns(
        {key: permute_column("digits", key) for key in "ab"}
    )
    results = permuted_df.withColumn(
        "back", permute_column("a", "a", undo=True)
    ).collect()
    assert sorted(row.a for row in results) == vectors
    assert all(row.back == row.digits for row in results)
    assert sum(row.a in (row.digits, row.b) for row in results) < 10


def test_replaces_pii_preserving_format_and_ignores_near_misses(
    rewritten, pseudonym_of
):
    for (kind, value), row in zip(PII_VALUES, rewritten):
        pseudonym = pseudonym_of[value]
        assert pseudonym != value and len(pseudonym) == len(value)
        assert re.sub(r"\w", "", pseudonym) == re.sub(r"\w", "", value)
        assert (row.text, row.replaced) == (
            f"Is it {pseudonym}? It is {pseudonym}.",
            [(kind, pseudonym)] * 2,
        )
    assert (rewritten[-1].text, rewritten[-1].replaced) == (NON_PII_TEXT, [])


def test_pseudonyms_preserve_checksum_and_ip_validity(pseudonym_of):
    for kind, value in PII_VALUES:
        pseudonym = pseudonym_of[value].replace(" ", "")
        if kind in ("card", "account"):
            assert (
                passes_luhn(pseudonym) == (kind == "card") and pseudonym[0] == value[0]
            )
        if kind == "iban":
            assert (
                int(
                    "".join(
                        str(int(character, 36))
                        for character in pseudonym[4:] + pseudonym[:4]
                    )
                )
                % 97
                == 1
            )
    assert ipaddress.ip_address(pseudonym_of["203.0.113.25"])


def test_pseudonyms_are_consistent_across_formats(pseudonym_of):
    expected_date = date.fromisoformat(pseudonym_of["2000-02-29"])
    assert (
        datetime.strptime(pseudonym_of["02/29/2000"], "%m/%d/%Y").date()
        == expected_date
    )
    assert (
        datetime.strptime(pseudonym_of["29/02/2000"], "%d/%m/%Y").date()
        == expected_date
    )
    assert (
        pseudonym_of["Иван.Петров@пример.рф"].lower()
        == pseudonym_of["иван.петров@пример.рф"]
    )
    assert (
        datetime.strptime(pseudonym_of["29.02.2000"], "%d.%m.%Y").date()
        == expected_date
    )
    assert extract_digits(pseudonym_of["4111 1111 1111 1111"]) == extract_digits(
        pseudonym_of["4111-1111-1111-1111"]
    )
    assert extract_digits(pseudonym_of["+1 (202) 555-0143"]) == "1" + extract_digits(
        pseudonym_of["202.555.0143"]
    )
    assert (
        pseudonym_of["Zoë.Doe+7@mail.example.org"].lower()
        == pseudonym_of["zoë.doe+7@mail.example.org"]
    )


def test_adjacent_text_does_not_prevent_detection(spark, pseudonym_of):
    cases = [
        ("5,{},{},bob", "378282246310005", "9807915762804490"),
        ("ref AB12 {}", "4111 1111 1111 1111"),
        ("order 2024 {} and {} 2024", "4111 1111 1111 1111", "4111 1111 1111 1111"),
        ("born {}T10:15:00Z", "2000-02-29"),
        ("pay to {} BANK", "BE68 5390 0754 7034"),
        ("pay to {} 100 EUR", "ES9121000418450200051332"),
        (
            "卡号{}电话{}邮箱{}。",
            "4111-1111-1111-1111",
            "202.555.0143",
            "zoë.doe+7@mail.example.org",
        ),
        ("生年月日は{}です", "2000/02/29"),
    ]
    docs_df = documents(
        spark, [(n, text.format(*values)) for n, (text, *values) in enumerate(cases)]
    )
    expected = [
        (n, text.format(*map(pseudonym_of.get, values)))
        for n, (text, *values) in enumerate(cases)
    ]
    assert_rows_equal(
        pseudonyms.pseudonymize(docs_df, SECRET_KEY).select("doc_id", "text"), expected
    )
    restored_df = pseudonyms.pseudonymize(
        documents(spark, expected), SECRET_KEY, undo=True
    )
    assert rows(restored_df, "text") == rows(docs_df, "text")


def test_letters_are_replaced_within_same_unicode_script(pseudonym_of):
    def get_script_and_category(character: str) -> tuple:
        return unicodedata.name(character).split()[0], unicodedata.category(character)

    for value in ("Иван.Петров@пример.рф", "łucja.żółć.δοκιμή7用户@例え.jp"):
        assert list(map(get_script_and_category, pseudonym_of[value])) == list(
            map(get_script_and_category, value)
        )
        assert (
            sum(
                old == new
                for old, new in zip(value[:-3], pseudonym_of[value])
                if old.isalnum()
            )
            < 5
        )


def reference_feistel(digits: list[int], secret: str) -> list[int]:
    def digest(*parts) -> str:
        return hashlib.sha256(":".join(map(str, parts)).encode()).hexdigest()

    half = len(digits) // 2
    for round_number in range(1, pseudonyms.FEISTEL_ROUNDS + 1):
        fixed_half, target_indices = (
            (digits[:half], range(half, len(digits)))
            if round_number % 2
            else (digits[half:], range(half))
        )
        seed = digest(secret, [10] * len(digits), round_number, fixed_half)
        digits = [
            (digit + int(digest(seed, i)[:15], 16) * (i in target_indices)) % 10
            for i, digit in enumerate(digits)
        ]
    return digits


def with_numbers_replaced(text: str) -> str:
    """Pseudonymize by matching and validating at every offset. Assumes the only PII is 16-digit numbers."""
    candidates = []
    characters = list(text)
    last_end = 0
    for start in range(len(text)):
        if match := re.compile(
            r"(?<![A-Za-z\d])\d{4}([ -]?\d{4}){3}(?![A-Za-z\d])"
        ).match(text, start):
            rank = 2 if not passes_luhn(match[0]) else 0 if match[0][0] in "3456" else 1
            if not (rank and re.search(r"\d\.$", text[:start])):
                candidates.append((start, match.end(), rank))
    for start, end, rank in candidates:
        if start >= last_end and not any(
            start < other_start < end and other_rank < rank
            for other_start, _, other_rank in candidates
        ):
            digit_indices, last_end = [
                i for i in range(start, end) if text[i].isdigit()
            ], end
            secret = hashlib.sha256(SECRET_KEY.encode()).hexdigest() + (
                "account" if rank == 2 else "card"
            )
            payload = text[start] + "".join(
                map(
                    str,
                    reference_feistel(
                        [int(text[i]) for i in digit_indices[1:-1]], secret
                    ),
                )
            )
            check_digit = next(
                digit
                for digit in "0123456789"
                if luhn_checksum(payload + digit) == luhn_checksum(text[start:end])
            )
            for i, digit in zip(digit_indices, payload + check_digit):
                characters[i] = digit
    return "".join(characters)


def test_adjacent_numbers_match_brute_force_reference(spark):
    rng = random.Random(0)
    parts = [
        "4111 1111 1111 1111",
        "4012888888881881",
        "5500-0000-0000-0004",
        "2024",
        "5",
        "bob",
        "7310 0042",
    ]
    texts = [
        "".join(rng.choice(parts) + rng.choice("   ,.-\n") for _ in range(8))
        for _ in range(300)
    ]
    pseudonymized_df = pseudonyms.pseudonymize(
        documents(spark, list(enumerate(texts))), SECRET_KEY, ["card", "account"]
    )
    assert rows(pseudonymized_df, "doc_id", "text") == list(
        enumerate(map(with_numbers_replaced, texts))
    )


def test_day_first_dates_stay_valid_and_never_collide(spark):
    days = {date.fromordinal(date(2001, 1, 1).toordinal() + n) for n in range(365)}
    days |= {date(year, 2, 29) for year in range(1904, 2100, 4)}
    texts = [(n, f"{day:%d/%m/%Y}") for n, day in enumerate(sorted(days))]
    pseudonymized_rows = rows(
        pseudonyms.pseudonymize(documents(spark, texts), SECRET_KEY, ["date"]),
        "doc_id",
        "text",
    )
    assert (
        len({text for _, text in pseudonymized_rows}) == len(texts)
        and len(set(pseudonymized_rows) & set(texts)) < 5
    )
    for (_, old), (_, new) in zip(texts, pseudonymized_rows):
        assert (old >= "13") == (new >= "13") and datetime.strptime(
            new, "%d/%m/%Y" if new >= "13" else "%m/%d/%Y"
        )
    restored_df = pseudonyms.pseudonymize(
        documents(spark, pseudonymized_rows), SECRET_KEY, ["date"], undo=True
    )
    assert rows(restored_df, "doc_id", "text") == texts


def test_pseudonymize_round_trips_and_leaves_edge_case_documents_unchanged(spark):
    dense_pii_docs = [
        (
            100 + n,
            f"{n + 1:03}-{n % 99 + 1:02}-{n + 1:04} {date.fromordinal(693596 + 81 * n)} 10.{n % 256}.0.{n // 4}",
        )
        for n in range(0, 899, 7)
    ]
    texts = [
        *EDGE_CASE_DOCUMENTS,
        *dense_pii_docs,
        (99, "; ".join(value for _, value in PII_VALUES * 20)),
        (98, "a1" * 20_000),
    ]
    docs_df = documents(spark, texts)
    pseudonymized_df = pseudonyms.pseudonymize(docs_df, SECRET_KEY)
    assert pseudonymized_df.columns == docs_df.columns
    pseudonymized_rows = [
        tuple(row) for row in pseudonymized_df.select("doc_id", "text").collect()
    ]
    assert [row for row in pseudonymized_rows if row in texts] == EDGE_CASE_DOCUMENTS
    assert_rows_equal(
        pseudonyms.pseudonymize(
            documents(spark, pseudonymized_rows), SECRET_KEY, undo=True
        ).select("doc_id", "text"),
        texts,
    )


def test_replaces_only_selected_pii_kinds(spark):
    (row,) = pseudonyms.pseudonymize_with_replacements(
        documents(spark, [(1, "2000-02-29 203.0.113.25")]), SECRET_KEY, ["ip"]
    ).collect()
    assert row.text.startswith("2000-02-29 ") and [
        replacement.kind for replacement in row.replaced
    ] == ["ip"]
    assert (
        pseudonyms.pseudonymize(documents(spark, []), SECRET_KEY, ["ip"]).collect()
        == []
    )
    with pytest.raises(ValueError, match="kinds"):
        pseudonyms.pseudonymize(documents(spark, []), SECRET_KEY, ["name"])


def test_job_replaces_all_recorded_pii_and_leaves_other_text_unchanged(spark):
    pii_pattern = re.compile(
        r"\S+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b(?:\d+(?:\.\d+){3}|\d{16}|[0-9a-fA-F]{40})\b"
    )
    with pytest.raises(ValueError, match="secret key"):
        jobs.pseudonymize_documents(spark, get_data_dir("sf0.01"))
    rows_by_doc_id = {
        row.doc_id: row
        for row in jobs.preview_pseudonyms(spark, get_data_dir("sf0.01")).collect()
    }
    assert sum(row.n_replaced for row in rows_by_doc_id.values()) > 50
    for doc_id, text in load_recorded_rows(
        "documents", "doc_id", "text", scale="sf0.01"
    ):
        values, row = pii_pattern.findall(text), rows_by_doc_id[doc_id]
        assert row.n_replaced == len(values) and not any(
            value in row.text for value in values
        )
        assert pii_pattern.split(row.text) == pii_pattern.split(text)
