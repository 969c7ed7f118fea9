"""Small test corpora. All texts defined here are synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_data_dir

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    text_hash row_id mark salt host words lines n_words kept count first root fingerprint start length ids row symbols
    score parts pseudonyms shard_id address depth bytes n_replaced license directory part a.b
""".split()


def generate_text(n_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate random lowercase words, twelve per line."""
    rng = random.Random(seed)
    words = [
        "".join("tanesoirdl"[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, " two  WORDS "),
    (
        6,
        "Ünï çode É é é ́x İ ΑΣ 漢字 😀 a\x00b \x1c \x85 it's <|endoftext|> #*$%&|<>   end",
    ),
    (7, "la " * 3000),
    (8, generate_text(40_000, 8)),
    (9, generate_text(80, 9)),
    (9, generate_text(80, 9)),
    (9, generate_text(90, 10)),
    (-10, "same line\nsame line\n\n\n \n \nsame line\r\nsame line"),
    (2**62, generate_text(70, 11)),
    (None, generate_text(60, 12)),
    (None, None),
]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id BIGINT, text STRING"
) -> DataFrame:
    """Create a two-partition DataFrame with extra columns whose names collide with the operators' internal columns."""
    df = spark.createDataFrame(rows, schema).coalesce(2)
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def load_recorded_rows(
    table_name: str, *columns: str, scale: str = "sf0.001"
) -> list[tuple]:
    """Load the given columns of a table in the recorded dataset as a list of tuples."""
    arrow_table = pq.read_table(
        f"{get_data_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))
