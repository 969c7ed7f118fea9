"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage and is materialized as Parquet before the next one starts.
Every stage processes texts of any length without truncation, passes through unknown columns, and returns an empty
DataFrame for empty input.
"""

import warnings

from pyspark.sql import DataFrame, SparkSession

from tickweir.llm import decontamination, packing, pseudonyms, quality, simhash
from tickweir.llm.jobs import SECRET_CONFIG_KEY, PREVIEW_KEY
from tickweir.llm.tables import load, materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a host where most documents fail.

    Null and empty texts are dropped as too short. Duplicate rows get the same result, and a null source is not
    treated as a host.
    """
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, using three-word shingles and a maximum Hamming distance of three.

    The document with the lowest ID in each group is kept. Texts without words form a single group, and exact
    duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item.

    Null and empty texts never match and are kept. Rows with the same ID are evaluated independently by their text.
    """
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms of the same length, so ``n_chars`` remains valid.

    No rows are dropped, and null and empty texts are unchanged. If the session has no secret key configured, the
    preview key is used and the output is only suitable for a trial run.
    """
    if not (key := spark.conf.get(SECRET_CONFIG_KEY, None)):
        warnings.warn(
            f"{SECRET_CONFIG_KEY} is not set, so anyone can undo these pseudonyms.",
            stacklevel=2,
        )
    return pseudonyms.pseudonymize(docs, key or PREVIEW_KEY)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 2,048 tokens.

    A null or empty text yields only the end-of-text token. Duplicate rows are packed separately.
    """
    return packing.pack(docs)


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory and return the packed chunks."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
