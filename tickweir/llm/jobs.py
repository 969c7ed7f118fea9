"""Spark jobs over the corpus tables in a data directory. Each takes ``(spark, data_dir)`` as its first arguments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweir.llm import (
    chat,
    chat_audit,
    decontamination,
    extraction,
    language_model,
    licenses,
    manifest,
    packing,
    prefix_trie,
    pseudonyms,
    quality,
    sharding,
    simhash,
    substrings,
)
from tickweir.llm.tables import load
from tickweir.session import new_work_dir

SECRET_CONFIG_KEY = "spark.tickweir.pseudonyms.secret"
# This key is public, so anyone can reverse the pseudonyms generated with it.
PREVIEW_KEY = "public trial key"


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token ID checksum."""
    packed_df = packing.pack(load(spark, data_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on the corpus, holding out one in seven for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score(load(spark, data_dir, "documents"), held_out)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and filter results per document. ``base_failed`` flags short or repetitive documents."""
    evaluated_df = quality.evaluate_documents(load(spark, data_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["short", "repetitive"])
    ).alias("base_failed")
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated_df.select(
        "doc_id",
        *count_columns,
        base_failed,
        "kept",
        failed_rules,
        "host",
        "host_rate",
        "host_kept",
    )


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the IDs of the matched items."""
    docs = load(spark, data_dir, "documents")
    benchmark_df = load(spark, data_dir, "benchmark")
    return decontamination.measure_contamination(docs, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum ID in its near-duplicate cluster."""
    clusters_df = simhash.near_duplicates(load(spark, data_dir, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return clusters_df.select("doc_id", fingerprint, "component_id")


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document with the session's secret key, and summarize the replacements."""
    if not (key := spark.conf.get(SECRET_CONFIG_KEY, None)):
        raise ValueError(f"Set {SECRET_CONFIG_KEY} to a secret key.")
    return _pseudonymize_with_summary(load(spark, data_dir, "documents"), key)


def preview_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ``pseudonymize_documents`` with a publicly known key. The output provides no privacy protection."""
    return _pseudonymize_with_summary(load(spark, data_dir, "documents"), PREVIEW_KEY)


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's declared license, falling back to one inherited via ``path`` if that column exists."""
    docs = load(spark, data_dir, "documents")
    return licenses.scan(
        docs
        if "path" in docs.columns
        else docs.withColumn("path", F.lit(None).cast("string"))
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, along with its length in code points."""
    extracted_df = extraction.extract(load(spark, data_dir, "pages"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to the shared directory in shards of at most 64 MiB, and return each document's shard."""
    docs = load(spark, data_dir, "documents")
    sharded_df = sharding.write_shards(docs, new_work_dir(spark, "shards"))
    shard = F.col(sharded_df.columns[-1])
    depth = (F.instr(shard, "-") - 2).alias("depth")
    return sharded_df.select(
        "doc_id", shard.alias("shard"), depth, sharding.row_bytes(docs).alias("n_bytes")
    )


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, and return checksums of the content recovered from the text and loss mask."""
    return chat_audit.checksums(
        chat.format_conversations(load(spark, data_dir, "conversations"))
    )


def share_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its conversation count and the text saved by sharing it."""
    return prefix_trie.summarize_trie(
        prefix_trie.build(load(spark, data_dir, "conversations"))
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in an earlier document, and return removed word counts and a hash of the remaining text."""
    deduplicated_df = substrings.remove_repeated_spans(
        load(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def write_manifest(spark: SparkSession, data_dir: str, path: str) -> str | None:
    """Write a Merkle manifest of the documents to a new path, and return its root hash."""
    return manifest.write(load(spark, data_dir, "documents"), path).root()


def audit_documents(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Check whether each document in a stored manifest is unchanged."""
    return manifest.summarize_audit(
        manifest.audit(
            manifest.Manifest.read(spark, path), load(spark, data_dir, "documents")
        )
    )


def _pseudonymize_with_summary(docs: DataFrame, key: str) -> DataFrame:
    pii_types = F.array_join(
        F.sort_array(F.array_distinct("replaced.kind")), ","
    ).alias("kinds")
    n_replaced = F.size("replaced").cast("long").alias("n_replaced")
    return pseudonyms.pseudonymize_with_replacements(docs, key).select(
        "doc_id", "text", n_replaced, pii_types
    )
