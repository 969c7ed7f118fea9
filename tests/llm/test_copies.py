"""Test that joins stay correct and avoid skew when a third of all rows duplicate one row. All texts are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import CONFLICTING_COLUMNS
from tests.support import assert_tables_equal, rows
from tickweir.llm import manifest, sharding, tables
from tickweir.session import configured

ROWS, TASKS = 3000, 16


@pytest.fixture
def docs(spark, no_broadcasts, monkeypatch):
    """Yield documents with many duplicates of one null-ID row, with AQE partition coalescing disabled."""
    monkeypatch.setattr(tables, "COPIES_PER_SALT", 10)
    df = spark.range(ROWS, numPartitions=TASKS).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "if(id % 3 = 0, 'again', string(id)) AS text",
    )
    with (
        configured(spark, "spark.sql.shuffle.partitions", TASKS),
        configured(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        yield df


def get_max_partition_rows(df) -> int:
    return max(Counter(df.select(F.spark_partition_id()).collect()).values())


@pytest.mark.parametrize(
    "match, marked", [(tables.without, "doc_id % 2 = 0"), (tables.among, "text > '2'")]
)
def test_anti_and_semi_joins_spread_duplicates_across_partitions(docs, match, marked):
    docs = docs.select(
        "*", *(F.lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, "crowd"))
    )
    filtered_df = match(
        docs, docs.filter(marked).select(*tables.document_key_columns())
    )
    assert_tables_equal(
        filtered_df,
        docs.filter(F.expr(marked).eqNullSafe(True) == (match is tables.among)),
    )
    assert get_max_partition_rows(filtered_df) < ROWS / 5


def test_hot_keys_over_broadcast_limit_are_joined_unsalted(spark, docs, monkeypatch):
    monkeypatch.setattr(tables, "_MAX_CROWDS", 1)
    keyed_df = docs.withColumn(
        "key", F.expr("if(doc_id % 7 = 0, NULL, coalesce(doc_id % 5, 0))")
    )
    lookup_df = spark.range(3).selectExpr("id AS key", "-id AS value")
    assert_tables_equal(
        tables.salted_join(keyed_df, lookup_df, "key", "left"),
        keyed_df.join(lookup_df, "key", "left"),
    )


def test_shard_assignment_spreads_duplicates_across_partitions(docs, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_BROADCAST_BUCKETS", 0)
    assigned_df = sharding.assign(docs, sharding.build_directory(docs, 9000), 9000)
    assert_tables_equal(assigned_df.select("row.*"), docs)
    assert get_max_partition_rows(assigned_df) < ROWS / 5


def test_audit_checks_every_duplicate_row(docs):
    docs = docs.withColumns(
        {"source": F.lit("web"), "lang": F.lit("en"), "n_chars": F.lit(1)}
    )
    written_manifest = manifest.write(docs)
    modified_df = docs.withColumn(
        "text", F.expr("if(doc_id IS NULL OR doc_id = 1, 'changed', text)")
    )
    failed_ids = [
        doc_id
        for doc_id, verified in rows(
            manifest.audit(written_manifest, modified_df), "doc_id", "verified"
        )
        if not verified
    ]
    assert Counter(failed_ids) == {None: ROWS // 3, 1: 1}
    unlisted_df = manifest.find_unlisted_documents(written_manifest, modified_df)
    assert rows(unlisted_df, "doc_id") == [(doc_id,) for doc_id in failed_ids]
    assert get_max_partition_rows(unlisted_df) < ROWS / 5
