from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    load_recorded_rows,
)
from tests.support import assert_tables_equal, get_data_dir, rows
from tickweir.llm import jobs, sharding


def compute_reference_shard_sizes(
    hashed_rows: list[tuple[int, int]], max_bytes: int
) -> dict[str, int]:
    """Return bytes per hash prefix after inserting ``(hash, bytes)`` rows one at a time with extendible hashing."""
    buckets = {"": []}
    for key_hash, size in hashed_rows:
        bits = f"{key_hash % 2**64:064b}"
        pending_prefixes = [
            next(bits[:depth] for depth in range(65) if bits[:depth] in buckets)
        ]
        buckets[pending_prefixes[0]].append((bits, size))
        for prefix in pending_prefixes:
            if (
                len(buckets[prefix]) > 1
                and sum(n for _, n in buckets[prefix]) > max_bytes
            ):
                entries = buckets.pop(prefix)
                for child_prefix in (prefix + "0", prefix + "1"):
                    buckets[child_prefix] = [
                        entry for entry in entries if entry[0].startswith(child_prefix)
                    ]
                    pending_prefixes.append(child_prefix)
    return {
        prefix: sum(n for _, n in entries)
        for prefix, entries in buckets.items()
        if entries
    }


def test_directory_matches_sequential_insertion(spark):
    docs_df = documents(spark, [(n, "x" * (n * n % 997)) for n in range(600)])
    directory_df = sharding.build_directory(docs_df, 1500)
    expected = compute_reference_shard_sizes(
        docs_df.select(
            F.xxhash64(F.col("doc_id").cast("string")), sharding.row_bytes(docs_df)
        ).collect(),
        1500,
    )
    assert {
        f"{row.bucket:b}"[1:]: row.n_bytes for row in directory_df.collect()
    } == expected
    assert max(map(len, expected)) > 11 > min(map(len, expected))

    sizes_df = (
        sharding.assign(docs_df, directory_df, 1500).groupBy("shard").sum("n_bytes")
    )
    assert dict(sizes_df.collect()) == {
        f"h{prefix}-0": size for prefix, size in expected.items()
    }


def test_shards_respect_size_limit_with_edge_cases_hot_keys_and_duplicates(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(sharding, "MAX_BROADCAST_BUCKETS", 0)
    hot_key_rows = [(None, generate_text(20, n)) for n in range(100)]
    duplicates = [(77, "the same row")] * 300
    docs_df = documents(
        spark, EDGE_CASE_DOCUMENTS + hot_key_rows + duplicates
    ).withColumn("tags", F.create_map(F.lit("a"), F.lit(1)))
    assignments = sharding.assign(
        docs_df, sharding.build_directory(docs_df, 5000), 5000
    ).collect()
    assert Counter((row.row.doc_id, row.row.text) for row in assignments) == Counter(
        EDGE_CASE_DOCUMENTS + hot_key_rows + duplicates
    )
    sizes_by_shard = defaultdict(list)
    for row in assignments:
        sizes_by_shard[row.shard].append(row.n_bytes)
    assert all(
        sum(sizes) <= 5000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )


def test_write_preserves_all_rows_and_key_lookup_reads_one_file(spark, tmp_path):
    docs_df = documents(
        spark, [(n, generate_text(50, n)) for n in range(60)] + [(None, None)]
    ).withColumn("shard", F.lit("own"))
    written_df = sharding.write_shards(docs_df, str(tmp_path), 8000)
    assert_tables_equal(written_df.drop("shard_"), docs_df)
    assert (
        len(written_df.inputFiles())
        == written_df.select("shard_").distinct().count()
        > 3
    )
    for key, text in [(7, generate_text(50, 7)), (None, None)]:
        lookup_df = sharding.read_by_key(spark, str(tmp_path), key)
        assert len(lookup_df.inputFiles()) == 1 and rows(
            lookup_df, "doc_id", "text"
        ) == [(key, text)]


def test_write_parallelism_scales_with_shard_count(spark, tmp_path):
    written_df = sharding.write_shards(
        spark.range(4000).toDF("doc_id"), str(tmp_path), 500
    )
    files_per_task = Counter(
        path.rpartition("/")[2].split("-")[1] for path in written_df.inputFiles()
    )
    assert len(files_per_task) > 40 and max(files_per_task.values()) <= 2


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert sharding.write_shards(documents(spark, []), str(tmp_path)).collect() == []
    assert sharding.read_by_key(spark, str(tmp_path), 1) is None


def test_job_returns_each_document_once(spark):
    assert rows(
        jobs.shard_documents(spark, get_data_dir("sf0.001")), "doc_id"
    ) == sorted(load_recorded_rows("documents", "doc_id"))
