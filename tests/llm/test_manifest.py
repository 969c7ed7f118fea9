"""Test the manifest against reference Merkle trees rebuilt for every change. All inline documents are synthetic."""

import pytest

from tests.llm import direct
from tests.llm.samples import documents, load_recorded_rows
from tests.support import assert_rows_equal, get_data_dir, rows
from tickweir.llm import jobs, manifest, merkle

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING"
)
# The last two sources sort in the opposite order in UTF-16 and UTF-8.
DOCS_PER_SOURCE = {
    None: 2,
    "": 1,
    "a": 3,
    "b": 4,
    "B": 9,
    "c": 10,
    "d": 27,
    "e": 28,
    "f": 1,
    "￿": 1,
    "😀": 5,
}
CORPUS = [
    (i * 37 % 1009 - 500, source, None if i % 5 else "en", i, f"line\n{i}")
    for i, source in enumerate(
        source for source, size in DOCS_PER_SOURCE.items() for _ in range(size)
    )
]


def shorten(row: tuple) -> tuple:
    return (*row[:4], row[4][1:]) if row[4] and (row[0] or 0) % 2 == 0 else row


def run_audit(spark, docs: list[tuple], audited_docs: list[tuple], **options):
    doc_manifest = manifest.write(documents(spark, docs, DOCUMENTS_SCHEMA), **options)
    return manifest.audit(
        doc_manifest, documents(spark, audited_docs, DOCUMENTS_SCHEMA)
    )


@pytest.mark.parametrize("block_height", [1, 2, manifest.BLOCK_HEIGHT])
def test_each_version_matches_full_tree_rebuild(spark, block_height):
    result_df = run_audit(
        spark, CORPUS, [shorten(row) for row in CORPUS], block_height=block_height
    )
    assert_rows_equal(
        manifest.summarize_audit(result_df), direct.audit(CORPUS, shorten)
    )


def test_handles_nulls_duplicates_and_long_text_without_broadcasts(
    spark, no_broadcasts
):
    docs = [
        (None, None, None, None, None),
        (None, "a", "", 0, "x"),
        (1, "a", None, None, ""),
        (3, "a", "-", -1, "é"),
    ]
    docs += [(2, "a", "en", 1, "same")] * 3 + [
        (4, "b", "en", 1, "long " * 1_000_000),
        (5, "a", "en", 1, None),
    ]
    result_df = run_audit(spark, docs, [shorten(row) for row in docs])
    assert_rows_equal(manifest.summarize_audit(result_df), direct.audit(docs, shorten))


def test_replace_leaf_copies_one_path_and_shares_other_nodes():
    tree = merkle.build(direct.sha256(str(i)) for i in range(81))
    original_digest = tree.digest
    proof = list(merkle.iter_proofs(tree))[40]
    updated_tree = merkle.replace_leaf(tree, proof, direct.sha256("new"))

    def collect_node_ids(node: merkle.Node) -> set[int]:
        return {id(node)}.union(*map(collect_node_ids, node.children))

    assert (
        len(collect_node_ids(updated_tree) - collect_node_ids(tree))
        == len(proof) + 1
        == 5
    )
    assert tree.digest == original_digest != updated_tree.digest


def test_inclusion_proof_reconstructs_root_from_leaf(spark):
    for row in run_audit(spark, CORPUS, CORPUS).collect():
        assert (
            row.verified
            and merkle.build_from_proof(merkle.Node(row.leaf), row.proof).digest
            == row.root
        )


def test_detects_missing_added_and_changed_documents(spark):
    doc1, doc2, doc2_same_id, doc3 = (
        (doc_id, "a", "en", 1, text) for doc_id, text in zip([1, 2, 2, 3], "wxyz")
    )
    modified_df = documents(
        spark,
        [doc1, doc2, (*doc2_same_id[:4], "changed"), (9, "a", "en", 1, "added")],
        DOCUMENTS_SCHEMA,
    )
    doc_manifest = manifest.write(
        documents(spark, [doc1, doc2, doc2_same_id, doc3], DOCUMENTS_SCHEMA)
    )
    result_df = manifest.audit(doc_manifest, modified_df).selectExpr(
        "doc_id", "verified", "version_root IS NULL"
    )
    assert rows(result_df) == [
        (1, True, False),
        (2, False, False),
        (2, True, False),
        (3, False, True),
    ]
    assert rows(
        manifest.find_unlisted_documents(doc_manifest, modified_df), "doc_id"
    ) == [(2,), (9,)]


def test_root_is_leaf_hash_for_single_document_and_none_for_empty_input(spark):
    assert manifest.write(
        documents(spark, CORPUS[:1], DOCUMENTS_SCHEMA)
    ).root() == direct.leaf(CORPUS[0])
    empty_manifest = manifest.write(documents(spark, [], DOCUMENTS_SCHEMA))
    assert (
        empty_manifest.root() is None
        and manifest.audit(
            empty_manifest, documents(spark, CORPUS, DOCUMENTS_SCHEMA)
        ).isEmpty()
    )


def test_jobs_match_reference_on_recorded_documents(spark, tmp_path):
    expected = direct.audit(
        load_recorded_rows("documents", *manifest.LEAF_COLUMNS), lambda row: row
    )
    assert (
        jobs.write_manifest(spark, get_data_dir("sf0.001"), str(tmp_path))
        == expected[0][3]
    )
    assert_rows_equal(
        jobs.audit_documents(spark, get_data_dir("sf0.001"), str(tmp_path)), expected
    )
