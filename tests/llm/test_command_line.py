from tests.llm.samples import documents, generate_text
from tests.support import rows
from tickweir import cli
from tickweir.llm.__main__ import main


def test_job_writes_result_to_output_path(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cli, "get_session", lambda master, settings: spark)
    doc_rows = [
        (1, generate_text(80, 1)),
        (2, generate_text(80, 2)),
        (3, generate_text(80, 1)),
    ]
    documents(spark, doc_rows).write.parquet(f"{tmp_path}/documents.parquet")
    main(["group_near_duplicates", str(tmp_path), "--output", f"{tmp_path}/groups"])
    assert rows(spark.read.parquet(f"{tmp_path}/groups"), "doc_id", "component_id") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]
