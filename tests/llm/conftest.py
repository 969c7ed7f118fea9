import pytest

from tickweir.llm import tables
from tickweir.session import configured


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to exercise the code paths for large tables."""
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", -1)
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield
