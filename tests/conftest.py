import pytest

from tests import awkward
from tests.support import FINE_SLICE_WIDTH
from tickweir import schemas
from tickweir.operators import ordered
from tickweir.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # This time zone starts daylight saving time on the date of the test data, which exposes any use of local time.
    spark_conf = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Compilation and checkpoint I/O dominate runtime on tiny inputs; the settings below reduce that overhead.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def fine_slices(monkeypatch):
    """Split even low-volume keys into slices, so a few hundred rows cover every slice boundary case."""
    monkeypatch.setattr(ordered, "MAX_UNCUT_ROWS", 0)
    monkeypatch.setattr(ordered, "SLICE_WIDTH", FINE_SLICE_WIDTH)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def awkward_ticks(spark, awkward_dir):
    return spark.read.schema(schemas.TICKS).parquet(
        f"{awkward_dir}/tick_history.parquet"
    )
