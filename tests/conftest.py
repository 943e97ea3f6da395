import os
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from slopeledger import OutputFolder, build_session
from tests.support.messy import generate_messy_tables
from tests.support.tables import get_physical_plan, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(folder / "checkpoints"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spread_out(spark):
    """Return a session that mimics large inputs: no partition coalescing or auto-broadcasts."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def written_plans():
    """Record the physical plan of every Parquet write, intermediate or final, keyed by session."""
    plans = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans[writer._df.sparkSession].append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield plans


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source_of(tmp_path_factory):
    """Return a factory that writes the given tables to a new source folder."""
    return lambda **tables: write_source(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture
def output(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, tmp_path / "job output")
