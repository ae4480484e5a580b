import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyworks.session import build_session
from tallyworks.sources.catalog import SCHEMAS
from tests.awkward_rows import generate_edge_case_tables
from tests.support import make_arrow_table, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # Tests run many plans on tiny data, so the optimizing JIT compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving to expose unintended time zone conversions.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of generated tables at a scale large enough to evaluate the models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the generated tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def frame(spark: SparkSession) -> Callable[[str, list[tuple]], DataFrame]:
    """Build a DataFrame from rows and either a schema or the name of an input table."""

    def make_dataframe(schema: str, rows: list[tuple]) -> DataFrame:
        schema = SCHEMAS.get(schema, schema)
        return spark.createDataFrame(make_arrow_table(schema, rows), schema)

    return make_dataframe
