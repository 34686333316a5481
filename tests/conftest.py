import os
from pathlib import Path

import pytest

from tablecraft.session import build_session
from tablecraft.sources.scratch import generate_unique_name
from tablecraft.sources.tables import as_struct, create_small_dataframe


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so test in one that observes DST.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("tablecraft tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from tuples or dicts; missing keys become null."""

    def build(schema, *rows):
        columns = as_struct(schema).names
        data = [
            [row.get(name) for name in columns] if isinstance(row, dict) else row
            for row in rows
        ]
        return create_small_dataframe(spark, data, schema)

    return build


@pytest.fixture
def folder(tmp_path):
    """Return a function that builds paths under the test's temporary directory."""
    return lambda *parts: str(tmp_path.joinpath(*parts))


@pytest.fixture
def name():
    """Return a table or database name unique to this test."""
    return generate_unique_name("test")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request):
    """A folder of raw tables: ordinary ones, and ones with extra nulls and repeats."""
    path = Path(os.environ["TEST_DATA_DIR"]) / request.param
    if request.param == "odd" and not path.exists():
        pytest.skip("TEST_DATA_DIR has no tables with extra nulls and repeats")
    return str(path)
