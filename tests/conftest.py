"""Shared fixtures for the Spark session and the test datasets."""

import pyarrow.compute as pc
import pytest

from linemill.queries.periods import LAST_QUARTER
from linemill.session import build_session
from tests import made_up
from tests.support import get_data_folder

_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Allow two attempts per task so that retries can be tested.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            # Force sorts to spill as they do at scale, where tied rows lose their input order.
            "spark.shuffle.spill.numElementsForceSpillThreshold": "5000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            # Use a large UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def supplied():
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    tables = {
        name: table.slice(0, 0)
        for name, table in made_up.generate_edge_case_tables().items()
    }
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def untrained(tmp_path_factory):
    """Write the edge-case tables without the training-period rows and return their folder."""
    tables = made_up.generate_edge_case_tables()
    for name in ("text_lines", "student_lines", "record_lines", "score_lines"):
        tables[name] = tables[name].filter(pc.field("file_time") >= LAST_QUARTER)
    return made_up.write_tables(tmp_path_factory.mktemp("untrained"), tables)


@pytest.fixture(params=["supplied", "awkward", "empty"])
def tables(request):
    """Parametrize a test over the supplied, edge-case and empty dataset folders."""
    return request.getfixturevalue(request.param)
