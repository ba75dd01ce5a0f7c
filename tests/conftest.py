from __future__ import annotations

import os

import pytest

from tests.support.awkward import generate_edge_case_tables, write_tables
from tests.support.runs import (
    AWKWARD,
    EMPTY,
    TINY_LIMITS,
    QueryResults,
    Run,
    create_session,
)
from waybill.session import build_session


def pytest_make_parametrize_id(val):
    return str(val) if isinstance(val, Run) else None


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "waybill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The tables are small, so the JVM's optimising compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # Let the test sessions share generated classes and Python workers.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tiny(spark):
    """A session with size limits low enough to split small inputs into blocks and small batches into chunks."""
    return create_session(spark, TINY_LIMITS)


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    scale_dirs = {
        scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)
        for scale in ("sf0.001", "sf0.01", "sf0.1")
    }
    return {
        **scale_dirs,
        AWKWARD: write_tables(
            tmp_path_factory.mktemp(AWKWARD), generate_edge_case_tables(seed=1)
        ),
        EMPTY: write_tables(tmp_path_factory.mktemp(EMPTY), {}),
    }


@pytest.fixture(scope="session")
def results(request, spark, folders):
    """Query results for every ``run`` parameter of the selected tests."""
    callspecs = (getattr(item, "callspec", None) for item in request.session.items)
    query_results = QueryResults(
        spark,
        folders,
        [spec.params["run"] for spec in callspecs if spec and "run" in spec.params],
    )
    yield query_results
    query_results.close()
