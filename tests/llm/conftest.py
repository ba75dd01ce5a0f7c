from __future__ import annotations

import pytest

from tests.support.runs import create_session


@pytest.fixture(scope="package")
def spark(spark):
    """Disable AQE and use two shuffle partitions, since re-planning and empty tasks dominate on tiny tables."""
    return create_session(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "2"},
    )
