"""Shared pytest fixtures."""

from itertools import count

import pytest

from stewardry.frames import skew
from stewardry.session import build_session
from tests.messy import generate_messy_tables
from tests.support import CLUSTER_LIKE_SETTINGS, settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-Duser.timezone=UTC",
            "spark.sql.codegen.cache.maxEntries": "5000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def data(tmp_path):
    """Return a factory that writes the given tables to a new data directory."""
    counter = count()
    return lambda **tables: write_tables(tmp_path / f"data{next(counter)}", **tables)


@pytest.fixture
def out(tmp_path):
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Write small versions of all tables with nulls, duplicates, ties, cycles and hot keys."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture
def large_data_plans(spark, monkeypatch):
    """Force large-table query plans on small data: disable broadcasts and salt hot keys."""
    monkeypatch.setattr(skew, "ROWS_PER_DRAW", 5)
    monkeypatch.setattr(skew, "HOT_SHARE_OF_TASK", 0)
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield
