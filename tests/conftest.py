"""Shared fixtures. Tests that use ``tables`` run once per dataset listed in ``--tables``."""

import os
from functools import cache
from pathlib import Path

import pytest

from deckmeta.session import build_session
from deckmeta.sources.folder import Folder
from tests import oddities
from tests.support import InputTables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001+oddities",
        help="comma-separated folders under TEST_DATA_DIR, 'oddities' or 'empty'; a+b is the rows of both together",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables", metafunc.config.getoption("tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables_named(tmp_path_factory, data_folder):
    @cache
    def get_tables(name):
        if "+" in name:
            return InputTables.combine(
                tmp_path_factory.mktemp("combined"), map(get_tables, name.split("+"))
            )
        if name in ("oddities", "empty"):
            return InputTables.write(
                tmp_path_factory.mktemp(name),
                **(oddities.make_all_tables() if name == "oddities" else {})
            )
        return InputTables(data_folder / name)

    return get_tables


@pytest.fixture
def tables(request, tables_named):
    return tables_named(request.param)


@pytest.fixture
def odd_tables(tables_named):
    return tables_named("oddities")


@pytest.fixture
def output(spark, tmp_path):
    return Folder(spark, str(tmp_path / "output"))
