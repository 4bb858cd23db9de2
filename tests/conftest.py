import os
import tempfile

import pytest

from waybill.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[*]",
        app_name="waybill-tests",
        extra={"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="waybill-run-")
