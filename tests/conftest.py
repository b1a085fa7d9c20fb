import os
import tempfile
from pathlib import Path

import pytest

from ledgerline.session import ledger_session


@pytest.fixture(scope="session")
def spark():
    session = ledger_session("local[*]", app_name="ledgerline-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
