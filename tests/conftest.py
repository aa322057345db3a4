import os
from pathlib import Path

import pytest

from pricepanel.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, app_name="pricepanel-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return str(data_root / "sf0.01")
