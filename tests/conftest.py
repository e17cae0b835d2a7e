"""One local Spark session for all tests."""

import os
import sys

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
for folder in (REPO, os.path.join(REPO, "tests")):
    if folder not in sys.path:
        sys.path.insert(0, folder)

from support import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session()
    yield session
    session.stop()
