import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
make_session = __import__("helpers").make_session


@pytest.fixture(scope="session")
def spark():
    yield make_session()
