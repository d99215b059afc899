import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from courtside.session import build_session, work_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("text-tests", master="local[4]", conf={"spark.sql.shuffle.partitions": "4"})
    work_root(session)
    return session
