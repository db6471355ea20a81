"""Shared fixtures: one local session and the dataset folders.

The folder holding the sf0.001, sf0.01 and sf0.1 datasets comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

from pathlib import Path

import pytest

from opsframe.session import build_session

# Python workers start after this point, so they can import the package and
# the stand-in services defined in test modules.
_HERE = Path(__file__).resolve().parent
os.environ["PYTHONPATH"] = os.pathsep.join(
    [str(_HERE), str(_HERE.parent), *filter(None, os.environ.get("PYTHONPATH", "").split(os.pathsep))])


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("local[4]", "opsframe-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="opsframe-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def tiny(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path)
