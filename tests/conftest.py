import os
import uuid
from pathlib import Path

import pytest

from pagesift.session import (
    AUTOMATON_BYTES,
    BLOCK_BYTES,
    BROADCAST_BYTES,
    BUCKET_BYTES,
    HOT_KEY_ROWS,
    SLICE_ROWS,
    SMALL_FILE_BYTES,
    build_session,
    overridden,
)
from tests.awkward_tables import EdgeCaseCrawlGenerator, write_tables

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    # Use an unusual time zone to catch results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
    # Fail on any plan with an implicit Cartesian product.
    "spark.sql.crossJoin.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    "spark.sql.codegen.cache.maxEntries": "5000",
}

# Low thresholds force small inputs through the query plans intended for very large or skewed data.
LARGE_DATA_LIMITS = {
    BROADCAST_BYTES.name: -1,
    AUTOMATON_BYTES.name: 500,
    HOT_KEY_ROWS.name: 3,
    SLICE_ROWS.name: 4,
    SMALL_FILE_BYTES.name: 0,
    BLOCK_BYTES.name: 500,
    BUCKET_BYTES.name: 2000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseCrawlGenerator(seed=1).tables()
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def tables_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def large_data_plans(spark):
    with overridden(spark, LARGE_DATA_LIMITS):
        yield


@pytest.fixture(params=["small_data", "large_data"])
def each_plan(request):
    if request.param == "large_data":
        request.getfixturevalue("large_data_plans")


@pytest.fixture
def make_tree(tmp_path):
    """Return a factory that writes ``{relative_path: bytes}`` to a folder and returns the folder's path."""

    def write_files(files: dict[str, bytes], name: str = "crawl") -> str:
        for path, content in files.items():
            target = tmp_path / name / path
            target.parent.mkdir(parents=True, exist_ok=True)
            target.write_bytes(content)
        return str(tmp_path / name)

    return write_files


@pytest.fixture
def mounted(spark, tmp_path):
    """Map paths under ``tmp_path`` to ViewFS URIs that resolve only through the session's mount table."""
    mount_table = uuid.uuid4().hex
    with overridden(
        spark, {f"fs.viewfs.mounttable.{mount_table}.link./data": tmp_path.as_uri()}
    ):
        yield lambda path: f"viewfs://{mount_table}/data/{Path(path).relative_to(tmp_path)}"


@pytest.fixture(params=["local", "mounted"])
def each_storage(request):
    return str if request.param == "local" else request.getfixturevalue("mounted")
