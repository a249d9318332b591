import os
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from tests.roughen import write_empty_tables, write_dirty_tables
from touchline import Store, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        local_cores=min(os.cpu_count(), 8),
        settings={
            "spark.driver.memory": "6g",
            # Use small memory pages for the tiny tables, and let sessions share generated code.
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def rough_tables(sample_tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_tables(sample_tables, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_tables(sample_tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(sample_tables, output_dir)
    return str(output_dir)


@pytest.fixture(scope="module")
def run_ahead(request):
    """Yield a function that submits a check for the `name` of each selected test in the module.

    Checks run in a thread pool because planning dominates small queries, leaving most cores idle.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    names = [
        item.callspec.params["name"] for item in tests if "name" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=3)
    yield lambda check: {name: pool.submit(check, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
