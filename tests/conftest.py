import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from storkline.plans import all_queries
from storkline.session import get_session
from storkline.storage.commits import CommitLog
from tests.awkward import make_edge_case_tables
from tests.support import QueryResult, Stopped, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Enlarge the code caches: the suite compiles thousands of small plans, many of them repeatedly.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = get_session(local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def started_queries(request, spark):
    """Run the test module's queries concurrently, since planning dominates the runtime on small tables."""

    def run_query(query: str, input_dir: str) -> QueryResult:
        df = all_queries()[query](spark, input_dir)
        return QueryResult(df.dtypes, df.collect())

    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    ]
    unique_params = dict.fromkeys(
        (test.callspec.params["query"], test.callspec.params["data_dir"])
        for test in tests
    )
    runs = [
        (query, request.getfixturevalue(dir_fixture))
        for query, dir_fixture in unique_params
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {args: pool.submit(run_query, *args) for args in runs}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_queries, query, data_dir) -> QueryResult:
    """Return the result of running the test's `query` on its `data_dir`."""
    return started_queries[query, data_dir].result()


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that fails the next commit under a path, simulating a crash after the data is written."""
    original_mark = CommitLog.mark

    def inject_failure(path) -> None:
        def fail_once(log, commit_id, details):
            if log.path.startswith(str(path)):
                monkeypatch.setattr(CommitLog, "mark", original_mark)
                raise Stopped(log.path)
            original_mark(log, commit_id, details)

        monkeypatch.setattr(CommitLog, "mark", fail_once)

    return inject_failure
