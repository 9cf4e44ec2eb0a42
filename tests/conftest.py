import pytest

from tests.shops import make_edge_case_shop, write_shop
from tillscope import build_session

JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
        # The suite's many small queries run fastest with small memory pages and without the optimising JIT compiler.
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a small shop dataset with nulls, blanks, duplicates, ties and amounts that sum to zero."""
    return write_shop(tmp_path_factory.mktemp("awkward"), **make_edge_case_shop(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write a shop dataset with empty tables."""
    return write_shop(tmp_path_factory.mktemp("empty"))
