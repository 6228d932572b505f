import pytest

from channelkpi.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import get_data_dir, write_tables
from tests.support.settings import MULTI_PARTITION_CONF, settings

# The tests run thousands of tiny jobs, so the optimising JIT compiler is not worth its overhead.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        build_session("channelkpi tests", "local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def scattered(spark):
    """Yield the session configured to split small inputs across partitions like large ones."""
    with settings(spark, MULTI_PARTITION_CONF):
        yield spark


@pytest.fixture(scope="session")
def data_root():
    return get_data_dir()


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes rows to a new input directory, leaving other tables empty."""
    return lambda **table_rows: write_tables(
        tmp_path_factory.mktemp("input"), **table_rows
    )


@pytest.fixture
def out(tmp_path):
    """Return a job output path that does not exist yet."""
    return str(tmp_path / "out")
