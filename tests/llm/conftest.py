import pyarrow.parquet as pq
import pytest

from channelkpi.llm.tokens import Encoder


@pytest.fixture(scope="session")
def encoder():
    return Encoder()


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_docs(small_dir):
    return pq.read_table(f"{small_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
