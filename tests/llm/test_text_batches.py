"""Tests for the batch size limits that bound how much text pipeline stages hold in memory."""

import pyarrow as pa
import pytest

import corpus_pipeline
from channelkpi.llm.batches import TEXT_BATCH_SETTINGS
from tests.support.settings import settings


@pytest.fixture
def long_texts(spark, tmp_path):
    """Yield a directory with 16 MB of synthetic documents, using Spark's default batch sizes."""
    columns = "id AS doc_id", "repeat(md5(string(id)), 500) AS text"
    spark.range(0, 1000, 1, 1).selectExpr(*columns).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with settings(spark, dict.fromkeys(TEXT_BATCH_SETTINGS)):
        yield str(tmp_path)


def test_stage_limits_arrow_batch_size_for_full_texts(spark, long_texts):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    docs = spark.read.parquet(f"{long_texts}/documents.parquet")
    corpus_pipeline.remove_exact_copies(spark, docs, long_texts)
    batch_sizes = [
        row.size for row in docs.mapInArrow(measure_batches, "size bigint").collect()
    ]
    assert sum(batch_sizes) == 16_000_000 and max(batch_sizes) < 3_000_000


def test_run_respects_and_restores_session_batch_settings(spark, long_texts):
    def get_batch_settings():
        return [spark.conf.get(name, None) for name in TEXT_BATCH_SETTINGS]

    def capture_settings(session, docs, folder):
        settings_during_run.extend(get_batch_settings())
        return docs

    settings_during_run = []
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", "100")
    corpus_pipeline.run(spark, long_texts, stages=[("noted", capture_settings)])
    assert settings_during_run == ["100", "2m"] and get_batch_settings() == [
        "100",
        None,
    ]
