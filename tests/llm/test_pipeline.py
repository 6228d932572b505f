"""Tests for the five pipeline stages on a corpus with known defects, and all jobs on empty tables."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from channelkpi import Store
from channelkpi.llm import queries
from channelkpi.llm.mixing import assign_cyclic_weights, mix_sources
from channelkpi.llm.tokens import TOKEN_ID_DTYPE
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    SCHEMA,
    make_doc,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
    count_by_columns,
)
from tests.llm.plain import ids_of
from tests.support.ahead import precompute_for_tests

JOBS = {
    "pipeline": corpus_pipeline.run,
    "near_duplicates": queries.near_duplicates,
    "quality_scores": queries.quality_scores,
    "exact_duplicates": queries.exact_duplicates,
    "packed_pieces": queries.packed_pieces,
    "source_mix": queries.source_mix,
    "secret_findings": queries.secret_findings,
    "personal_data_findings": queries.personal_data_findings,
    "balanced_shards": queries.balanced_shards,
    "token_file_contents": queries.token_file_contents,
    "nearest_vectors": queries.nearest_vectors,
}


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, out):
    clean_docs = [
        make_doc(n, generate_text(120, n), "rare" if n < 4 else "web")
        for n in range(60)
    ]
    # Deliberately low-quality documents.
    spam_docs = [make_doc(100 + n, "BUY!! $$$ " * (20 + n)) for n in range(20)]
    exact_duplicate = make_doc(200, clean_docs[5]["text"].replace(" ", "", 1))
    near_duplicate = make_doc(201, clean_docs[6]["text"] + " More at the end.")
    rows = [
        *clean_docs,
        *spam_docs,
        exact_duplicate,
        near_duplicate,
        *make_edge_case_docs(300),
    ]
    make_docs_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels = {"doc_id": [*range(40), *range(100, 112)], "quality": [1] * 40 + [0] * 12}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")

    packed_df = corpus_pipeline.run(spark, str(tmp_path), out)

    store = Store(spark, out)
    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(
        store.read(name).columns == [*SCHEMA.names, *CONFLICTING_COLUMNS]
        for name in stage_names
    )
    quality_filtered, exact_deduped, near_deduped, mixed = (
        store.read(name).collect() for name in stage_names
    )

    def get_dropped_ids(before, after):
        return {
            doc_id
            for (doc_id,) in count_by_columns(before, "doc_id")
            - count_by_columns(after, "doc_id")
        }

    assert get_dropped_ids(rows, quality_filtered) == {
        *range(100, 120),
        300,
        301,
        302,
        None,
    }
    assert get_dropped_ids(quality_filtered, exact_deduped) == {200, 305}
    assert get_dropped_ids(exact_deduped, near_deduped) == {201}
    assert set(mixed) <= set(near_deduped)
    assert all(
        count == (3 if row.source != "web" else 1)
        for row, count in Counter(mixed).items()
    )

    token_counts = Counter()
    for row in mixed:
        token_counts[row.doc_id] += len(ids_of(row.text)) + 1
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == token_counts
    assert (
        corpus_pipeline.run(spark, str(tmp_path), out).inputFiles()
        == packed_df.inputFiles()
    )


def test_sequences_follow_mix_schedule_and_separate_repeats(scattered, tmp_path):
    # Each text yields one full-length piece. The source shares are 1/6, 2/6 and 3/6, so "c" is
    # upsampled 3x.
    sources = ["a"] * 110 + ["b"] * 40 + ["c"] * 30
    rows = [
        make_doc(n, generate_text(600, n), source) for n, source in enumerate(sources)
    ]
    docs = make_docs_df(scattered, rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    packed_df = corpus_pipeline.run(
        scattered, str(tmp_path), stages=corpus_pipeline.STAGES[-2:]
    )

    pieces = packed_df.orderBy("sequence_id").collect()
    schedule = mix_sources(docs, assign_cyclic_weights(docs)).schedule.filter(
        "start = 0"
    )
    scheduled_ids = [row.doc_id for row in schedule.orderBy("slot", "offset").collect()]
    assert [piece.doc_id for piece in pieces if piece.length == 1024] == scheduled_ids
    token_counts = Counter()
    sequence_ids_by_piece = defaultdict(list)
    block_tokens = len(ids_of(generate_text(1024, 0)))
    for piece in pieces:
        token_counts[sources[piece.doc_id]] += piece.length
        sequence_ids_by_piece[piece.doc_id, piece.piece].append(piece.sequence_id)
        for weight, source in enumerate("abc", 1):
            assert (
                abs(token_counts[source] - token_counts.total() * weight / 6)
                < 4 * block_tokens
            )
    gaps = [
        later - earlier
        for ids in sequence_ids_by_piece.values()
        for earlier, later in pairwise(ids)
    ]
    assert sum(gap <= 1 for gap in gaps) < 0.05 * len(gaps)


def test_restart_reruns_only_stages_with_changed_input(spark, tmp_path, out):
    def write_input(table_name, *ids):
        table = pa.table({"doc_id": pa.array(ids, pa.int64())})
        conflicting_table = table.append_column("_metadata", table["doc_id"])
        pq.write_table(conflicting_table, tmp_path / f"{table_name}.parquet")

    def run_stages(stage_names):
        executed = []

        def make_stage(name):
            return name, lambda spark, docs, folder: executed.append(name) or docs

        result_df = corpus_pipeline.run(
            spark, str(tmp_path), out, [make_stage(name) for name in stage_names]
        )
        return "".join(executed), result_df.count()

    write_input("documents", 1)
    write_input("labels")
    assert run_stages("a") == ("a", 1)
    assert run_stages("abc") == ("bc", 1)
    assert run_stages("abc") == ("", 1)
    assert run_stages("ac") == ("c", 1)
    write_input("documents", 1, 2)
    assert run_stages("ac") == ("ac", 2)
    write_input("labels", 1)
    assert run_stages("ac") == ("ac", 2)


@pytest.mark.parametrize(
    "rows", [make_edge_case_docs(), []], ids=["odd rows", "no rows"]
)
def test_training_sequences_contain_every_piece_of_every_row(spark, rows):
    actual, expected = Counter(), Counter()
    for sequence in corpus_pipeline.pack_token_ids(
        spark, make_docs_df(spark, rows), ""
    ).collect():
        ids = np.frombuffer(sequence.token_ids, TOKEN_ID_DTYPE)
        assert len(ids) <= 1024
        actual.update(
            tuple(piece.tolist()) for piece in np.split(ids, sequence.starts[1:])
        )
    for row in rows:
        ids = (*ids_of(row["text"] or ""), 2)
        expected.update(
            ids[max(end - 1024, 0) : end] for end in range(len(ids), 0, -1024)
        )
    assert actual == expected


@pytest.fixture(scope="module")
def odd_results(request, spark, tmp_path_factory):
    labels_dir = tmp_path_factory.mktemp("labels")
    stages = dict(corpus_pipeline.STAGES)
    pq.write_table(
        pa.table({"doc_id": [5], "quality": [1]}), labels_dir / "labels.parquet"
    )
    docs = make_docs_df(spark, make_edge_case_docs(0))
    return precompute_for_tests(
        request, lambda name: stages[name](spark, docs, str(labels_dir)).collect()
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality", [3, 4, 5, 5, 6, 6, None]),
        ("exact_dedup", [2, 3, 4, 5, 6, 6, None]),
        ("near_dedup", [0, 1, 2, 3, 4, 5, 6, 6, None, None]),
    ],
)
def test_filter_stage_handles_edge_case_rows_in_isolation(odd_results, name, ids):
    kept_rows = odd_results[name].result()
    assert Counter(row.doc_id for row in kept_rows) == Counter(ids)
    assert not count_by_columns(kept_rows, *SCHEMA.names) - count_by_columns(
        make_edge_case_docs(0), *SCHEMA.names
    )
    assert set(count_by_columns(kept_rows, *CONFLICTING_COLUMNS)) == {
        ("extra",) * len(CONFLICTING_COLUMNS)
    }


@pytest.fixture(scope="module")
def empty_results(request, spark, small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_corpus")
    for table in ("documents", "labels", "embeddings"):
        schema = pq.read_schema(f"{small_dir}/{table}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{table}.parquet")
    return precompute_for_tests(
        request, lambda name: JOBS[name](spark, str(data_dir)).collect()
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_return_empty_results(empty_results, name):
    assert empty_results[name].result() == []
