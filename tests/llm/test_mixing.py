"""Tests for source mixing: hand-computed targets, schedule blocks and even interleaving."""

from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from channelkpi.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    get_mixed_documents,
)
from channelkpi.llm.queries import source_mix
from tests.llm.corpus import (
    make_doc,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
    count_by_columns,
)
from tests.llm.plain import split_words
from tests.support.compare import collect_by_key


def check_words_per_source(rows):
    """Assert that targets and repetition caps are met; return the sampled word count per source."""
    words_by_source = Counter()
    for row in rows:
        assert 0 <= row.taken <= 3 * row.size
        words_by_source[row.source] += row.taken
    assert all(abs(words_by_source[row.source] - row.target) <= 0.5 for row in rows)
    return words_by_source


def van_der_corput_schedule(block_counts):
    """Return the source assigned to each slot, given the number of blocks per source."""
    ends = list(accumulate(block_counts.values()))
    slot_sources = []
    scale = 2 ** (ends[-1] - 1).bit_length()
    for index in range(scale):
        point = sum(
            int(bit) / 2**position for position, bit in enumerate(f"{index:b}"[::-1], 1)
        )
        if point * scale < ends[-1]:
            slot_sources.append(list(block_counts)[bisect_right(ends, point * scale)])
    return slot_sources


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "🙂", "B", "\N{REPLACEMENT CHARACTER}", "", "b"]
    weights = assign_cyclic_weights(
        make_docs_df(spark, [make_doc(1, "", source) for source in sources])
    )
    expected = {"": 1, "B": 2, "b": 3, "\N{REPLACEMENT CHARACTER}": 1, "🙂": 2, None: 3}
    assert collect_by_key(weights, "source", "weight") == expected


def test_redistributes_excess_and_interleaves_sources_evenly(scattered):
    # Source c is capped at 300 of the 7,000 words. Redistributing the excess raises b's share
    # from 2,000 to 3,350, above its own cap of 2,400.
    counts = {"a": 300, "b": 80, "c": 10, "d": 310}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = make_docs_df(
        scattered,
        [make_doc(n, generate_text(10, n), source) for n, source in enumerate(sources)],
    )
    mix = mix_sources(docs, assign_cyclic_weights(docs), block_words=16)
    targets = {"a": 2150, "b": 2400, "c": 300, "d": 2150}
    assert check_words_per_source(mix.documents.collect()) == targets

    schedule = mix.schedule.orderBy("slot", "offset").collect()
    blocks, words_used = defaultdict(list), Counter()
    for row in schedule:
        assert row.offset == sum(segment.length for segment in blocks[row.slot])
        blocks[row.slot].append(row)
        words_used.update(
            (row.doc_id, row.epoch, row.start + n) for n in range(row.length)
        )
    assert (
        set(words_used.values()) == {1}
        and max(word_index for *_, word_index in words_used) == 9
    )
    assert list(blocks) == list(range(135 + 150 + 19 + 135))
    assert sum(sum(row.length for row in block) != 16 for block in blocks.values()) == 3

    slot_counts = Counter()
    for slot, block in blocks.items():
        (source,) = {row.source for row in block}
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[name] - (slot + 1) * targets[name] / 7000) < 4
            for name in targets
        )

    repartitioned_mix = mix_sources(
        docs.repartition(4), assign_cyclic_weights(docs), block_words=16
    )
    assert repartitioned_mix.schedule.orderBy("slot", "offset").collect() == schedule
    mixed_rows = get_mixed_documents(docs, mix).collect()
    assert count_by_columns(mixed_rows, "source") == {
        (name,): words // 10 for name, words in targets.items()
    }


def test_caps_oversized_budget_and_skips_unweighted_sources(spark):
    docs = make_docs_df(
        spark,
        [
            make_doc(1, "x y", "a"),
            make_doc(2, "x", "b"),
            make_doc(3, "x", "c"),
            make_doc(4, "", "d"),
        ],
    )
    weights = spark.sql(
        "VALUES ('a', 1), ('a', 1), ('b', 0), ('d', 1) AS t (source, weight)"
    )
    mix = mix_sources(docs, weights, budget=10)
    assert collect_by_key(mix.documents, "doc_id", "taken") == {1: 6, 2: 0, 3: 0, 4: 0}


def test_mixes_edge_case_rows(spark):
    rows = [
        {**row, "size": len(split_words(row["text"]))} for row in make_edge_case_docs()
    ]
    docs = make_docs_df(spark, rows)
    mix = mix_sources(docs, assign_cyclic_weights(docs))
    actual = mix.documents.collect()
    assert count_by_columns(actual, "doc_id", "source", "size") == count_by_columns(
        rows, "doc_id", "source", "size"
    )
    assert check_words_per_source(actual) == {None: 3 * 34, "web": 60_153 - 2 * 34}
    mixed_rows = get_mixed_documents(docs, mix).collect()
    assert set(mixed_rows) <= set(docs.collect()) and all(
        split_words(row.text) for row in mixed_rows
    )
    assert count_by_columns(mixed_rows, "source")[None,] == 3


def test_source_mix_allocates_full_word_budget(spark, sample_dir, sample_docs):
    actual = source_mix(spark, sample_dir).collect()
    sizes = {row["doc_id"]: len(split_words(row["text"])) for row in sample_docs}
    assert {row.doc_id: row.size for row in actual} == sizes
    block_counts = {
        name: -(-words // 1024)
        for name, words in sorted(check_words_per_source(actual).items())
    }
    slot_sources = sorted({(slot, row.source) for row in actual for slot in row.slots})
    assert slot_sources == list(enumerate(van_der_corput_schedule(block_counts)))
    targets = sorted({(row.source, row.source_size, row.target) for row in actual})
    assert sum(target for *_, target in targets) == pytest.approx(sum(sizes.values()))
    words_per_weight = max(
        target / (n % 3 + 1) for n, (*_, target) in enumerate(targets)
    )
    for n, (_, size, target) in enumerate(targets):
        assert target == pytest.approx(min(words_per_weight * (n % 3 + 1), 3 * size))
