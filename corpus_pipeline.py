"""From raw documents to packed training sequences, in five stages.

Each stage consumes the full output of the previous one. All but the last return input rows with
every column preserved, regardless of its name. Texts are never truncated, and empty input produces
empty output at every stage. Mixing writes rows in schedule order and sequences are numbered in that
order, so any long range of consecutive sequences matches the target source weights.

    spark-submit --conf spark.checkpoint.dir=SHARED_DIR corpus_pipeline.py INPUT_DIR OUTPUT_DIR

The last stage outputs each chunk's position. With ``--token-ids`` it writes the sequences instead.
Every stage configures the session to use small text batches; `run` unsets these settings on exit.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from channelkpi.llm.batches import configure_text_batches
from channelkpi.llm.exact_dedup import drop_exact_duplicates
from channelkpi.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    get_mixed_documents,
)
from channelkpi.llm.near_dedup import drop_near_duplicates
from channelkpi.llm.quality import drop_low_quality
from channelkpi.llm.queries import (
    DOCUMENT_SITE_EXPRESSIONS,
    build_packing_report,
    read_table,
    get_table_version,
    build_training_sequences,
)
from channelkpi.llm.rows import row_write_order
from channelkpi.session import build_session
from channelkpi.sources.store import Store

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on ``labels`` in ``sf_dir``.

    Null, empty and whitespace-only texts are dropped. Duplicate rows are either all kept or all
    dropped. IDs, sources and languages may be null.
    """
    configure_text_batches(spark)
    return drop_low_quality(
        docs, read_table(spark, sf_dir, "labels"), DOCUMENT_SITE_EXPRESSIONS
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by lowest ID.

    Null text is treated as empty, null IDs sort last, and identical rows are reduced to one.
    """
    configure_text_batches(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each group of near-duplicate texts.

    Null IDs sort last. Texts with no words are all kept; other identical rows are reduced to one.
    """
    configure_text_batches(spark)
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents, up to three times each, to match cyclic source weights 1, 2, 3.

    Texts with no words are dropped, and the null source sorts last. Each row is a separate
    document, regardless of its ID. Rows are returned in schedule order, which has no ties.
    """
    configure_text_batches(spark)
    return get_mixed_documents(docs, mix_sources(docs, assign_cyclic_weights(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicates, into 1,024-token sequences.

    A null or empty text becomes a single EOS token, and long texts are split into as many chunks as
    needed. Sequences are numbered by the position of their first chunk's document in the stored
    ``docs``.
    """
    configure_text_batches(spark)
    return build_packing_report(docs, row_write_order(docs))


def pack_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack like `pack_sequences`, but return each sequence's token IDs and chunk start offsets."""
    configure_text_batches(spark)
    return build_training_sequences(docs, row_write_order(docs))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]
TRAINING_STAGES = [*STAGES[:-1], ("sequences", pack_token_ids)]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    stages: Sequence[Stage] = STAGES,
) -> DataFrame:
    """Apply ``stages`` to the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage's output is checkpointed as a Parquet table in the store at ``output_dir`` and read
    back by the next stage. A rerun on the same store skips completed stages, unless the input files
    or the names of their upstream stages have changed.
    """
    store = Store(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    input_tables = ("documents", "labels") if output_dir else ()
    lineage = [get_table_version(spark, sf_dir, table) for table in input_tables]
    conf_keys = configure_text_batches(spark)
    try:
        for name, stage in stages:
            lineage = [*lineage, name]
            if store.notes.get(name) != lineage:
                store.replace(name, stage(spark, docs, sf_dir))
                store.commit(**{name: lineage})
            docs = store.read(name)
    finally:
        for key in conf_keys:
            spark.conf.unset(key)
    return docs


def main() -> None:
    """Parse the command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input_dir", help="folder of the tables documents and labels")
    parser.add_argument("output_dir", help="store that gets one table per stage")
    parser.add_argument(
        "--token-ids", action="store_true", help="end with the table sequences"
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline").getOrCreate()
    stages = TRAINING_STAGES if args.token_ids else STAGES
    run(spark, args.input_dir, args.output_dir, stages)


if __name__ == "__main__":
    main()
