"""Run each corpus operator with its production settings on the tables in an input directory.

Queries return compact reports for comparing runs, with checksums in place of texts and token ids.
See each operator's docstring for how it handles edge cases.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.llm import personal_data, secret_scan
from channelkpi.llm.clustering import cluster_vectors, select_seeds_by_hash
from channelkpi.llm.exact_dedup import DigestIndex
from channelkpi.llm.mixing import assign_cyclic_weights, mix_sources
from channelkpi.llm.near_dedup import find_near_duplicates
from channelkpi.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from channelkpi.llm.piece_model import read_sentencepiece_model
from channelkpi.llm.quality import SiteExpressions, score_quality
from channelkpi.llm.sentence_pieces import decode_ids, encode_texts
from channelkpi.llm.sharding import assign_shards
from channelkpi.llm.token_files import read_token_files, write_token_files
from channelkpi.llm.tokens import TOKEN_ID_DTYPE, Encoder
from channelkpi.llm.top_k import quantize, top_k
from channelkpi.llm.vectors import IS_FINITE_SQL
from channelkpi.llm.whitening import fit_whitening, identity_error, with_deviation
from channelkpi.session import write_parquet
from channelkpi.sources.inputs import Inputs

# Documents have no URL, so use the source as the host and the language as the path.
DOCUMENT_SITE_EXPRESSIONS = SiteExpressions(host="source", path="lang")
NUM_SHARDS = 40
SEQUENCE_LENGTH = 1024
PACKING_EOS_ID = 2
TOKEN_FILE_EOS_ID = 0
EMBEDDING_SCALE = 64
QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBOURS = 20
FINE_QUANTIZATION_SCALE = 1024
WHITENING_OFFSET = 100_000
NUM_WHITENED_COMPONENTS = 8
CLUSTER_EMBEDDING_DIM = 64
NUM_CLUSTERS = 8
CLUSTER_ITERATIONS = 10
CLUSTER_SEED = 3


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table with all its columns."""
    return Inputs(spark, input_dir).read(table_name, None)


def get_table_version(spark: SparkSession, input_dir: str, table_name: str) -> int:
    """Return a fingerprint that changes when a non-empty file is added, removed or rewritten.

    It hashes file paths, sizes and modification times, so no data columns are read.
    """
    df = read_table(spark, input_dir, table_name)
    metadata = df.metadataColumn("_metadata")
    files_df = df.select(
        metadata.file_path, metadata.file_size, metadata.file_modification_time
    ).distinct()
    return files_df.selectExpr("nvl(bit_xor(xxhash64(*)), 0)").first()[0]


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component of near-duplicates."""
    return find_near_duplicates(read_table(spark, input_dir, "documents")).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def secret_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count and list the secrets in each document."""
    findings_df = secret_scan.find_secrets(read_table(spark, input_dir, "documents"))
    return _build_span_report(findings_df, secret_scan.PLAIN_SECRET_KINDS)


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality score and whether it passes the quality filter."""
    docs_df, labels_df = (
        read_table(spark, input_dir, table_name)
        for table_name in ("documents", "labels")
    )
    return score_quality(docs_df, labels_df, DOCUMENT_SITE_EXPRESSIONS).drop("row_key")


def exact_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate documents using a new digest index and report which copy of each text is kept."""
    dedup_results_df = DigestIndex(spark).add(read_table(spark, input_dir, "documents"))
    return dedup_results_df.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def balanced_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by size in bytes."""
    return assign_shards(
        read_table(spark, input_dir, "documents"), NUM_SHARDS, Encoder()
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "n_tokens",
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the placement of each document piece in packed sequences of 1,024 tokens."""
    return build_packing_report(read_table(spark, input_dir, "documents"))


def build_packing_report(
    docs_df: DataFrame, position: Column | None = None
) -> DataFrame:
    """Pack ``docs_df`` with the production settings, replacing token ids with a checksum per piece.

    If a document ``position`` is given, sequences are ordered by the position of their first piece.
    """
    pieces_df = tokenize_and_split(
        docs_df, Encoder(), PACKING_EOS_ID, SEQUENCE_LENGTH, position
    )
    return _pack_sequences(
        pieces_df.selectExpr("* EXCEPT (token_ids)", "crc32(token_ids) AS ids_crc32")
    )


def build_training_sequences(
    docs_df: DataFrame, position: Column | None = None
) -> DataFrame:
    """Pack documents as in `build_packing_report` and return the full token id sequences."""
    pieces_df = tokenize_and_split(
        docs_df, Encoder(), PACKING_EOS_ID, SEQUENCE_LENGTH, position
    )
    return assemble_sequences(_pack_sequences(pieces_df))


def _pack_sequences(pieces_df: DataFrame) -> DataFrame:
    order_by = ["position", "piece"] if "position" in pieces_df.columns else []
    return pack_pieces(pieces_df, SEQUENCE_LENGTH, order_by)


def token_file_contents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum."""
    output_dir = write_token_files(
        read_table(spark, input_dir, "documents"), Encoder(), TOKEN_FILE_EOS_ID
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3 and report each document's contribution and slots."""
    docs_df = read_table(spark, input_dir, "documents")
    mix = mix_sources(docs_df, assign_cyclic_weights(docs_df))
    columns = ("doc_id", "size", "source_size", "target", "taken", "source", "slots")
    return mix.documents.select(*columns)


def nearest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is a multiple of 20."""
    vectors_df = quantize(read_table(spark, input_dir, "embeddings"), EMBEDDING_SCALE)
    return top_k(
        vectors_df.filter(f"vec_id % {QUERY_SAMPLE_INTERVAL} = 0"),
        vectors_df,
        NUM_NEIGHBOURS,
    )


def personal_data_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count and list the PII spans in each document."""
    findings_df = personal_data.find_personal_data(
        read_table(spark, input_dir, "documents")
    )
    return _build_span_report(findings_df, personal_data.PII_KINDS)


def whitened_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top eight whitened components of each finite embedding, one component per row.

    Before whitening, vectors are zero-padded to the maximum dimension and each element ``c`` is
    quantized as ``floor(1024 * c) + 100000``. Vectors whose scaled values exceed 62 bits are dropped.
    """
    embeddings_df = read_table(spark, input_dir, "embeddings")
    finite_df = embeddings_df.selectExpr("vec_id", "embedding AS vector").filter(
        IS_FINITE_SQL
    )
    dimension = finite_df.selectExpr("nvl(max(size(vector)), 0)").first()[0]
    padded_sql = f"concat(CAST(vector AS array<double>), array_repeat(0D, {dimension} - size(vector)))"
    quantized_sql = f"IF(abs({FINE_QUANTIZATION_SCALE} * c) < {2.0**62}, floor({FINE_QUANTIZATION_SCALE} * c), NULL)"
    shifted_sql = (
        f"transform({padded_sql}, c -> {quantized_sql} + {WHITENING_OFFSET}) AS vector"
    )
    vectors_df = write_parquet(finite_df.selectExpr("vec_id", shifted_sql)).filter(
        IS_FINITE_SQL
    )
    whitening = fit_whitening(vectors_df, NUM_WHITENED_COMPONENTS)
    whitened_df = write_parquet(whitening.apply(with_deviation(vectors_df)))
    return whitened_df.select(
        "*", F.posexplode("vector").alias("place", "whitened")
    ).select(
        "vec_id",
        F.expr("place + 1 AS component"),
        F.lit(whitening.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.lit(whitening.explained)
        .cast("array<double>")[F.col("place")]
        .alias("explained"),
        F.lit(identity_error(whitened_df)).alias("identity_error"),
    )


def embedding_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each finite 64-dimensional embedding to one of eight clusters after ten iterations."""
    vectors_df = quantize(
        read_table(spark, input_dir, "embeddings"), FINE_QUANTIZATION_SCALE
    )
    vectors_df = vectors_df.filter(F.size("vector") == CLUSTER_EMBEDDING_DIM)
    clustering = cluster_vectors(
        vectors_df,
        select_seeds_by_hash(vectors_df, NUM_CLUSTERS, CLUSTER_SEED),
        CLUSTER_ITERATIONS,
    )
    inertias = [F.lit(inertia).cast("bigint") for inertia in clustering.inertias()]
    centroid_digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]
    cluster_id = F.col("cluster")
    return clustering.assignments.select(
        "*",
        F.array(inertias).cast("array<bigint>")[cluster_id].alias("cluster_inertia"),
        reduce(F.try_add, inertias, F.lit(0).cast("bigint")).alias("inertia"),
        F.lit(centroid_digests)
        .cast("array<string>")[cluster_id]
        .alias("centroid_sha256"),
    )


def piece_round_trips(spark: SparkSession, input_dir: str) -> DataFrame:
    """Round-trip each document through SentencePiece and hash the token ids and decoded text."""
    model = read_sentencepiece_model()
    encoded_df = encode_texts(read_table(spark, input_dir, "documents"), model)
    return decode_ids(encoded_df, model).selectExpr(
        "doc_id",
        f"length(token_ids) div {TOKEN_ID_DTYPE.itemsize} AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def _build_span_report(findings_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Count and hash the ``plain`` spans, and list all spans as ``kind:start:end``."""

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"

    return findings_df.selectExpr(
        "*", "filter(spans, s -> s.plain) AS base"
    ).selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ],
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )
