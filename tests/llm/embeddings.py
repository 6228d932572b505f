"""Helpers for building small tables of synthetic vectors."""

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the vector operators use internally.
CONFLICTING_COLUMNS = "block cells cluster digest distance place share shard tiles total vec_ids x".split()


def make_vector_df(spark, rows, element_type=pa.int64()):
    """Build a multi-partition DataFrame from ``(vec_id, vector)`` pairs, with extra columns."""
    schema = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(element_type)})
    table = pa.Table.from_pylist(
        [{"vec_id": n, "vector": vector} for n, vector in rows], schema
    )
    extra_columns = [f"'extra' AS {name}" for name in CONFLICTING_COLUMNS]
    return spark.createDataFrame(table).selectExpr("*", *extra_columns).repartition(3)


def write_embeddings(data_dir, rows):
    """Write ``(vec_id, embedding)`` pairs as the ``embeddings`` table and return its directory."""
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "n": pa.int8()}
    )
    records = [
        {"vec_id": vec_id, "embedding": embedding, "n": 1} for vec_id, embedding in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, schema), data_dir / "embeddings.parquet"
    )
    return str(data_dir)


def read_embeddings(data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet")
    return list(
        zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist(), strict=True)
    )
