"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
from collections import Counter

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "lang": pa.string(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key row_no digest document count size length kept node host path spans shard slot "
    "offset sequence_id weight target score rank name _slice _place"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
_STOP_WORDS = "a an and in is of on the to".split()


def words(count, seed):
    """Generate synthetic words. Outputs for different seeds share almost no 5-grams."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_text(num_words, seed):
    """Generate synthetic text in twelve-word sentences."""
    tokens = words(num_words, seed)
    return " ".join(
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    )


def make_doc(doc_id, text, source="web", lang="en"):
    return {"doc_id": doc_id, "text": text, "source": source, "lang": lang}


def make_edge_case_docs(first_id=9000):
    """Return rows with nulls, empty and very long texts, duplicate rows and duplicate IDs."""
    duplicate_doc = make_doc(first_id + 5, generate_text(30, "repeated"))
    return [
        make_doc(first_id, None),
        make_doc(first_id + 1, ""),
        make_doc(first_id + 2, " \t\n\x0b\x0c\r"),
        make_doc(first_id + 3, generate_text(60_000, "long")),
        make_doc(
            first_id + 4,
            "naïve 世界 🙂 \x00 " + generate_text(30, "foreign"),
            source=None,
            lang=None,
        ),
        duplicate_doc,
        duplicate_doc,
        make_doc(first_id + 6, generate_text(30, "one of an id")),
        make_doc(first_id + 6, generate_text(31, "other of an id")),
        make_doc(None, generate_text(32, "no id")),
        make_doc(None, None, None, None),
    ]


def make_docs_df(spark, rows):
    """Build a multi-partition documents DataFrame with extra columns to test name collisions."""
    table = pa.Table.from_pylist(list(rows), SCHEMA)
    extra_columns = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
    return spark.createDataFrame(table).selectExpr("*", *extra_columns).coalesce(3)


def count_by_columns(rows, *columns):
    """Count rows (dicts or Spark Rows) grouped by the given columns."""
    return Counter(tuple(row[name] for name in columns) for row in rows)
