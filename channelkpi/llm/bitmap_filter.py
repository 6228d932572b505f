"""Generate candidate pairs within large groups of shingle sets, without shuffling their texts.

Implements the bitmap filter of Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact set
similarity joins with bitwise operations" (2020). Each shingle flips one bit of its set's bitmap, so
the Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
difference, and the filter has no false negatives. It separates pages built from the same template,
which share too many bands, prefixes and registers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from channelkpi.llm.batches import CHUNK_BYTES, iter_text_chunks
from channelkpi.llm.hyperminhash import (
    REGISTER_DTYPE,
    HyperMinHash,
    may_reach_threshold,
)
from channelkpi.llm.rows import explode_range, stored
from channelkpi.llm.shingles import build_shingle_sets

_BITS_PER_SHINGLE = 4
_PAIR_BATCH_SIZE = 1 << 16
_PASSTHROUGH_COLUMNS = ("family", "node", "n_shingles")
_PARTNER_SCHEMA = pa.schema(
    dict.fromkeys(("family", "node", "partner"), pa.int64())
    | {"distance": pa.int32(), "is_likely": pa.bool_()}
)


@dataclass(frozen=True)
class BitmapFilter:
    """Candidate filter for sets of ``width``-word shingles at a Jaccard threshold of ``percent``.

    A block holds about ``block_sets`` signatures or ``block_bytes`` of bitmaps, whichever is less.
    """

    width: int
    percent: int
    sketch: HyperMinHash
    block_sets: int
    block_bytes: int = 1 << 22

    def outlines(self, sets_df: DataFrame) -> DataFrame:
        """Replace ``text`` with a signature: ``registers`` and a ``bitmap`` sized per family."""
        bits_sql = (
            f"greatest(pow(2, ceil(log2({_BITS_PER_SHINGLE} * avg(n_shingles)))), 64)"
        )
        bitmap_sizes = stored(
            sets_df.groupBy("family").agg(F.expr(f"bigint({bits_sql}) AS bits"))
        )

        def build_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches, CHUNK_BYTES):
                shingles = build_shingle_sets(chunk["text"], self.width)
                registers = [row.tobytes() for row in self.sketch.registers(shingles)]
                bitmaps = list(map(_build_bitmap, shingles, chunk["bits"].to_pylist()))
                passthrough = {name: chunk[name] for name in _PASSTHROUGH_COLUMNS}
                yield pa.record_batch(
                    {**passthrough, "registers": registers, "bitmap": bitmaps}
                )

        columns = [
            *[f"{name} bigint" for name in _PASSTHROUGH_COLUMNS],
            "registers binary",
            "bitmap binary",
        ]
        texts = sets_df.select(*_PASSTHROUGH_COLUMNS, "text").join(
            bitmap_sizes, "family"
        )
        return texts.mapInArrow(build_signatures, ", ".join(columns))

    def partners(self, signatures: DataFrame, k: int) -> DataFrame:
        """Find the nearest candidates in the same ``family`` for each row flagged ``seeking``.

        Candidates come from a different ``component``, with at most ``k`` per block. If both rows
        are ``seeking``, only the larger node can return the smaller as a candidate. ``is_likely``
        is whether the pair passes the collision-corrected similarity estimate.
        """

        def block_count_sql(condition: str) -> str:
            by_count = f"count_if({condition}) / {self.block_sets}"
            by_size = f"sum(IF({condition}, length(bitmap), 0)) / {self.block_bytes}"
            return f"ceil(greatest({by_count}, {by_size}))"

        grid_sizes = signatures.groupBy("family").agg(
            F.expr(f"{block_count_sql('true')} AS blocks"),
            F.expr(f"{block_count_sql('seeking')} AS batches"),
        )
        members = signatures.join(stored(grid_sizes.where("batches > 0")), "family")
        targets = members.selectExpr("*", "pmod(xxhash64(node), blocks) AS block")
        queries = members.where("seeking").selectExpr(
            "*", "pmod(xxhash64(node), batches) AS batch"
        )

        def find_candidates(tile: pa.Table) -> pa.Table:
            is_query = pc.field("is_guest")
            candidates = self._meet(tile.filter(is_query), tile.filter(~is_query), k)
            return pa.Table.from_batches(candidates, _PARTNER_SCHEMA)

        queries = explode_range(queries, "block", "0L", "blocks - 1").withColumn(
            "is_guest", F.lit(True)
        )
        targets = explode_range(targets, "batch", "0L", "batches - 1").withColumn(
            "is_guest", F.lit(False)
        )
        tiles = queries.unionByName(targets).groupBy("family", "block", "batch")
        return tiles.applyInArrow(find_candidates, from_arrow_schema(_PARTNER_SCHEMA))

    def _meet(
        self, queries: pa.Table, targets: pa.Table, k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield candidate pairs, comparing small query batches with all targets to bound memory."""
        if not len(queries) or not len(targets):
            return
        target = _to_numpy_arrays(targets)
        target_words = target["bitmap"].T.copy()
        batch_size = max(_PAIR_BATCH_SIZE // len(targets), 1)
        for start in range(0, len(queries), batch_size):
            query = _to_numpy_arrays(queries[start : start + batch_size])
            distances = np.zeros((len(query["node"]), len(targets)), np.int32)
            for query_word, target_word in zip(
                query["bitmap"].T, target_words, strict=True
            ):
                distances += np.bitwise_count(query_word[:, None] ^ target_word)

            size_sums = query["n_shingles"][:, None] + target["n_shingles"]
            is_candidate = distances <= (100 - self.percent) * size_sums // (
                100 + self.percent
            )
            is_candidate &= query["component"][:, None] != target["component"]
            is_candidate &= (query["node"][:, None] > target["node"]) | ~target[
                "seeking"
            ]
            query_idx, target_idx = _find_k_nearest(distances, is_candidate, k)
            estimate = self.sketch.estimate(
                *(query["registers"][query_idx], query["n_shingles"][query_idx]),
                *(target["registers"][target_idx], target["n_shingles"][target_idx]),
            )
            pairs = [
                query["family"][query_idx],
                query["node"][query_idx],
                target["node"][target_idx],
            ]
            metrics = [
                distances[query_idx, target_idx],
                may_reach_threshold(self.percent / 100, *estimate),
            ]
            yield pa.record_batch([*pairs, *metrics], schema=_PARTNER_SCHEMA)


def _find_k_nearest(
    distances: np.ndarray, mask: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the row and column indices of each row's ``k`` smallest distances within ``mask``."""
    rows, columns = np.nonzero(mask)
    sorted_columns = columns[np.lexsort((distances[mask], rows))]
    in_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[in_top_k], sorted_columns[in_top_k]


def _build_bitmap(shingles: np.ndarray, bits: int) -> bytes:
    flip_counts = np.bincount(
        (shingles % np.uint64(bits)).astype(np.int64), minlength=bits
    )
    return np.packbits(flip_counts & 1).tobytes()


def _to_numpy_arrays(signatures: pa.Table) -> dict[str, np.ndarray]:
    """Convert columns to NumPy arrays; binary ones become matrices with one row per signature."""
    arrays = {name: signatures[name].to_numpy() for name in signatures.column_names}
    for name, dtype in (("bitmap", np.uint64), ("registers", REGISTER_DTYPE)):
        arrays[name] = np.frombuffer(b"".join(arrays[name]), dtype).reshape(
            len(signatures), -1
        )
    return arrays
