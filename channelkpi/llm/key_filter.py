"""A Bloom filter of row keys in plain SQL, by which a scan leaves most texts out of a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelkpi.operators.reshape import collect_ordered
from channelkpi.session import materialize

# The filter is an array of 64-bit words, of 8 MB at most. A key sets a few bits of one word.
MAX_WORDS = 1 << 20
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4

# With more keys per word than this, the filter would pass too many others to be worth a scan.
_SATURATED_WORD_BITS = 24


def might_contain_key(keys: DataFrame) -> Column:
    """Test whether a ``row_key`` may be one of ``keys``. It holds for all of them and few others.

    For over some 25 million keys it holds for every row.
    """
    count = keys.count()
    if count > _SATURATED_WORD_BITS * MAX_WORDS:
        return F.lit(True)
    words = min(count // _KEYS_PER_WORD + 1, MAX_WORDS)
    word = F.expr(f"int(pmod(xxhash64(row_key), {words}))")
    bits = F.expr(
        " | ".join(f"shiftleft(1L, hash(row_key, {n}))" for n in range(_BITS_PER_KEY))
    )
    empty = keys.sparkSession.range(words).selectExpr("int(id) AS word", "0L AS bits")
    marks = empty.union(keys.select(word, bits))
    filled = marks.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    array = materialize(
        filled.agg(collect_ordered("bits", "word").alias("words"))
    ).scalar()
    return F.get(array, word).bitwiseAND(bits) == bits
