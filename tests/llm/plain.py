"""Naive Python reference implementations of the operators."""

import os
import re
import zlib
from functools import cache
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(text, width=5):
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def is_near_duplicate(left, right):
    return bool(left) and 100 * len(left & right) >= 75 * len(left | right)


def find_near_duplicate_groups(texts):
    """Return each text's connected component in the near-duplicate graph, as a set of indices."""
    shingles = [make_shingles(text) for text in texts]
    groups = [frozenset([index]) for index in range(len(shingles))]
    for a, b in combinations(range(len(shingles)), 2):
        sizes = sorted([len(shingles[a]), len(shingles[b])])
        if (
            b not in groups[a]
            and 2 * sizes[0] >= sizes[1]
            and is_near_duplicate(shingles[a], shingles[b])
        ):
            merged = groups[a] | groups[b]
            for index in merged:
                groups[index] = merged
    return groups


def vocabulary_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(vocabulary_path(name))


@cache
def ids_of(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()
