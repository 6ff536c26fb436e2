"""Near-duplicate documents by SimHash fingerprints within a few bits.

A fingerprint has 64 bits, each decided by a majority of the hashes of a
text's word shingles.  Fingerprints within the allowed distance are found by
ball hashing from both sides: every distinct fingerprint emits all variants
within half the distance, and two fingerprints that meet in a variant are a
candidate pair, which an exact bit count verifies.

Of two fingerprints within a distance d, the upper or the lower 32 bits differ
in at most d // 2 places.  So variants are made of each half on its own: for
three bits that is 33 variants of a half instead of 2,081 of the whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.llm.components import connected_components
from dimloom.llm.storage import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

#: Bytes to normalised bytes: A-Z to a-z, all others to themselves.
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint_of(raw: bytes, shingle: int) -> int:
    """The fingerprint of one text as a signed 64-bit integer."""
    words = raw.translate(_LOWER).split()
    if not words:
        return 0
    text = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(text, np.uint8) == 32).tolist()
    starts, ends = [0] + [g + 1 for g in gaps], gaps + [len(text)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(text[a:b], HASH_SEED) for a, b in zip(starts, ends[shingle - 1:] or ends[-1:])], dtype="<u8"
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column as a long.

    Words are split at ASCII white space after lower-casing A-Z; every
    occurrence of a shingle counts.  A text of fewer words is one shingle; a
    text without words, or NULL, has fingerprint zero.
    """

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint_of(raw, shingle) for raw in batch.to_pylist()], pa.int64())

    return simhash(F.coalesce(text.cast("binary"), F.lit(b"")))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _variants(fingerprints: DataFrame, name: str, radius: int) -> DataFrame:
    """Every fingerprint with all variants of each of its halves within a radius."""
    flips = [
        (half, _signed(0xFFFFFFFF << 32 * half), _signed(sum(1 << 32 * half + bit for bit in bits)))
        for half in range(2) for r in range(radius + 1) for bits in combinations(range(32), r)
    ]
    balls = F.array(*[
        F.struct(F.lit(half).alias("half"), F.lit(kept).alias("kept"), F.lit(flip).alias("flip"))
        for half, kept, flip in flips
    ])
    return fingerprints.select(F.col("fingerprint").alias(name), F.inline(balls)).select(
        name, "half", F.col(name).bitwiseAND(F.col("kept")).bitwiseXOR(F.col("flip")).alias("variant")
    )


def close_pairs(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b), a < b, of distinct values of column ``fingerprint`` within the distance.

    Variants take many times the room of the table that they are made from, by
    whose size Spark would choose to broadcast them; so the join is to sort them.
    """
    inner = max_distance // 2
    outer = _variants(fingerprints, "a", inner - inner // 2)
    own = _variants(fingerprints, "b", inner // 2)
    near = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    met = outer.join(own.hint("merge"), ["half", "variant"]).where(near)
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text",
    shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest id reachable over
    links.  Copies share one fingerprint, so a group of any size takes part in
    the search once.  A document without an id keeps its fingerprint, and its
    component is named after the documents that have one (NULL if none has).
    """
    prints = docs.select(F.col(id_column), fingerprint(F.col(text), shingle).alias("fingerprint"))
    prints = stored(prints, "fingerprints")
    groups = stored(prints.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")), "fingerprint-groups")
    links = close_pairs(groups.select("fingerprint"), max_distance)
    labels = connected_components(links)
    named = (
        groups.join(labels, groups["fingerprint"] == labels["node"], "left")
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(id_column, "fingerprint", "component_id")
