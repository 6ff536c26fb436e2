"""Remove passages that stand more than once, found with suffix arrays.

A passage is a string of ``PASSAGE`` bytes; every byte covered by a passage
that also starts anywhere else is removed.

The work is dealt out by content.  Each passage has an anchor, the smallest
hash among its short substrings, so equal passages have equal anchors.  Only
stretches of text whose anchor stands more than once can hold a repeated
passage.  These are cut out, equal ones are merged, and all stretches with one
anchor meet in one task.  There a suffix array brings equal passages side by
side.  It is built with a difference cover: the suffixes at two of three
positions are sorted by triples, ties are settled by recursion on the names of
the triples, the remaining suffixes follow from those, and both are merged.

Some anchors stand in more text than one task should hold, such as those of a
footer with other text around it in each document.  Their passages are dealt
out once more, each by a digest of all its bytes, and counted by Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.storage import stored

PASSAGE = 200
#: Bytes in the substrings that anchors are chosen from.
GRAM = 40
#: Bytes of text that one anchor may have in a task; an anchor with more is crowded.
SORTED_BYTES = 4_000_000
#: Anchors are sorted together up to about so many bytes of text.  Sorting takes over 100 bytes for each.
TOGETHER_BYTES = 500_000
#: Passages whose anchors are found in one go.
_STRETCH = 1 << 22
_PLACE = np.uint64((1 << 23) - 1)
_FACTOR = 0x9E3779B97F4A7C15
_FACTORS = np.array([_FACTOR, pow(_FACTOR, -1, 1 << 64)], np.uint64)
_powers = np.ones((2, 1), np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers 0 to n - 1 of the hash's factor and of its inverse."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.repeat(_FACTORS[:, None], max(n, 1 << 16), axis=1)
        steps[:, 0] = 1
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers[:, :n]


def _anchors_of_stretch(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First passages of the runs that share an anchor, and the anchors.

    No run has more passages than can share one place of an anchor.  Neighbours
    with equal anchors in several places are cut at the second place and then
    only by that size, so a long stretch of equal bytes gives as few runs as
    other text, and an anchor with several places always has several runs.
    """
    up, down = _powers_to(len(data) + 1)
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], dtype=np.uint64)]
    hashes = (sums[GRAM:] - sums[:-GRAM]) * down[:len(data) - GRAM + 1]
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)

    # Smallest hash of each passage, the leftmost if several are equal: within
    # blocks as long as a passage has substrings, minima from both ends meet.
    width, passages = PASSAGE - GRAM + 1, len(data) - PASSAGE + 1
    placed = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.r_[placed, np.full(-len(placed) % width, ~np.uint64(0))].reshape(-1, width)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    place = (np.minimum(to_end[:passages], from_start[width - 1:][:passages]) & _PLACE).astype(np.int64)
    found = hashes[place].view(np.int64)
    first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
    moved = 1 + np.flatnonzero((place[1:] != place[:-1]) & (found[1:] == found[:-1]))
    second = moved[np.unique(np.searchsorted(first, moved, "right"), return_index=True)[1]]
    first = np.sort(np.r_[first, second])
    since = np.arange(passages) - np.repeat(first, np.diff(np.r_[first, passages]))
    first = np.flatnonzero(since % width == 0)
    return first, found[first]


def anchors(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages with one anchor: start, number of passages, anchor."""
    data, passages = np.frombuffer(raw, np.uint8), len(raw) - PASSAGE + 1
    starts, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for at in range(0, max(0, passages), _STRETCH):
        first, anchor = _anchors_of_stretch(data[at:at + _STRETCH + PASSAGE - 1])
        starts.append(first + at)
        found.append(anchor)
    start = np.concatenate(starts)
    return start, np.diff(np.r_[start, max(0, passages)]), np.concatenate(found)


def _names(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of rows by their columns, and each row's rank from 1, equal for equal rows."""
    room = [int(column.max(initial=0)) + 1 for column in columns]
    if np.prod(room, dtype=float) < 2 ** 62:  # then one number holds a whole row
        packed = columns[0]
        for column, size in zip(columns[1:], room[1:]):
            packed = packed * size + column
        columns, order = (packed,), np.argsort(packed)
    else:
        order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), bool)
    for column in columns:
        new[1:] |= column[order[1:]] != column[order[:-1]]
    names = np.empty(len(order), np.int64)
    names[order] = np.cumsum(new) + 1
    return order, names


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in their order; symbols are positive numbers."""
    n = len(text)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    text = np.r_[text, 0, 0, 0].astype(np.int64)
    # One extra sample at the end keeps the two halves apart in the recursion.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.r_[ones, twos]
    order, names = _names(text[sample], text[sample + 1], text[sample + 2])
    if names.max() < len(sample):
        order = suffix_array(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    sample = sample[order]
    sample = sample[sample < n]

    rest = np.arange(0, n, 3)
    rest = rest[_names(text[rest], rank[rest + 1])[0]]
    # Where the remaining suffixes fall among the sampled ones of either kind.
    below = np.zeros(len(rest), np.int64)
    for kind in (1, 2):
        own = sample[sample % 3 == kind]
        both = np.r_[own, rest]
        columns = [text[both + i] for i in range(kind)] + [rank[both + kind]]
        names = _names(*columns)[1]
        below += np.searchsorted(names[:len(own)], names[len(own):])
    merged = np.empty(n, np.int64)
    at = below + np.arange(len(rest))
    merged[at] = rest
    others = np.ones(n, bool)
    others[at] = False
    merged[others] = sample
    return merged


def repeated_starts(pieces: list[bytes], copies: np.ndarray) -> list[np.ndarray]:
    """For each piece, whether the passage at each start stands elsewhere too.

    ``copies`` says how often a piece stands in the texts.
    """
    sizes = np.array([len(p) + 1 for p in pieces])
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64) + 2
    ends = np.cumsum(sizes)
    text[ends - 1] = 1
    room = np.repeat(ends - 1, sizes) - np.arange(len(text))
    order = suffix_array(text)
    order = order[room[order] >= PASSAGE]
    same = np.arange(len(order) - 1)
    for i in range(PASSAGE):
        same = same[text[order[same] + i] == text[order[same + 1] + i]]
    repeated = np.repeat(copies > 1, sizes)
    repeated[order[same]] = repeated[order[same + 1]] = True
    return [repeated[end - size:end - PASSAGE] for end, size in zip(ends, sizes)]


def _spans(marked: np.ndarray) -> np.ndarray:
    """Start and end of each run of marked positions."""
    return np.flatnonzero(np.diff(np.r_[False, marked, False].astype(np.int8))).reshape(-1, 2)


_RUN = "struct<start:bigint,passages:bigint,anchor:bigint>"
_PIECE = "struct<start:bigint,anchor:bigint,crowded:boolean,name:binary,piece:binary>"
_SPAN = "struct<start:bigint,stop:bigint>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def _runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.struct([("start", pa.int64()), ("passages", pa.int64()), ("anchor", pa.int64())])
    for batch in batches:
        found = [anchors(raw) for raw in batch.to_pylist()]
        columns = [np.concatenate(column) for column in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        ends = np.r_[0, np.cumsum([len(start) for start, _, _ in found])].astype(np.int32)
        yield pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(list(map(pa.array, columns)), fields=list(kind)))


def _pieces(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    kind = pa.list_(pa.struct([
        ("start", pa.int64()), ("anchor", pa.int64()), ("crowded", pa.bool_()), ("name", pa.binary()), ("piece", pa.binary()),
    ]))
    for texts, runs in batches:
        rows = []
        for raw, own in zip(texts.to_pylist(), runs.to_pylist()):
            cut = [(r, raw[r["start"]:r["start"] + r["passages"] + PASSAGE - 1]) for r in own]
            rows.append([
                {"start": r["start"], "anchor": r["anchor"], "crowded": r["crowded"], "name": hashlib.md5(p).digest(), "piece": p}
                for r, p in cut
            ])
        yield pa.array(rows, kind)


def _covered(starts: np.ndarray) -> list[dict[str, int]]:
    """Spans that the passages at marked starts cover."""
    return [{"start": a, "stop": b} for a, b in (_spans(starts) + [0, PASSAGE - 1]).tolist()]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Covered spans of each distinct piece; rows come sorted by anchor."""
    names, pieces, copies, size, last = [], [], [], 0, None

    def compared() -> pa.RecordBatch:
        covered = [_covered(starts) for starts in repeated_starts(pieces, np.array(copies))] if pieces else []
        return pa.RecordBatch.from_pydict({"name": pa.array(names, pa.binary()), "covered": pa.array(covered, _SPANS)})

    for batch in batches:
        for row in batch.to_pylist():
            if size >= TOGETHER_BYTES and row["anchor"] != last:
                yield compared()
                names, pieces, copies, size = [], [], [], 0
            last = row["anchor"]
            names.append(row["name"])
            pieces.append(row["piece"])
            copies.append(row["copies"])
            size += len(row["piece"])
    yield compared()


def _joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Covered spans from lists of the starts of repeated passages."""
    for batch in batches:
        rows = []
        for starts in batch.to_pylist():
            marked = np.zeros(max(starts) + 1, bool)
            marked[starts] = True
            rows.append(_covered(marked))
        yield pa.array(rows, _SPANS)


def _compare_crowded(distinct: DataFrame) -> DataFrame:
    """Covered spans of distinct pieces, as ``_compare`` finds them, without a task for each anchor."""
    passage = lambda at: F.unhex(F.md5(F.substring("piece", at + 1, F.lit(PASSAGE))))
    last = F.octet_length("piece") - PASSAGE
    passages = distinct.select("name", "copies", F.posexplode(F.transform(F.sequence(F.lit(0), last), passage)).alias("at", "passage"))
    repeated = passages.groupBy("passage").agg(F.sum("copies").alias("places")).where("places > 1").select("passage")
    starts = passages.join(repeated, "passage", "left_semi").groupBy("name").agg(F.collect_list("at").alias("starts"))
    return starts.select("name", F.arrow_udf(_joined, f"array<{_SPAN}>")("starts").alias("covered"))


_CUT = "struct<kept:binary,removed:array<struct<start:bigint,stop:bigint>>>"


def _without(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    kind = pa.struct([("kept", pa.binary()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))])
    for texts, spans in batches:
        rows = []
        for raw, own in zip(texts.to_pylist(), spans.to_pylist()):
            gone = np.zeros(len(raw), bool)
            for span in own or ():
                gone[span["start"]:span["stop"]] = True
            kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
            rows.append({"kept": kept, "removed": [{"start": a, "stop": b} for a, b in _spans(gone).tolist()]})
        yield pa.array(rows, kind)


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``kept`` and ``removed``.

    Texts are UTF-8 bytes, a NULL text has none.  ``removed`` lists the byte
    spans that repeated passages cover, and ``kept`` holds the other bytes; a
    cut may fall inside a character.  Passages never reach over the end of a
    text.  All places of a passage are removed, the first one too, and what
    counts is the text as it came.  Every row counts as a text of its own, also
    a repeated row and one without an id.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("raw"))
    rows = rows.withColumn("digest", F.xxhash64("raw"))
    runs = rows.select("id", "digest", F.inline(F.arrow_udf(_runs, f"array<{_RUN}>")("raw")))
    size = F.sum(F.col("passages") + PASSAGE)
    again = runs.groupBy("anchor").agg(F.count("*").alias("n"), (size > SORTED_BYTES).alias("crowded")).where("n > 1").drop("n")
    wanted = (
        runs.join(again, "anchor")
        .groupBy("id", "digest").agg(F.collect_set(F.struct("start", "passages", "anchor", "crowded")).alias("runs"))
    )
    wanted = stored(wanted.withColumnsRenamed({"id": "own", "digest": "own_digest"}), "repeated-anchors")
    same = F.col("id").eqNullSafe(F.col("own")) & (F.col("digest") == F.col("own_digest"))
    cut = stored(rows.join(wanted, same).select("id", "digest", F.inline(F.arrow_udf(_pieces, f"array<{_PIECE}>")("raw", "runs"))), "pieces")

    few, many = (
        cut.where(F.col("crowded") == crowded).groupBy("anchor", "name")
        .agg(F.count("*").alias("copies"), F.first("piece").alias("piece")) for crowded in (False, True)
    )
    covered = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _compare, f"name binary, covered array<{_SPAN}>"
    ).union(_compare_crowded(many))
    spans = (
        cut.select("id", "digest", "start", "name").join(covered.where(F.size("covered") > 0), "name")
        .select("id", "digest", F.explode(F.transform("covered", lambda s: F.struct(
            (s["start"] + F.col("start")).alias("start"), (s["stop"] + F.col("start")).alias("stop")))).alias("span"))
        .groupBy(F.col("id").alias("own"), F.col("digest").alias("own_digest")).agg(F.collect_list("span").alias("spans"))
    )
    found = rows.join(spans, same, "left").withColumn("cut", F.arrow_udf(_without, _CUT)("raw", "spans"))
    return found.select(F.col("id").alias(id_column), F.octet_length("raw").cast("long").alias("n_bytes"), "cut.kept", "cut.removed")
