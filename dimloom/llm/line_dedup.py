"""Remove lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its word shingles.  Lines with equal words count once, so
a line with any number of copies takes part in the join as one.  Shingles are
ordered by the rarity of their words, and two lines can only be similar if they
share one of their few rarest shingles; sizes and positions rule out further
pairs before the sets themselves are compared.

Shingles are hashed with numpy, whole batches of lines at a time; grouping and
joins are Spark's.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.llm.batches import slices
from dimloom.llm.storage import free_name, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Counters for words; several words share one, which changes only the order of shingles.
COUNTERS = 1 << 16
#: What is known of a line at each of its rarest shingles.
POSTING = ["own", "size", "at"]
#: Odd multipliers of the hashes.
_BYTE, _WORD, _MIX = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_SPACE, _END = ord(" "), ord("\n")


def normal_lines(text: str) -> list[str]:
    """The lines of a text in lower case, with single spaces between their words."""
    return [" ".join(filter(None, line.split(" "))) for line in text.lower().split("\n")]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * _MIX
    return hashes ^ (hashes >> np.uint64(29))


def word_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of normal lines, and the number of words of each line.

    A line without words counts as one empty word.
    """
    raw = np.frombuffer(("\n".join(lines) + "\n").encode("utf-8", "surrogatepass"), np.uint8)
    gaps = np.flatnonzero((raw == _SPACE) | (raw == _END))
    starts = np.r_[0, gaps[:-1] + 1]
    place = np.arange(len(raw)) - np.repeat(starts, gaps + 1 - starts)
    powers = np.full(place.max() + 1, _BYTE)
    values = (raw + np.uint64(1)) * np.cumprod(powers, dtype=np.uint64)[place]
    values[gaps] = 0
    return _mixed(np.add.reduceat(values, starts)), np.diff(np.flatnonzero(raw[gaps] == _END), prepend=-1)


def shingle_sets(lines: list[str], steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of normal lines, rarest first, and how many each line has.

    A line of fewer words is one shingle.  A shingle is no more frequent than
    any of its words, so it takes the lowest step among them; ``steps`` has one
    for each counter.
    """
    hashes, words = word_hashes(lines)
    ends = np.cumsum(words)
    left = np.repeat(ends, words) - np.arange(len(hashes))
    rarity = steps[hashes % np.uint64(COUNTERS)].astype(np.uint64)
    shingles, lowest = hashes.copy(), rarity.copy()
    for k in range(1, SHINGLE_WORDS):
        at = np.flatnonzero(left > k)
        shingles[at] = shingles[at] * _WORD + hashes[at + k]
        lowest[at] = np.minimum(lowest[at], rarity[at + k])
    whole = left >= SHINGLE_WORDS
    whole[ends - words] = True
    ranked = ((lowest << np.uint64(56)) | (_mixed(shingles) >> np.uint64(8))).view(np.int64)[whole]
    sizes = np.maximum(words - SHINGLE_WORDS + 1, 1)
    stops = np.cumsum(sizes)
    for start, stop in zip((stops - sizes).tolist(), stops.tolist()):
        ranked[start:stop].sort()
    new = np.r_[True, ranked[1:] != ranked[:-1]]
    new[stops - sizes] = True
    return ranked[new], np.add.reduceat(new, stops - sizes, dtype=np.int64)


def prefix_sizes(sizes: np.ndarray) -> np.ndarray:
    """How many of its rarest shingles a line needs: similar lines share one of them."""
    return sizes - np.ceil(SIMILARITY * sizes - 1e-9).astype(np.int64) + 1


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), pa.array(values))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of a partition for each counter that has any."""
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for texts in slices(batch.column(0).to_pylist()):
            hashes = word_hashes([line for text in texts for line in normal_lines(text)])[0]
            counts += np.bincount((hashes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"counter": used, "n": counts[used]})


def _rarity(texts: DataFrame) -> np.ndarray:
    """How often words stand in all texts: a step for each counter, on a logarithmic scale.

    Reads one row for each counter, whatever the number of texts.
    """
    counts = texts.mapInArrow(_count_words, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n"))
    steps = np.zeros(COUNTERS, np.uint8)
    for row in counts.collect():
        steps[row["counter"]] = min(127, int(3 * np.log2(row["n"])))
    return steps


def _described(text: Column, steps: np.ndarray) -> Column:
    """Lines with words: number, digest of the words, size of the set, rarest shingles."""

    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [_describe(texts, steps) for texts in slices(batch.to_pylist())]
            yield pa.concat_arrays(parts) if parts else _describe([], steps)

    return F.arrow_udf(describe, "array<struct<line:int,content:binary,size:int,prefix:array<bigint>>>")(text)


def _describe(texts: list[str], steps: np.ndarray) -> pa.Array:
    found = [[(i, line) for i, line in enumerate(normal_lines(text)) if line] for text in texts]
    lines = [line for own in found for _, line in own]
    shingles, sizes = shingle_sets(lines, steps) if lines else (np.empty(0, np.int64), np.empty(0, np.int64))
    taken = prefix_sizes(sizes)
    place = np.arange(len(shingles)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    columns = {
        "line": pa.array([i for own in found for i, _ in own], pa.int32()),
        "content": pa.array([hashlib.md5(line.encode("utf-8", "surrogatepass")).digest() for line in lines], pa.binary()),
        "size": pa.array(sizes, pa.int32()),
        "prefix": _lists(shingles[place < np.repeat(taken, sizes)], taken),
    }
    return _lists(pa.StructArray.from_arrays(list(columns.values()), list(columns)), [len(own) for own in found])


def _sets(text: Column, lines: Column, steps: np.ndarray) -> Column:
    """The wanted lines of a text with their shingles."""

    def sets(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, wanted in batches:
            rows = []
            for content, numbers in zip(texts.to_pylist(), wanted.to_pylist()):
                own = normal_lines(content)
                numbers = [i for i in numbers if i < len(own) and own[i]]
                shingles, sizes = shingle_sets([own[i] for i in numbers], steps) if numbers else ([], [])
                parts = np.split(shingles, np.cumsum(sizes)[:-1]) if numbers else []
                rows.append([{"line": i, "shingles": part} for i, part in zip(numbers, parts)])
            yield pa.array(rows, pa.list_(pa.struct([("line", pa.int32()), ("shingles", pa.list_(pa.int64()))])))

    return F.arrow_udf(sets, "array<struct<line:int,shingles:array<bigint>>>")(text, lines)


def _chosen(text: Column, lines: Column) -> Column:
    """A text with only the given lines and those without words."""

    def choose(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, wanted in batches:
            rows = []
            for content, numbers in zip(texts.to_pylist(), wanted.to_pylist()):
                own = None if content is None else content.split("\n")
                numbers = set(numbers)
                rows.append(own and "\n".join(line for i, line in enumerate(own) if i in numbers or not line.strip(" ")))
            yield pa.array(rows, pa.string())

    return F.arrow_udf(choose, "string")(text, lines)


def _postings(first: DataFrame) -> DataFrame:
    """One row for each line and each of its rarest shingles that another line has among its own."""
    postings = first.select(
        F.posexplode("prefix").alias("at", "shingle"), F.struct("doc", "line").alias("own"), "size"
    )
    shared = stored(postings.groupBy("shingle").count().where("count > 1").select("shingle"), "shared-shingles")
    return stored(postings.join(shared, "shingle", "left_semi"), "line-postings")


def _candidates(earlier: DataFrame, later: DataFrame, complete: bool) -> DataFrame:
    """Pairs of an earlier and a later line that share a rare shingle and may be similar.

    The first shingle that two similar lines share has enough shingles from
    there on in both sets, so pairs meet only in places where that holds.
    Where both sides are ``complete``, with all postings of their lines, a
    pair has met in every such place.  Then no more is common to the sets than
    these shingles and what stands behind the last of them.
    """
    a, b = (side.select("shingle", F.struct(*POSTING).alias(name)) for side, name in ((earlier, "a"), (later, "b")))
    sizes = F.col("a.size"), F.col("b.size")
    left = F.least(sizes[0] - F.col("a.at"), sizes[1] - F.col("b.at"))
    needed = SIMILARITY / (1 + SIMILARITY) * (sizes[0] + sizes[1]) - 1e-9
    possible = (F.least(*sizes) >= SIMILARITY * F.greatest(*sizes) - 1e-9) & (left >= needed)
    pairs = a.join(b, "shingle").where((F.col("a.own") < F.col("b.own")) & possible)
    counted = pairs.groupBy(F.col("a.own").alias("earlier"), F.col("b.own").alias("later")).agg(
        F.count("*").alias("shared"), F.min(left).alias("left"), F.max(needed).alias("needed")
    )
    enough = F.col("shared") - 1 + F.col("left") >= F.col("needed")
    return counted.where(~F.lit(complete) | enough).select("earlier", "later")


def _similar(sets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Later lines (doc, line) of the pairs whose sets are similar enough."""
    one = sets.select(F.col("at").alias("earlier"), F.col("shingles").alias("a"))
    other = sets.select(F.col("at").alias("later"), F.col("shingles").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    similar = common >= SIMILARITY * (F.size("a") + F.size("b") - common) - 1e-9
    return candidates.join(one, "earlier").join(other, "later").where(similar).select("later.*").distinct()


def _repeats(texts: DataFrame, first: DataFrame, steps: np.ndarray) -> DataFrame:
    """Lines (doc, line) that are similar to an earlier one.

    In a large group of similar lines nearly all are similar to one of the
    first that hold their shingles.  So every line is compared with those
    first, and only lines that match none of them with all earlier ones.
    """
    postings = _postings(first)
    asked = postings.select("own.*").groupBy("doc").agg(F.collect_set("line").alias("lines"))
    sets = texts.join(asked, "doc").select("doc", F.inline(_sets(F.col("text"), F.col("lines"), steps)))
    sets = stored(sets.select(F.struct("doc", "line").alias("at"), "shingles"), "line-sets")

    heads = postings.groupBy("shingle").agg(F.min(F.struct(*POSTING)).alias("head")).select("shingle", "head.*")
    found = stored(_similar(sets, _candidates(heads, postings, complete=False)), "repeated-lines")
    rest = postings.join(found.select(F.struct("doc", "line").alias("own")), "own", "left_anti")
    return found.union(_similar(sets, _candidates(postings, rest, complete=True)))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text", kept: str = "kept_lines") -> DataFrame:
    """Documents without lines that repeat an earlier one.

    Earlier means a smaller document id, or the same document further up.  A
    line goes if its words equal those of an earlier line, or if the two sets
    of shingles have a Jaccard similarity of at least ``SIMILARITY``.  Lines
    without words stay.  All columns stay, and ``kept`` is added: the number
    of lines left that have words, or NULL where there were none before.

    NULL texts stay NULL.  Rows that share an id are documents of their own, in
    an order by their texts; if the texts are equal too, they count as one and
    keep the same lines.  Rows without an id keep all their lines.
    """
    document = F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("text"))
    texts = docs.where(F.col(id_column).isNotNull() & F.col(text).isNotNull()).select(
        document.alias("doc"), F.col(text).alias("text")
    )
    steps = _rarity(texts.select("text"))
    lines = texts.select("doc", F.inline(_described(F.col("text"), steps)))
    earliest = F.min(F.struct("doc", "line", "size", "prefix")).alias("first")
    first = stored(lines.groupBy("content").agg(earliest).select("first.*"), "first-lines")
    unique = first.select("doc", "line").join(_repeats(texts, first, steps), ["doc", "line"], "left_anti")
    name = free_name(docs, "unique_lines")
    numbers = unique.groupBy("doc").agg(F.array_sort(F.collect_list("line")).alias("numbers")).select(
        F.struct("doc", "numbers").alias(name)
    )
    numbers = stored(numbers, "kept-lines")  # so that the files of the search are gone when texts are joined

    rows = docs.join(numbers, document == F.col(f"{name}.doc"), "left")
    numbers = F.coalesce(F.col(f"{name}.numbers"), F.array().cast("array<int>"))
    left = _chosen(F.col(text), numbers)
    had_words = F.trim(F.translate(F.col(text), "\n", " ")) != ""
    told = F.col(id_column).isNotNull()
    return rows.select(
        *[F.when(told, left).otherwise(F.col(c)).alias(c) if c == text else docs[c]
          for c in docs.columns if c != kept],
        F.when(told & had_words, F.size(numbers)).alias(kept),
    )
