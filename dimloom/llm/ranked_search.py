"""Exact ranked search for words, over an index in blocks of documents.

A block lists, for each of its words, the documents that hold it.  To answer a
query, sparse tables over these posting lists tell the highest impact of a word
between any two documents.  The sum over the words of a query bounds every
document of an interval.  The intervals with the highest bounds come first: each
is split at the document where its strongest word has the highest impact, that
document is scored, and what lies before and after it are new intervals.  Once
no bound reaches the k-th best score, the rest of the block is left out.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.llm.storage import stored

#: A block ends with the document that takes it to this many words or documents.
BLOCK_WORDS = 2_000_000
BLOCK_DOCUMENTS = 16_384
#: Characters of query text, about, that are searched for together.
QUERY_CHARS = 4_000_000
#: Intervals split in the first step of a search; each further step takes twice as many, up to the last number.
FIRST_SPLITS, MOST_SPLITS = 8, 1024

#: Maps bytes of UTF-8 to those of words: A-Z to a-z, and all that separates words to a space.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)
_NO_ID = np.iinfo(np.int64).max
_BLOCK = (
    "n_documents bigint, n_words bigint, words binary, counts binary, doc_ids binary, sizes binary, places binary, "
    "times binary"
)
_FOUND = "query bigint, doc_id bigint, score bigint"


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of ASCII letters, digits and all characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def _block(doc_ids: list[int | None], numbers: list[np.ndarray], words: dict[bytes, int]) -> dict:
    """One row of the index; documents are sorted by id, words by their bytes."""
    ids = np.array([_NO_ID if i is None else i for i in doc_ids], np.int64)
    order = np.argsort(ids, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    sizes = np.array([len(n) for n in numbers], np.int64)
    names = sorted(words)
    rank = np.empty(len(words), np.int64)
    rank[[words[w] for w in names]] = np.arange(len(words))
    keys = rank[np.concatenate(numbers)] * BLOCK_DOCUMENTS + np.repeat(place, sizes)
    keys, times = np.unique(keys, return_counts=True)
    return {
        "n_documents": int((sizes > 0).sum()), "n_words": int(sizes.sum()), "words": b" ".join(names),
        "counts": np.bincount(keys // BLOCK_DOCUMENTS, minlength=len(names)).astype("<i4").tobytes(),
        "doc_ids": ids[order].astype("<i8").tobytes(), "sizes": sizes[order].astype("<i8").tobytes(),
        "places": (keys % BLOCK_DOCUMENTS).astype("<u2").tobytes(), "times": times.astype("<i4").tobytes(),
    }


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    doc_ids, numbers, held = [], [], 0
    words: dict[bytes, int] = defaultdict(count().__next__)
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            own = words_of(text.as_py())
            doc_ids.append(doc_id)
            numbers.append(np.fromiter(map(words.__getitem__, own), np.int32, len(own)))
            held += len(own)
            if held >= BLOCK_WORDS or len(doc_ids) == BLOCK_DOCUMENTS:
                yield pa.RecordBatch.from_pylist([_block(doc_ids, numbers, words)])
                doc_ids, numbers, held = [], [], 0
                words = defaultdict(count().__next__)
    if doc_ids:
        yield pa.RecordBatch.from_pylist([_block(doc_ids, numbers, words)])


def build_index(documents: DataFrame) -> DataFrame:
    """Index the words of ``text`` in all documents, to be searched any number of times.

    ``documents`` has a whole number ``doc_id`` and ``text``; a NULL text has no
    words, and other columns are ignored.  The index is a table in the shared
    folder, one row per block of documents.
    """
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return stored(rows.mapInArrow(_blocks, _BLOCK), "word-index")


def _document_counts(index: DataFrame, wanted: list[bytes]) -> dict[bytes, int]:
    """In how many documents each of the wanted words stands."""
    known = index.sparkSession.sparkContext.broadcast(wanted)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = dict(zip(row["words"].split(), np.frombuffer(row["counts"], "<i4").tolist()))
                here = [(i, counts[w]) for i, w in enumerate(known.value) if w in counts]
                yield pa.RecordBatch.from_pydict({
                    "word": pa.array([i for i, _ in here], pa.int64()), "n": pa.array([n for _, n in here], pa.int64()),
                })

    rows = index.select("words", "counts").mapInArrow(found, "word bigint, n bigint").groupBy("word").agg(F.sum("n")).collect()
    return {wanted[i]: n for i, n in rows}


class Postings:
    """The posting lists of some words in one block, with sparse tables of their highest impacts."""

    def __init__(self, row: dict, weights: dict[bytes, int], n_documents: int, n_words: int):
        self.doc_ids, sizes = (np.frombuffer(row[c], "<i8") for c in ("doc_ids", "sizes"))
        counts = np.frombuffer(row["counts"], "<i4").astype(np.int64)
        ends = np.cumsum(counts)
        names = {w: i for i, w in enumerate(row["words"].split()) if w in weights}
        self.lists = {w: n for n, w in enumerate(names)}
        self.weights = np.array([weights[w] for w in names], np.int64)
        at = np.array(list(names.values()), np.int64)
        lengths = counts[at]
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        taken = np.repeat(ends[at] - lengths - self.starts, lengths) + np.arange(lengths.sum())
        places = np.frombuffer(row["places"], "<u2")[taken].astype(np.int64)
        times = np.frombuffer(row["times"], "<i4")[taken].astype(np.int64)
        penalty = 100 - 25 + 25 * sizes[places] * n_documents // max(n_words, 1)
        impact = 1_000_000_000 * times // (1000 * times + 12 * penalty)
        self.keys = np.repeat(np.arange(len(at)), lengths) * BLOCK_DOCUMENTS + places
        # The impact stands before the place, counted down, so the first of equal impacts wins.
        table = impact * BLOCK_DOCUMENTS + (BLOCK_DOCUMENTS - 1 - places)
        self.tables = [table]
        while 2 << (len(self.tables) - 1) <= lengths.max(initial=0):
            half = 1 << (len(self.tables) - 1)
            table = np.maximum(table[:-half], table[half:])
            self.tables.append(table)

    def highest(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest impact, and its document, in ranges of the lists; 0 where a range is empty."""
        size = last - first
        level = np.frexp(np.maximum(size, 1))[1] - 1
        top = np.zeros(size.shape, np.int64)
        for at, table in enumerate(self.tables):
            here = np.nonzero((level == at) & (size > 0))
            top[here] = np.maximum(table[first[here]], table[last[here] - (1 << at)])
        return top // BLOCK_DOCUMENTS, BLOCK_DOCUMENTS - 1 - top % BLOCK_DOCUMENTS

    def search(self, query: dict[bytes, int], k: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The k best of the block's documents and of ``best``, as pairs of score and id, best first."""
        own = [(self.lists[w], times) for w, times in query.items() if w in self.lists]
        if not own:
            return best
        lists = np.array([n for n, _ in own])
        factor = self.weights[lists] * np.array([t for _, t in own], np.int64)
        bases = lists * BLOCK_DOCUMENTS
        # Intervals: their first document, bound, splitting document, and range in each posting list.
        first_doc = np.zeros(1, np.int64)
        low, high = self.starts[lists][None, :], self.ends[lists][None, :]
        bound, middle = self._bounds(low, high, factor)
        splits = FIRST_SPLITS
        while len(bound):
            if len(best) == k:
                score, doc_id = best[-1]
                open_ = (bound > score) | ((bound == score) & (self.doc_ids[first_doc] < doc_id))
            else:
                open_ = bound > 0
            if not open_.all():
                first_doc, bound, middle, low, high = (x[open_] for x in (first_doc, bound, middle, low, high))
                if not len(bound):
                    break
            order = np.lexsort((first_doc, -bound))
            now, later = order[:splits], order[splits:]
            at = np.searchsorted(self.keys, bases + middle[now, None])
            hit = at < high[now]
            hit &= self.keys[np.minimum(at, len(self.keys) - 1)] == bases + middle[now, None]
            impact = np.where(hit, self.tables[0][np.minimum(at, len(self.keys) - 1)] // BLOCK_DOCUMENTS, 0)
            scores = impact @ factor
            best = sorted(
                best + list(zip(scores.tolist(), self.doc_ids[middle[now]].tolist())), key=lambda x: (-x[0], x[1])
            )[:k]
            new_low, new_high = np.r_[low[now], at + hit], np.r_[at, high[now]]
            new_first = np.r_[first_doc[now], np.minimum(middle[now] + 1, len(self.doc_ids) - 1)]
            new_bound, new_middle = self._bounds(new_low, new_high, factor)
            first_doc, bound, middle = (
                np.r_[old[later], new] for old, new in ((first_doc, new_first), (bound, new_bound), (middle, new_middle))
            )
            low, high = np.r_[low[later], new_low], np.r_[high[later], new_high]
            splits = min(2 * splits, MOST_SPLITS)
        return best

    def _bounds(self, low: np.ndarray, high: np.ndarray, factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest possible score of each interval, and the document where its strongest word is strongest."""
        impact, place = self.highest(low, high)
        impact = impact * factor
        return impact.sum(axis=1), place[np.arange(len(place)), impact.argmax(axis=1)]


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k documents that rank highest for each query: query_id, rank, doc_id, score.

    ``queries`` has ``query_id`` and ``text``; every row is a query of its own,
    also where ids repeat or are NULL.  Only documents that score above 0 are
    returned, ties go to the smaller ``doc_id``, and a document without an id
    comes last.

    A word weighs more the fewer documents hold it; its impact on a document
    grows with the times it stands there and shrinks with the document's length.
    All is computed in whole numbers but for the logarithm in the weight, so the
    order is exact.  Queries are searched for in groups of about ``QUERY_CHARS``
    characters, one group after the other.
    """
    spark = index.sparkSession
    numbered = stored(queries.select("query_id", "text", F.monotonically_increasing_id().alias("query")), "queries")
    total = index.agg(F.sum("n_documents"), F.sum("n_words")).first()
    n_documents, n_words = (total[0] or 0), (total[1] or 0)
    groups = 1 + (numbered.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS
    found = None
    for group in range(groups):
        rows = numbered.where(F.pmod(F.xxhash64("query"), F.lit(groups)) == group).select("query", "text").collect()
        counted = []
        for row in rows:
            times: dict[bytes, int] = defaultdict(int)
            for word in words_of(row.text):
                times[word] += 1
            counted.append((row["query"], dict(times)))
        wanted = sorted({w for _, times in counted for w in times})
        weights = {
            w: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1)))
            for w, df in _document_counts(index, wanted).items()
        }
        shared = spark.sparkContext.broadcast((counted, weights))

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            asked, weights = shared.value
            best = {query: [] for query, _ in asked}
            for batch in batches:
                for row in batch.to_pylist():
                    postings = Postings(row, weights, n_documents, n_words)
                    for query, times in asked:
                        best[query] = postings.search(times, k, best[query])
            rows = [(query, doc_id, score) for query, own in best.items() for score, doc_id in own if score > 0]
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

        part = stored(index.mapInArrow(scan, _FOUND), "ranked-documents")
        shared.unpersist()
        found = part if found is None else found.union(part)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.join(numbered.select("query", "query_id"), "query").select(
        "query_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score"
    )
