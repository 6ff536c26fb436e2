"""Exact top-k inner products with buckets of vectors of similar length.

Candidates are sorted by length into buckets of bounded size.  The bucket with
the longest vectors gives every query a first lower bound on its k-th best
score.  In each other bucket that bound becomes a local cosine threshold: no
vector of the bucket can reach the bound unless its angle to the query is
small enough.  A threshold above one skips the bucket.  A high one looks only
at vectors whose coordinate in the query's strongest direction lies in the
feasible range; a lower one looks only at vectors that are long enough.  The
products of what is left are computed and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.llm.storage import stored

#: Vectors in a bucket at most.
BUCKET_ROWS = 4096
#: Queries, about, that are sent to all buckets at once.
QUERY_ROWS = 20_000
#: Local cosine threshold from which coordinates prune better than lengths.
COORDINATE_FROM = 0.8
#: Largest sum that double-precision products hold exactly.
_EXACT = 2.0 ** 53

_BLOCK = "longest double, dims int, ids binary, vectors binary"
_FOUND = "query_id bigint, id bigint, score bigint"


def is_finite(vector: Column) -> Column:
    """Whether an array column is set and holds only finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd, F.lit(False))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Rows of whole numbers; shorter vectors are filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive rows (id, vector) as blocks of bounded size."""
    for batch in batches:
        for at in range(0, batch.num_rows, BUCKET_ROWS):
            part = batch.slice(at, BUCKET_ROWS)
            vectors = _matrix(part.column("vector"))
            longest = float(np.sqrt((vectors.astype(float) ** 2).sum(axis=1).max()))
            yield pa.RecordBatch.from_pydict({
                "longest": [longest],
                "dims": pa.array([vectors.shape[1]], pa.int32()),
                "ids": [part.column("id").to_numpy().astype("<i8").tobytes()],
                "vectors": [vectors.astype("<i8").tobytes()],
            })


def _buckets(vectors: DataFrame) -> DataFrame:
    """Blocks of vectors of similar length, longest first within each part."""
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    sized = vectors.select("id", "vector", length.alias("length"))
    parts = 1 + vectors.count() // BUCKET_ROWS
    order = [F.desc("length"), F.asc("id")]
    return sized.repartitionByRange(parts, *order).sortWithinPartitions(*order).drop("length").mapInArrow(_blocks, _BLOCK)


def _open(ids: bytes, vectors: bytes, dims: int) -> tuple[np.ndarray, np.ndarray]:
    own = np.frombuffer(ids, "<i8")
    return own, np.frombuffer(vectors, "<i8").reshape(len(own), dims)


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) if m.shape[1] < width else m for m in (a, b))


class Bucket:
    """One block of candidates, ready to be searched."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        length = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        order = np.argsort(-length, kind="stable")
        self.ids, self.vectors, self.length = ids[order], vectors[order], length[order]
        self.units = self.vectors / np.maximum(self.length, 1e-300)[:, None]
        self.sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _in_range(self, coordinate: int, low: float, high: float) -> np.ndarray:
        """Rows whose unit vector has a coordinate between two values."""
        if coordinate not in self.sorted:
            order = np.argsort(self.units[:, coordinate], kind="stable")
            self.sorted[coordinate] = order, self.units[order, coordinate]
        order, values = self.sorted[coordinate]
        return order[np.searchsorted(values, low - 1e-9):np.searchsorted(values, high + 1e-9, "right")]

    def candidates(self, unit: np.ndarray, length: float, bound: float) -> np.ndarray | slice:
        """Rows that may reach a score of ``bound`` with a query."""
        longest = self.length[0]
        if bound <= 0 or length == 0 or longest == 0:
            return slice(None if bound <= 0 else 0)
        threshold = bound / (length * longest)
        if threshold > 1 + 1e-9:
            return slice(0)
        if threshold >= COORDINATE_FROM:
            strongest = int(np.abs(unit).argmax())
            middle, spread = np.arccos(np.clip([unit[strongest], threshold], -1, 1))
            return self._in_range(strongest, np.cos(min(np.pi, middle + spread)), np.cos(max(0, middle - spread)))
        return slice(np.searchsorted(-self.length, -(bound / length) * (1 - 1e-9), "right"))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int) -> Iterator[tuple]:
        """For each query its id, and ids and scores of its k best rows at or above its bound."""
        lengths = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
        queries, vectors = _same_width(queries, self.vectors)
        if lengths.max(initial=0) * self.length.max(initial=0) < _EXACT:
            queries, vectors = queries.astype(float), vectors.astype(float)
        for query_id, query, length, bound in zip(query_ids, queries, lengths, bounds):
            rows = self.candidates(query[:self.units.shape[1]] / max(length, 1e-300), length, bound)
            ids, scores = self.ids[rows], vectors[rows] @ query
            keep = np.flatnonzero((ids != query_id) & (scores >= bound))
            if len(keep) > k:
                keep = keep[scores[keep] >= np.partition(scores[keep], -k)[-k]]
            keep = keep[np.lexsort((ids[keep], -scores[keep]))[:k]]
            if len(keep):
                yield query_id, ids[keep], scores[keep].astype(np.int64)


def _search(queries: DataFrame, buckets: DataFrame, first: Bucket | None, k: int) -> DataFrame:
    """The best rows of every bucket for a bounded set of queries."""
    blocks = [_open(r.ids, r.vectors, r.dims) for r in queries.mapInArrow(_blocks, _BLOCK).collect()]
    ready = []
    for ids, vectors in blocks:
        bounds = np.full(len(ids), -np.inf)
        if first is not None:
            best = {q: scores[-1] for q, _, scores in first.search(ids, vectors, bounds, k) if len(scores) == k}
            bounds = np.array([best.get(q, -np.inf) for q in ids], dtype=float)
        ready.append((ids, vectors, bounds))
    shared = buckets.sparkSession.sparkContext.broadcast(ready)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bucket = Bucket(*_open(row["ids"], row["vectors"], row["dims"]))
                found = [x for query in shared.value for x in bucket.search(*query, k)]
                if found:
                    yield pa.RecordBatch.from_pydict({
                        "query_id": np.repeat([q for q, _, _ in found], [len(ids) for _, ids, _ in found]),
                        "id": np.concatenate([ids for _, ids, _ in found]),
                        "score": np.concatenate([scores for _, _, scores in found]),
                    })

    return buckets.select("dims", "ids", "vectors").mapInArrow(scan, _FOUND)


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The k highest inner products of every query: query_id, rank, id, score.

    Both tables have a bigint ``id`` and ``vector``, an array of whole numbers.
    A row never matches its own id.  Ties go to the smaller id; a query with
    fewer than k others gets them all.  Rows whose id or vector is NULL take
    no part; a shorter vector counts as filled up with zeros.  Scores must fit
    in a bigint.

    The queries are sent to the buckets in groups of about ``QUERY_ROWS``.
    """
    known = "id IS NOT NULL AND vector IS NOT NULL"
    buckets = stored(_buckets(candidates.where(known).select("id", "vector")), "vector-buckets")
    top = buckets.orderBy(F.desc("longest")).first()
    first = Bucket(*_open(top.ids, top.vectors, top.dims)) if top else None
    queries = queries.where(known).select("id", "vector")
    groups = 1 + queries.count() // QUERY_ROWS
    found = None
    for group in range(groups):
        part = _search(queries.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group), buckets, first, k)
        found = part if found is None else found.union(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
