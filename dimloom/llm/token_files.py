"""Token ids of many documents in files that give out single documents.

Every document is a zstandard frame of its own.  All frames share a dictionary
that was trained on id arrays, so short documents pack well too.  A file holds,
in this order: a mark, the SHA-256 of its dictionary, the frames, a packed index
with id, end offset and number of tokens of each document, and the place of that
index.  The dictionary lies beside the files under its hash.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.llm.batches import slices
from dimloom.llm.storage import stored
from dimloom.session import new_run_folder

MARK = b"TOKENS01"
#: A file is closed once it has this size.
FILE_BYTES = 64 << 20
#: The dictionary is trained on this many documents at most, none of them longer than so many characters.
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARS = 4000
DICTIONARY_BYTES = 64 << 10
#: Token bytes that a reader hands on together, about.
_READ_BYTES = 8 << 20
#: Place of the index, its length, documents in the file, bytes of a stored id.
_TRAILER = struct.Struct("<QQQB")
_INDEX = np.dtype([("named", "?"), ("doc_id", "<i8"), ("end", "<u8"), ("n_tokens", "<u8")])

_FILES = "path string, task bigint, part bigint, n_documents bigint, n_tokens bigint"
_TOKENS = "doc_id bigint, start bigint, token_ids binary"


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for id arrays like the samples; empty if they are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _shared(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


class TokenFile:
    """One file, open for reading any of its documents."""

    def __init__(self, path: str):
        store, place = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(place)
        self.file.seek(self.file.size() - _TRAILER.size)
        at, size, documents, self.id_bytes = _TRAILER.unpack(self.file.read(_TRAILER.size))
        packed = self._bytes(at, size)
        index = zstandard.ZstdDecompressor().decompress(packed, max_output_size=documents * _INDEX.itemsize)
        self.index = np.frombuffer(index, _INDEX)
        head = self._bytes(0, len(MARK) + 32)
        if head[:len(MARK)] != MARK:
            raise ValueError(f"{path} holds no token ids")
        digest = head[len(MARK):]
        with store.open_input_file(f"{place.rpartition('/')[0]}/{digest.hex()}.dictionary") as other:
            dictionary = other.read()
        if hashlib.sha256(dictionary).digest() != digest:
            raise ValueError(f"the dictionary of {path} has changed")
        self.reader = zstandard.ZstdDecompressor(dict_data=_shared(dictionary))

    def _bytes(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def document(self, number: int) -> np.ndarray:
        """Token ids of the document at a place of the index."""
        start = int(self.index["end"][number - 1]) if number else len(MARK) + 32
        frame = self._bytes(start, int(self.index["end"][number]) - start)
        size = int(self.index["n_tokens"][number]) * self.id_bytes
        return np.frombuffer(self.reader.decompress(frame, max_output_size=size), f"<u{self.id_bytes}").astype("<u4")

    def close(self) -> None:
        self.file.close()


def _packed(token_ids: bytes, id_bytes: int) -> bytes:
    """Ids of four bytes each as ids of fewer bytes."""
    if id_bytes == 4:
        return token_ids
    ids = np.frombuffer(token_ids, "<u4")
    if ids.max(initial=0) >> (8 * id_bytes):
        raise ValueError(f"token id {ids.max()} does not fit in {id_bytes} bytes")
    return ids.astype(f"<u{id_bytes}").tobytes()


class _Writer:
    """One file being written."""

    def __init__(self, folder: str, dictionary: bytes, id_bytes: int):
        store, root = fs.FileSystem.from_uri(folder)
        self.name, self.id_bytes = f"{uuid.uuid4().hex}.tokens", id_bytes
        self.out = store.open_output_stream(f"{root}/{self.name}", compression=None)
        self.packer = zstandard.ZstdCompressor(level=3, dict_data=_shared(dictionary))
        self.size = self.out.write(MARK + hashlib.sha256(dictionary).digest())
        self.index: list[tuple] = []

    def add(self, doc_id: int | None, token_ids: bytes) -> None:
        self.size += self.out.write(self.packer.compress(_packed(token_ids, self.id_bytes)))
        self.index.append((doc_id is not None, doc_id or 0, self.size, len(token_ids) // 4))

    def close(self) -> int:
        """Write the index; returns the number of tokens in the file."""
        index = np.array(self.index, _INDEX)
        packed = zstandard.ZstdCompressor().compress(index.tobytes())
        self.out.write(packed + _TRAILER.pack(self.size, len(packed), len(index), self.id_bytes))
        self.out.close()
        return int(index["n_tokens"].sum())


def _sample(texts: DataFrame) -> list[str]:
    """Some short texts, spread over all ids."""
    share = min(1.0, 4 * SAMPLE_DOCUMENTS / max(texts.count(), 1))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))
    short = texts.where(chosen & F.length("text").between(1, SAMPLE_CHARS))
    return [r.text for r in short.select("text").limit(SAMPLE_DOCUMENTS).collect()]


def write_token_files(
    documents: DataFrame, encode: Callable[[list[str]], list[bytes]], end_id: int | None = None, id_bytes: int = 4,
) -> DataFrame:
    """Write the token ids of every document, in ascending order of ``doc_id``.

    ``documents`` has a whole number ``doc_id`` and ``text``; ``encode`` turns
    texts into packed ids, four bytes each.  ``end_id`` is appended to every
    document.  ``id_bytes`` of 2 halves the arrays where all ids fit.  A NULL or
    empty text has no tokens but the last; documents without an id come first,
    repeated ids stay side by side.  Other columns are ignored.

    The dictionary is trained on a sample of short documents, see
    ``SAMPLE_DOCUMENTS`` and ``SAMPLE_CHARS``; every document is written whole.
    Returns one row per file: its path, its place in the order (``task``,
    ``part``), and the number of its documents and tokens.  Files that a lost
    task left behind are not listed.
    """
    folder = new_run_folder(documents.sparkSession, "token-files")
    last = b"" if end_id is None else struct.pack("<I", end_id)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    dictionary = train_dictionary([_packed(ids + last, id_bytes) for ids in encode(_sample(texts))])
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/{hashlib.sha256(dictionary).hexdigest()}.dictionary", compression=None) as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, part, writer = TaskContext.get().partitionId(), 0, None

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "path": [f"{folder}/{writer.name}"], "task": [task], "part": [part],
                "n_documents": [len(writer.index)], "n_tokens": [writer.close()],
            })

        for batch in batches:
            own = [t or "" for t in batch.column("text").to_pylist()]
            encoded = chain.from_iterable(map(encode, slices(own)))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                writer = writer or _Writer(folder, dictionary, id_bytes)
                writer.add(doc_id, ids + last)
                if writer.size >= FILE_BYTES:
                    yield closed()
                    part, writer = part + 1, None
        if writer:
            yield closed()

    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, _FILES), "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: ``doc_id``, ``start`` and ``token_ids``.

    ``start`` is the number of tokens before the document, over all files in
    their order; ids are packed, four bytes each.
    """
    # One row per file, so the running sum is small enough for one task.
    before = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["path"])
                sizes = file.index["n_tokens"].astype(np.int64)
                starts = row["start"] + np.cumsum(sizes) - sizes
                part = np.cumsum(sizes) * 4 // _READ_BYTES
                for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(part)) + 1):
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(file.index["doc_id"][rows], mask=~file.index["named"][rows]),
                        "start": starts[rows],
                        "token_ids": pa.array([file.document(i).tobytes() for i in rows.tolist()], pa.binary()),
                    })
                file.close()

    return placed.repartition(max(1, files.count())).mapInArrow(read, _TOKENS)
