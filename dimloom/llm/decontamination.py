"""Find benchmark passages in documents with one automaton.

Benchmark texts are normalised to lower-case words and cut into windows of
consecutive words.  All windows go into one Aho-Corasick automaton, which
reads every normalised document once and reports each occurrence; offsets
are mapped back to the document's own text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.session import checkpoint_root

#: Words in a window; a benchmark text of fewer words is one window.
WINDOW_WORDS = 13
#: A document is contaminated if at least one in so many of its words is hit.
CONTAMINATED_ONE_IN = 20
#: Benchmark text in one automaton, which takes some 600 bytes of memory for
#: each byte of text.  More text takes more automata, one after another.
AUTOMATON_BYTES = 400_000

RESULT_TYPE = (
    "struct<n_words:bigint,n_hit:bigint,item_ids:array<string>,"
    "runs:array<struct<start:int,stop:int>>,spans:array<struct<start:int,stop:int>>>"
)
_RUNS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
_RESULT = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.string())), ("runs", _RUNS), ("spans", _RUNS),
])

#: Bytes to normalised bytes: A-Z to a-z; a-z, 0-9 and all bytes of non-ASCII
#: characters to themselves; any other byte to a space.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def _joined(raw: bytes) -> bytes:
    """A text's normalised words with one space around each."""
    words = raw.translate(_NORMAL).split()
    return b" " + b" ".join(words) + b" " if words else b""


class Windows:
    """The automaton over the windows of (item id, text) pairs."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        owners: dict[str, set[str]] = {}
        for item_id, text in items:
            words = _joined(text.encode()).decode("latin-1").split(" ")[1:-1]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                found = owners.setdefault(" " + " ".join(words[i:i + window]) + " ", set())
                if item_id is not None:
                    found.add(item_id)
        self.automaton = ahocorasick.Automaton()
        for text, ids in owners.items():
            self.automaton.add_word(text, (len(text), text.count(" ") - 1, tuple(ids)))
        if owners:
            self.automaton.make_automaton()
        self.empty = not owners

    def scan(self, raw: bytes, before: dict | None = None) -> dict:
        """Words, hit words, items and hit spans of one text, added to earlier findings."""
        text = _joined(raw)
        n_words = max(0, text.count(b" ") - 1)
        found = [] if self.empty or not text else list(self.automaton.iter(text.decode("latin-1")))
        if not found:
            return before or {"n_words": n_words, "n_hit": 0, "item_ids": [], "runs": [], "spans": []}
        gaps = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
        starts = np.searchsorted(gaps, [end + 1 - size for end, (size, _, _) in found])
        change = np.zeros(n_words + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + [words for _, (_, words, _) in found], -1)
        hit = np.cumsum(change[:-1]) > 0
        for run in before["runs"] if before else []:
            hit[run["start"]:run["stop"]] = True
        runs = _edges(hit)

        words = _edges(np.frombuffer(raw.translate(_NORMAL), np.uint8) != 32)
        characters = np.r_[0, np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)]
        spans = np.c_[characters[words[runs[:, 0], 0]], characters[words[runs[:, 1] - 1, 1]]]
        items = {i for _, (_, _, ids) in found for i in ids}.union(before["item_ids"] if before else ())
        return {
            "n_words": n_words,
            "n_hit": int(hit.sum()),
            "item_ids": sorted(items),
            "runs": [{"start": a, "stop": b} for a, b in runs.tolist()],
            "spans": [{"start": a, "stop": b} for a, b in spans.tolist()],
        }


def _edges(marked: np.ndarray) -> np.ndarray:
    """Start and end of every run of marked positions."""
    return np.flatnonzero(np.diff(np.r_[False, marked, False].astype(np.int8))).reshape(-1, 2)


#: The automaton in use, by its broadcast; one at a time in each Python process.
_built: dict[str, Windows] = {}


def _scanner(items: DataFrame, window: int):
    """A column function that looks for the windows of a bounded set of items."""
    rows = [(r.item_id, r.text) for r in items.collect()]
    shared, name = items.sparkSession.sparkContext.broadcast(rows), uuid.uuid4().hex

    @F.arrow_udf(RESULT_TYPE)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        if name not in _built:
            _built.clear()
            _built[name] = Windows(shared.value, window)
        windows = _built[name]
        for texts, before in batches:
            yield pa.array([windows.scan(*x) for x in zip(texts.to_pylist(), before.to_pylist())], _RESULT)

    return scan


def find_passages(
    docs: DataFrame, benchmark: DataFrame, into: str, text: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """Documents with a column ``into`` that says what they share with a benchmark.

    ``benchmark`` has columns ``item_id`` and ``text``.  The new column is a
    struct: the number of words, the words inside any occurrence of a window,
    the ids of the items with occurring windows (sorted as strings), the hit
    runs as word indexes and as code points of the text, ends exclusive.

    NULL texts, of documents or of items, have no words.  An item without an
    id is searched for but not named.  A column called ``into`` is replaced;
    all other columns stay.  A benchmark larger than ``AUTOMATON_BYTES`` is
    split by item, and each part adds to the findings of those before it.
    """
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 + size // AUTOMATON_BYTES
    raw = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        before = F.col(into) if part else F.lit(None).cast(RESULT_TYPE)
        docs = docs.withColumn(into, _scanner(own, window)(raw, before))
        if part < parts - 1:
            checkpoint_root(docs.sparkSession)
            docs = docs.checkpoint()  # so that one automaton at a time is in memory
    return docs


def is_contaminated(found: Column, one_in: int = CONTAMINATED_ONE_IN) -> Column:
    """Whether at least one word, and at least one in ``one_in``, is hit."""
    return (found["n_hit"] > 0) & (found["n_hit"] * one_in >= found["n_words"])
