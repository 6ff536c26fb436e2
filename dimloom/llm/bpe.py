"""Byte-level BPE encoding and decoding as column functions.

A text is cut at its single spaces into chunks, which a worker looks up in a
bounded cache.  Chunks that it has not met yet are cut into words by the
vocabulary's split pattern and encoded together: their symbols lie in one
flat array, each round finds the rank of every neighbouring pair by binary
search over the sorted pair keys, and merges each word's lowest-ranked pair
wherever it stands in that word.

Token ids travel as a binary column of little-endian unsigned 32-bit
integers: four bytes a token, readable by ``numpy.frombuffer``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from dimloom.llm.batches import slices

#: How byte-level vocabularies cut text into words.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: White space beside a space: such texts are not cut at their spaces.
_WIDE_SPACE = re.compile(r" \s|[^\S ] ")
_TWO_SPACES = re.compile(r"\s\s")
#: Bytes of chunks and their tokens, about, after which a worker keeps only those of the texts at hand.
CACHE_BYTES = 32 << 20
#: What a chunk takes beside its characters and tokens, about.
_CHUNK_BYTES = 180
_NO_PAIR = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in byte order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    shifted = {b: 0x100 + i for i, b in enumerate(others)}
    return [chr(shifted.get(b, b)) for b in range(256)]


def flat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of every range, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class Vocabulary:
    """The merges and tokens of one tokenizer file, ready for array lookups."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.size = 1 + max([*ids.values(), *self.special.values()])
        symbols = byte_symbols()
        self.byte_ids = np.array([ids[s] for s in symbols], dtype=np.int64)

        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.ranks = order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], dtype=np.int64)

        to_byte = {s: b for b, s in enumerate(symbols)}
        content = [b""] * self.size
        for token, i in ids.items():
            content[i] = bytes(to_byte[c] for c in token)
        for token, i in self.special.items():
            content[i] = token.encode()
        self.token_lengths = np.array([len(c) for c in content], dtype=np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(content), dtype=np.uint8)

        self.words = regex.compile(SPLIT_PATTERN)
        self.specials = (
            regex.compile("(" + "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")")
            if self.special else None
        )
        # A key without a space stands for itself after a space; a key that
        # starts with a space stands for what follows that space.
        self.known = {" " + token: i for i, token in enumerate(self.special)}
        self.held, self.cache_bytes = 0, CACHE_BYTES
        self.ids = np.array(list(self.special.values()), dtype=np.uint32)
        self.starts = np.arange(len(self.special), dtype=np.int64)
        self.lengths = np.ones(len(self.special), dtype=np.int64)

    def _keep_only(self, chunks: set[str]) -> None:
        """Forget all other chunks, but no special token."""
        kept = [k for k in self.known if k in chunks or k[1:] in self.special]
        at = np.array([self.known[k] for k in kept], dtype=np.int64)
        self.ids = self.ids[flat_ranges(self.starts[at], self.lengths[at])]
        self.lengths = self.lengths[at]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.known = dict(zip(kept, range(len(kept))))
        self.held = self._size(kept) + self.ids.nbytes

    def forget(self) -> None:
        """Empty the cache."""
        self._keep_only(set())

    @staticmethod
    def _size(chunks: list[str]) -> int:
        return sum(map(len, chunks)) + _CHUNK_BYTES * len(chunks)

    def _pair_ranks(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each given position, if it merges."""
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at] * self.size + symbols[after]
        found = np.searchsorted(self.keys, keys)
        found[found == len(self.keys)] = 0
        merges = (self.keys[found] == keys) & (word[at] == word[after]) & (after > at)
        return np.where(merges, self.ranks[found], _NO_PAIR)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and the number of each word's ids."""
        raw = [w.encode("utf-8") for w in words]
        symbols = self.byte_ids[np.frombuffer(b"".join(raw), dtype=np.uint8)]
        word = np.repeat(np.arange(len(raw)), [len(r) for r in raw])
        rank = self._pair_ranks(symbols, word, np.arange(len(symbols)))
        done_ids, done_words = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            counts = np.diff(np.r_[first, len(word)])
            best = np.repeat(np.minimum.reduceat(rank, first), counts)
            over = best == _NO_PAIR
            done_ids.append(symbols[over])
            done_words.append(word[over])

            chosen = (rank == best) & ~over
            # In a run of one repeated symbol every other pair merges, from the left.
            index = np.arange(len(chosen))
            run_start = np.maximum.accumulate(np.where(chosen & ~np.r_[False, chosen[:-1]], index, 0))
            chosen &= (index - run_start) % 2 == 0
            symbols[chosen] = self.merged[rank[chosen]]
            keep = ~over & ~np.r_[False, chosen[:-1]]
            symbols, word, rank, chosen = symbols[keep], word[keep], rank[keep], chosen[keep]
            changed = np.flatnonzero(chosen | np.r_[chosen[1:], False])
            rank[changed] = self._pair_ranks(symbols, word, changed)
        ids, owner = np.concatenate(done_ids), np.concatenate(done_words)
        order = np.argsort(owner, kind="stable")
        return ids[order].astype(np.uint32), np.bincount(owner, minlength=len(raw))

    def _learn(self, new: list[str]) -> None:
        """Encode chunks and add them to the cache."""
        alone = [k for k in new if k[:1] == " "]
        after_space = [k for k in new if k[:1] != " "]
        # Chunks that follow a space are cut together, each of them starts with its space.
        words = self.words.findall("".join([" " + k for k in after_space]))
        starts = np.flatnonzero(np.fromiter((w[0] == " " for w in words), bool, len(words)))
        counts = np.diff(np.r_[starts, len(words)]).tolist()
        for key in alone:
            own = self.words.findall(key[1:])
            counts.append(len(own))
            words += own
        new = after_space + alone
        ids, sizes = self.merge(words)
        ends = np.r_[0, np.cumsum(sizes)][np.cumsum(counts)]
        starts = np.r_[0, ends[:-1]]
        self.known.update(zip(new, range(len(self.lengths), len(self.lengths) + len(new))))
        self.starts = np.r_[self.starts, len(self.ids) + starts]
        self.lengths = np.r_[self.lengths, ends - starts]
        self.ids = np.r_[self.ids, ids]
        self.held += self._size(new) + ids.nbytes

    def _chunks(self, text: str) -> list[str]:
        """The cache keys whose texts make up a text."""
        if self.specials is not None and any(s in text for s in self.special):
            return [
                key for part in self.specials.split(text) if part
                for key in ([" " + part] if part in self.special else self._chunks(part))
            ]
        if text[:1] == " " or text[-1:] == " " or (_TWO_SPACES.search(text) and _WIDE_SPACE.search(text)):
            return [" " + word for word in self.words.findall(text)]
        chunks = text.split(" ")
        chunks[0] = " " + chunks[0]
        return chunks

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text."""
        chunks, counts = [], []
        for text in texts:
            found = self._chunks(text)
            chunks += found
            counts.append(len(found))
        if not chunks:
            return [b""] * len(texts)
        at = np.fromiter(map(self.known.get, chunks, repeat(-1)), np.int64, len(chunks))
        unknown = np.flatnonzero(at < 0).tolist()
        if unknown:
            if self.held > self.cache_bytes:
                self._keep_only(set(chunks))
                unknown = range(len(chunks))  # what is kept has a new place
            self._learn(list({chunks[i] for i in unknown}.difference(self.known)))
            at[unknown] = [self.known[chunks[i]] for i in unknown]
        lengths = self.lengths[at]
        ids = self.ids[flat_ranges(self.starts[at], lengths)].astype("<u4")
        ends = np.r_[0, np.cumsum(lengths)][np.cumsum(counts)]
        packed = ids.tobytes()
        return [packed[4 * a:4 * b] for a, b in zip(np.r_[0, ends[:-1]].tolist(), ends.tolist())]

    def decode(self, packed: bytes) -> str:
        """The text of packed token ids; broken UTF-8 becomes U+FFFD."""
        ids = np.frombuffer(packed, dtype="<u4")
        at = flat_ranges(self.token_starts[ids], self.token_lengths[ids])
        return self.token_bytes[at].tobytes().decode("utf-8", "replace")


_loaded: dict[str, Vocabulary] = {}


def vocabulary(path: str) -> Vocabulary:
    """The vocabulary at a path, read once in each Python process."""
    if path not in _loaded:
        _loaded[path] = Vocabulary(path)
    return _loaded[path]


def encode_texts(vocabulary_path: str, texts: list[str], cache_bytes: int = CACHE_BYTES) -> list[bytes]:
    """Packed token ids of texts, outside of a column; a larger cache saves time in long jobs."""
    words = vocabulary(vocabulary_path)
    words.cache_bytes = cache_bytes
    return words.encode(texts)


def encode(text: Column, vocabulary_path: str) -> Column:
    """Packed token ids of a text column; NULL and empty texts have no tokens.

    ``vocabulary_path`` names a tokenizer file that every executor can open.
    Special tokens written in a text become their own ids; none is added.
    """

    @F.arrow_udf("binary")
    def packed_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.to_pylist()
            yield pa.array([ids for part in slices(texts) for ids in encode_texts(vocabulary_path, part)], pa.binary())
        # The worker may decode next, or do other work, beside one that encodes.
        vocabulary(vocabulary_path).forget()

    return packed_ids(F.coalesce(text, F.lit("")))


def decode(token_ids: Column, vocabulary_path: str) -> Column:
    """The text of packed token ids; NULL counts as no tokens."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = vocabulary(vocabulary_path)
        for batch in batches:
            yield pa.array([words.decode(ids) for ids in batch.to_pylist()], pa.string())

    return decoded(F.coalesce(token_ids, F.lit(b"")))
