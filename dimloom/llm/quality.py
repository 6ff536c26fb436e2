"""A text quality classifier over learned subword embeddings.

Every word of a text has a vector: the mean of the learned vectors of its
hash and of the hashes of its character n-grams.  A text's vector is the mean
over its words, and a softmax layer turns it into class probabilities.  All
vectors are trained by stochastic gradient descent.

The output layer is linear, so scoring needs one number per word; a worker
keeps those of the words it has met.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.llm.batches import slices

BUCKETS = 1 << 16
DIMENSIONS = 8
GRAM_SIZES = (2, 3)
#: Odd multipliers of the hashes.
_PRIME, _MIX = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)
EPOCHS = 3
LEARNING_RATE = 20.0
#: Labelled texts that a model is fitted on at most; they are trained on the Spark driver.
TRAINING_ROWS = 4_000
#: Words whose number one worker keeps before it starts anew.
CACHE_WORDS = 800_000
#: Stands for a word that repeats the word before it, and for the end of a text.
_AGAIN, _END = " again", " end"


def words_of(text: str) -> list[str]:
    """The words of a text at its white space, with markers; never empty."""
    words = text.split()
    return [*words[:1], *[_AGAIN if a == b else a for a, b in zip(words[1:], words)], _END]


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (((hashes ^ (hashes >> np.uint64(32))) * _MIX) >> np.uint64(48)).astype(np.int64) % BUCKETS


def buckets_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and of their character n-grams, and the word of each bucket."""
    sizes = np.array([len(w) + 2 for w in words], dtype=np.int64)
    letters = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le"), "<u4").astype(np.uint64)
    first = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(letters)) - first[owner]
    powers = np.cumprod(np.full(sizes.max(initial=1), _PRIME, np.uint64))
    whole = np.add.reduceat(letters * powers[place], first) if len(words) else np.empty(0, np.uint64)
    buckets, owners = [_bucket(whole)], [np.arange(len(words))]
    for n in GRAM_SIZES:
        starts = np.flatnonzero(place + n <= sizes[owner])
        grams = np.full(len(starts), n, np.uint64)
        for i in range(n):
            grams = grams * _PRIME + letters[starts + i]
        buckets.append(_bucket(grams * _PRIME))
        owners.append(owner[starts])
    return np.concatenate(buckets), np.concatenate(owners)


def _features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and their weights, which add up to one."""
    words = Counter(words_of(text))
    buckets, owner = buckets_of(list(words))
    share = np.fromiter(words.values(), np.float64) / words.total() / np.bincount(owner)
    distinct, at = np.unique(buckets, return_inverse=True)
    return distinct, np.bincount(at, share[owner]).astype(np.float32)


@dataclass
class Model:
    """Log-odds of class 1 for each bucket, from the vectors and the output layer."""

    odds: np.ndarray
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of class 1 for each text."""
        found = [words_of(t) for t in texts]
        words = [w for part in found for w in part]
        odds = list(map(self.known.get, words))
        if None in odds:
            if len(self.known) > CACHE_WORDS:
                self.known.clear()
            new = list(set(words).difference(self.known))
            buckets, owner = buckets_of(new)
            means = np.bincount(owner, self.odds[buckets]) / np.bincount(owner)
            self.known.update(zip(new, means.tolist()))
            odds = list(map(self.known.__getitem__, words))
        counts = np.array([len(part) for part in found])
        sums = np.add.reduceat(np.array(odds), np.cumsum(counts) - counts)
        return 1 / (1 + np.exp(-np.clip(sums / counts, -500, 500)))


def fit(examples: list[tuple[str, int]], seed: int = 7) -> Model:
    """Train on (text, label) pairs with labels 0 and 1.

    Without an example every text scores one half.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output = np.zeros((DIMENSIONS, 2), np.float32)
    data = [(*_features(text), label) for text, label in examples]
    steps, done = EPOCHS * len(data), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(data)):
            at, weights, label = data[i]
            own = vectors[at]
            hidden = weights @ own
            scores = hidden @ output
            chance = np.exp(scores - scores.max())
            error = chance / chance.sum()
            error[label] -= 1
            rate = LEARNING_RATE * (1 - done / steps)
            vectors[at] = own - rate * weights[:, None] * (output @ error)
            output -= rate / 40 * np.outer(hidden, error)
            done += 1
    return Model(vectors @ (output[:, 1] - output[:, 0]))


def fit_on_sample(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
                  label: str = "quality", rows: int = TRAINING_ROWS) -> Model:
    """Fit on a fixed sample of at most ``rows`` labelled documents.

    The sample takes the documents with the smallest hashes of their ids, so
    the same tables give the same model.  Labels other than 0 and 1 and NULL
    ids or texts are passed over; of a repeated id one label counts.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col(id_column).isNotNull())
        .groupBy(id_column).agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64(id_column), id_column).limit(rows)
    )
    texts = docs.where(F.col(text).isNotNull()).select(id_column, F.col(text).alias("text"))
    found = texts.join(F.broadcast(chosen), id_column).select(id_column, "text", "label").collect()
    return fit([(r["text"], r["label"]) for r in sorted(found, key=lambda r: (r[id_column], r["text"]))])


def score(text: Column, model: Model) -> Column:
    """Probability of label 1 for a text column; NULL counts as empty."""
    odds = model.odds

    @F.arrow_udf("double")
    def chance(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Model(odds)
        for batch in batches:
            parts = [own.scores(part) for part in slices(batch.to_pylist())]
            yield pa.array(np.concatenate([np.empty(0), *parts]), pa.float64())

    return chance(F.coalesce(text, F.lit("")))


def held_out(id_column: Column) -> Column:
    """Whether a document is kept from training: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 3 == 1, F.lit(False))
