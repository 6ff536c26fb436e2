"""Ranked search against scores computed for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from dimloom.llm import ranked_search


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def expected(docs, queries, k):
    counts = [(doc_id, Counter(words(text))) for doc_id, text, *_ in docs]
    holding = Counter(w for _, c in counts for w in c)
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    out = []
    for query_id, text in queries:
        scored = []
        for doc_id, c in counts:
            score = 0
            for w in words(text):
                if c[w]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1)))
                    m = 100 - 25 + 25 * sum(c.values()) * n_docs // total
                    score += weight * (1000000000 * c[w] // (1000 * c[w] + 12 * m))
            scored.append((-score, doc_id is None, doc_id))
        best = sorted(s for s in scored if s[0] < 0)[:k]
        out += [(query_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(best, 1)]
    return sorted(out, key=str)


SCHEMA = "doc_id bigint, text string, query_id string, query bigint, score int"


@pytest.mark.parametrize("limits", [{}, {"BLOCK_WORDS": 60}, {"BLOCK_DOCUMENTS": 7, "FIRST_SPLITS": 1, "MOST_SPLITS": 2, "QUERY_CHARS": 50}])
def test_ranking(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ranked_search, name, value)
    rng = random.Random(len(limits))
    vocabulary = [f"w{i}" for i in range(40)] + ["The", "É", "9", "x_y", "漢字"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, [1 / (i + 1) for i in range(45)], k=n))
    docs = [(i * 3 % 211, text(rng.randrange(40)), "a", None, 1) for i in range(200)]
    docs += [(1000 + i, docs[5][1], None, None, None) for i in range(30)]  # equal scores
    docs += [(None, docs[5][1], None, 1, 1), (2000, None, None, 1, 1), (2001, "", "", 1, 1), (2002, "w1 " * 3000, "", 1, 1)]
    docs.append(docs[7])
    queries = [(i, text(rng.randrange(1, 12))) for i in range(12)] + [(12, None), (13, "?!"), (14, "unknown"), (14, docs[5][1]), (None, "w3 w3 w5")]
    index = ranked_search.build_index(spark.createDataFrame(docs, SCHEMA))
    found = ranked_search.search(index, spark.createDataFrame(queries, "query_id bigint, text string"), 5)
    assert found.columns == ["query_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(docs, queries, 5)


def test_nothing_to_find(spark):
    queries = spark.createDataFrame([(1, "a")], "query_id bigint, text string")
    assert ranked_search.search(ranked_search.build_index(spark.createDataFrame([], SCHEMA)), queries, 3).count() == 0
    index = ranked_search.build_index(spark.createDataFrame([(1, "a b", None, None, None)], SCHEMA))
    assert ranked_search.search(index, queries.limit(0), 3).count() == 0
