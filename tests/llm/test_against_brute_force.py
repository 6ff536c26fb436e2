"""The text operators against plain Python versions of what they compute."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash

from dimloom.llm import (
    bpe, decontamination, html_text, line_dedup, quality, queries, secrets, simhash, storage, suffixes, topk, warc,
)
from dimloom.llm.page_layouts import lay_out
from pyspark.sql import functions as F

from tests.conftest import data_folder

#: Invented texts: empty, blank, repeated, very long, with odd white space and characters.
ODD_TEXTS = [
    None, "", " ", "\n\n", "One two three four five six seven.", "One two three four five six seven.",
    "a" * 5000, "word " * 3000, "tab\tand space\r\nline", "ÄÖÜ ß 你好 \U0001f600 é", "x\x00y", "<|endoftext|> a",
]


def odd_docs(spark):
    """Odd texts with repeated rows, a missing id and columns whose names clash with results."""
    rows = [(i, t, "kept", 1) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[4], (None, "One two three four five six seven.", None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, component_id string, known int")


def test_tokens_equal_those_of_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = queries.vocabulary_path()
    other = tokenizers.Tokenizer.from_file(path)
    ids = bpe.encode(F.col("text"), path)
    for docs in (odd_docs(spark), spark.read.parquet(data_folder("sf0.001") + "/documents.parquet")):
        for row in docs.select("text", ids.alias("ids"), bpe.decode(ids, path).alias("back")).collect():
            expected = other.encode(row.text or "", add_special_tokens=False).ids
            assert np.frombuffer(row.ids, "<u4").tolist() == expected
            assert row.back == (row.text or "")


def _hit_words(text, items):
    split = lambda t: [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w]
    words, hit, found = split(text), set(), set()
    for item_id, item in items:
        own = split(item)
        for i in range(max(1, len(own) - 12) if own else 0):
            window = own[i:i + 13]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_benchmark_passages(spark, monkeypatch):
    rng = random.Random(3)
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(["Ab", "c", "é", "d9"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([1, 3, 12, 13, 14, 30])] + [(7, None), (8, "?!")]
    items[0] = (0, "zzz")
    docs = [(i, text(rng.randrange(60)) + rng.choice(["", " ZZZ"]) + " " + rng.choice(items[:6])[1]) for i in range(60)]
    docs += [(99, None)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    for limit in (decontamination.AUTOMATON_BYTES, 60):
        monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", limit)
        for row in decontamination.find_passages(frame, benchmark, "found").collect():
            assert (row.found.n_words, row.found.n_hit, row.found.item_ids) == _hit_words(row.text, items)
            marked = " ".join(row.text[s.start:s.stop] for s in row.found.spans) if row.text else ""
            assert _hit_words(marked, [])[0] == row.found.n_hit


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-256, 256, (700, 12)) * rng.integers(1, 9, (700, 1))
    vectors[100:300] = vectors[100]
    vectors[301] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1] * 12), (900, None)]
    frame = spark.createDataFrame(rows, "id bigint, vector array<bigint>")
    found = topk.top_k(frame.where("id % 7 = 0"), frame, 5).collect()
    scores = vectors @ vectors.T
    expected = {
        (q, rank + 1, i, scores[q, i]) for q in range(0, 700, 7)
        for rank, i in enumerate(sorted(set(range(700)) - {q}, key=lambda i: (-scores[q, i], i))[:5])
    }
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert topk.top_k(frame.limit(0), frame.limit(0), 5).collect() == []


def test_coordinate_pruning_keeps_every_good_row():
    rng = np.random.default_rng(6)
    centre = rng.normal(size=8) * 200
    vectors = np.rint(centre + rng.normal(size=(500, 8)) * rng.choice([2, 200], (500, 1))).astype(np.int64)
    bucket = topk.Bucket(np.arange(500), vectors)
    for query in vectors[:50]:
        scores = bucket.vectors @ query
        length = np.sqrt(query @ query)
        for share in (0.5, 0.85, 0.95, 0.999):
            bound = share * length * bucket.length[0]
            rows = np.arange(500)[bucket.candidates(query / length, length, bound)]
            assert set(np.flatnonzero(scores >= bound)) <= set(rows)


def _simhash(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode()
    words = [w for w in re.split(rb"[\x20\x09-\x0D]+", words) if w]
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark):
    docs = spark.read.parquet(data_folder("sf0.001") + "/documents.parquet").select("doc_id", "text")
    docs = docs.union(odd_docs(spark).selectExpr("doc_id + 1000", "text"))
    rows = {(r.doc_id, r.text) for r in docs.collect()}
    prints = {(i, t): _simhash(t) for i, t in rows}
    group = {p: p for p in prints.values()}
    root = lambda p: p if group[p] == p else root(group[p])
    for a in group:
        for b in group:
            if (a ^ b).bit_count() <= 3:
                group[root(a)] = root(b)
    smallest = {}
    for (i, _), p in prints.items():
        if i is not None:
            smallest[root(p)] = min(i, smallest.get(root(p), i))
    expected = Counter((r.doc_id, prints[r.doc_id, r.text], smallest.get(root(prints[r.doc_id, r.text]))) for r in docs.collect())
    found = Counter((r.doc_id, r.fingerprint % 2 ** 64, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == expected


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_close_fingerprints(spark, distance):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(5)}
    for p in list(prints):
        for _ in range(40):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))))
    signed = sorted(p - 2 ** 64 if p >> 63 else p for p in prints)
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint bigint")
    found = [tuple(r) for r in simhash.close_pairs(frame, distance).collect()]
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2 ** 64).bit_count() <= distance}
    assert set(found) == expected and len(found) == len(expected)


def test_fingerprint_variants_are_not_broadcast(spark, capsys):
    prints = storage.stored(spark.range(1000).select(F.xxhash64("id").alias("fingerprint")), "fingerprints")
    simhash.close_pairs(prints).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def _known_secrets(text):
    kinds = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        "access": ("AKIA[A-Z0-9]+", 0, 18), "hex": ("[0-9a-f]+", 0, 16),
    }
    return sorted(
        (m.start(), place, m.end(), kind) for place, (kind, (pattern, group, least)) in enumerate(kinds.items())
        for m in re.finditer(pattern, text or "") if len(m[group]) >= least
    )


def test_known_secrets_and_random_strings(spark):
    rng = random.Random(8)
    pieces = [  # invented credentials
        "password", "Token", "API_KEY", "secret", ":", "=", " = ", '"', "'", "AKIA", "ABCDEFGHIJKLMNOP2", "0a1b2c3d4e5f6a7b", "é ", "\U0001f600",
        "deadbeef", "hunter2", "\n", "abcdefghijkl", "==",
    ]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(30))) for _ in range(300)] + ODD_TEXTS
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    strings = ["".join(rng.choice(letters) for _ in range(40)) for _ in range(20)]
    plain = ["internationalisationcommittee", "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGH", "https/example/articles/page", "a" * 40] * 20
    rows = list(enumerate([*texts, *(f"see {s} there" for s in strings + plain)]))
    found = {r.doc_id: r for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        assert [tuple(s) for s in found[i].known] == _known_secrets(text)
    random_ones = [bool(found[i].random) for i in range(len(texts), len(rows))]
    assert sum(random_ones[:20]) >= 19 and not any(random_ones[20:])


def _line_sets(text):
    lines = [[w for w in line.lower().split(" ") if w] for line in (text or "").split("\n")]
    return [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else None for w in lines]


def test_repeated_lines(spark):
    docs = spark.read.parquet(data_folder("sf0.001") + "/documents.parquet").select("doc_id", "text")
    changed = docs.where("doc_id < 30").selectExpr("doc_id + 5000", "regexp_replace(text, '^([^ ]+) ', 'changed ')")
    rows = sorted((r.doc_id, r.text) for r in docs.union(changed).collect())
    seen, expected = [], {}
    for i, text in rows:
        keep = []
        for line, own in zip(text.split("\n"), _line_sets(text)):
            if own is None or not any(len(own & s) >= 0.8 * len(own | s) for s in seen):
                keep.append(line)
            if own is not None and own not in seen:
                seen.append(own)
        expected[i] = "\n".join(keep)
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs.union(changed)).collect()}
    assert found == expected


def test_similar_lines_behind_an_unlike_one(spark):
    """Two lines are compared although an older, unlike line holds all rare shingles that they share."""
    # Made-up words: those of "rare" stand in three lines, those of "common" and "other" in many places.
    rare, common, other = ([f"{name}{i}" for i in range(n)] for name, n in (("rare", 8), ("common", 15), ("other", 12)))
    texts = [
        " ".join(rare + common[:4] + other),
        " ".join(["first", *rare, *common]),
        " ".join(["second", *rare, *common]),
        "\n".join(" ".join([word] * 40) for word in common + other),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    kept = {r.doc_id: r.kept_lines for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert kept == {0: 1, 1: 1, 2: 0, 3: len(common + other)}


def test_repeated_lines_of_odd_documents(spark):
    docs = odd_docs(spark)
    found = line_dedup.drop_repeated_lines(docs)
    assert found.columns == [*docs.columns, "kept_lines"] and found.count() == docs.count()
    text = {r.doc_id: r.text for r in found.collect() if r.doc_id is not None}
    assert text[0] is None and text[1] == "" and text[3] == "\n\n" and text[4] == ODD_TEXTS[4] and text[5] == ""
    assert line_dedup.drop_repeated_lines(docs.where("false")).count() == 0


def test_repeated_lines_of_rows_that_share_an_id(spark):
    # Made-up lines; the columns have names that the operator uses itself.
    rows = [(0, "a line of several words", 1, 1), (1, "A line of  several words", 2, 2), (1, "another line", 3, 3), (1, "another line", 4, 4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, unique_lines int, doc int")
    found = {(r.doc, r.unique_lines): (r.text, r.kept_lines) for r in line_dedup.drop_repeated_lines(docs).collect()}
    kept = ("another line", 1)
    assert found == {(1, 1): (rows[0][1], 1), (2, 2): ("", 0), (3, 3): kept, (4, 4): kept}


def test_archives_round_trip(spark):
    pages = [(i, f"http://e.org/{i}", t) for i, t in enumerate(["x" * 99, "x" * 99, "y" * 100, "y" * 100, "é" * 70000, None, "", "y" * 100])]
    pages += [(100 + i, None, os.urandom(3000).hex()) for i in range(200)]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3)
    files = warc.archive_pages(frame)
    for split in (1000, warc.SPLIT_BYTES):
        found = {int(r.record_id): r for r in warc.read_archives(files, split).collect()}
        assert warc.read_archives(files, split).count() == len(pages) == len(found)
        for i, url, html in pages:
            payload = (html or "").encode()
            first = min(j for j, _, h in pages if h == html) if len(payload) >= 100 else i
            row = found[i]
            assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
            assert (row.record_type, row.refers_to) == (("response", None) if first == i else ("revisit", str(first)))
            assert row.payload == (payload if first == i else None) and row.target_uri == (url or "")


def test_article_text(spark):
    pages = spark.read.parquet(data_folder("sf0.01") + "/pages.parquet")
    forest = html_text.fit_on_sample(pages)
    page = """<html><body><div id="topMenu"><a href=x>Home</a></div><div class="cookie-notice">We use cookies, accept them.</div>
      <div class="post-content"><h1>A  title</h1><p>First paragraph &amp; more,<br>long enough to be read.<p>Second one<script>x("</p>")</script> goes on.</div>
      <div class="sidebar"><p>Other things that you might like to read</p></div><section class="comments"><p>I disagree, said a reader.</p></section>"""
    article = '<nav><a href=x>Home</a></nav><article>%s<p>Some more text that is long enough to be read.</p></article>'
    kept = {  # parts of an article whose names sound like parts around it
        10: ('<div class="post-header"><h1>A heading</h1></div>', "A heading"),
        11: ('<div id="share-price"><p>The share price rose by three percent on Monday.</p></div>', "The share price rose by three percent on Monday."),
        12: ("<p>Let <math>x</math> be small</p>", "Let x be small"),
    }
    rows = [(1, page), (2, None), (3, ""), (4, "<nav>Home</nav>"), *((i, article % html) for i, (html, _) in kept.items())]
    found = spark.createDataFrame(rows, "page_id int, html string").select("page_id", html_text.main_text(F.col("html"), forest).alias("text"))
    text = dict(found.collect())
    assert text[1] == "A title\nFirst paragraph & more, long enough to be read.\nSecond one goes on."
    assert text[2] == text[3] == text[4] == ""
    for i, (_, line) in kept.items():
        assert text[i] == line + "\nSome more text that is long enough to be read."

    # Pages in layouts that the trees were not trained on, and all stored pages, which mark their article.
    rng = random.Random(5)
    words = " ".join(text.values()).split()
    laid_out = [lay_out(words, rng) for _ in range(200)]
    right = 0
    for (html, wanted), found in zip(laid_out, html_text.main_texts([html for html, _ in laid_out], forest)):
        right += found == "\n".join(t for _, t in html_text.Page(html).pieces if t in wanted)
    assert right >= 190
    sources = [r.html or "" for r in pages.select("html").collect()]
    for html, found in zip(sources, html_text.main_texts(sources, forest)):
        stored = html_text.Page(html)
        inside = stored.in_article()
        assert found == "\n".join(t for node, t in stored.pieces if inside[node])


@pytest.mark.parametrize("markup", ["<p", '<a "', "<a '>", "<!x", "<svg>", "<script></script", "<div></p>", "<!--"])
def test_pages_of_broken_markup_are_read_in_linear_time(markup):
    start = time.process_time()
    html_text.Page(markup * (1_000_000 // len(markup)))
    assert time.process_time() - start < 30


def test_quality_on_held_out_documents(spark):
    folder = data_folder("sf0.01")
    scored = queries.document_quality(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.95
    model = quality.fit([("good text here", 1), ("BAD!! BAD!!", 0)] * 20)
    scores = odd_docs(spark).select(quality.score(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scores)


@pytest.mark.parametrize("seed", range(6))
def test_suffix_array(seed):
    rng = np.random.default_rng(seed)
    for n in [*range(1, 40), 500]:
        text = rng.integers(1, rng.choice([2, 3, 9, 10 ** 7]), n)
        assert suffixes.suffix_array(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


def test_repeated_passages(spark, monkeypatch):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [text(n) for n in (150, 190, 230, 700)]
    texts = [text(rng.randrange(300)) + rng.choice(shared) + text(rng.randrange(90)) + rng.choice(shared) for _ in range(40)]
    texts += [None, "", "ab" * 130, "x" * 199, "y" * 201, texts[0], texts[0], "é" * 99 + "x" * 3]
    places = Counter(r[i:i + 200] for r in ((t or "").encode() for t in texts) for i in range(len(r) - 199))
    monkeypatch.setattr(suffixes, "_STRETCH", 333)
    frame = spark.createDataFrame(enumerate(texts), "doc_id bigint, text string").repartition(3)
    rows = {r.doc_id: r for r in suffixes.drop_repeated_passages(frame).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        raw = (t or "").encode()
        gone = {at + j for at in range(len(raw) - 199) if places[raw[at:at + 200]] > 1 for j in range(200)}
        assert rows[i].kept == bytes(b for j, b in enumerate(raw) if j not in gone)
        assert {j for s in rows[i].removed for j in range(s.start, s.stop)} == gone and rows[i].n_bytes == len(raw)


def test_no_task_compares_all_text_around_a_common_string(spark, monkeypatch):
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    footer, notice = text(120), text(230)
    # Made-up texts: a footer shorter than a passage in each, a longer notice in some.
    texts = [text(300) + footer + text(300) + chr(200 + i) + notice * (i % 10 == 0) for i in range(100)]
    compare, bound = suffixes._compare, 5000

    def watched(batches):
        batches = list(batches)
        sizes = Counter()
        for row in (row for batch in batches for row in batch.to_pylist()):
            sizes[row["anchor"]] += len(row["piece"])
        assert max(sizes.values(), default=0) <= bound
        yield from compare(iter(batches))

    monkeypatch.setattr(suffixes, "_compare", watched)
    monkeypatch.setattr(suffixes, "SORTED_BYTES", bound)
    frame = spark.createDataFrame(enumerate(texts), "doc_id bigint, text string")
    for row in suffixes.drop_repeated_passages(frame).collect():
        raw = texts[row.doc_id].encode()
        assert row.kept == (raw[:-230] if row.doc_id % 10 == 0 else raw)


def test_passages_of_millions_of_equal_bytes(spark):
    for unit in (b"-", b"-="):
        start, passages, _ = suffixes.anchors(unit * (3_000_000 // len(unit)))
        assert len(start) < 30_000 and passages.sum() == 3_000_000 - 199
    texts = ["begin" + "-" * 3_000_000 + "end", "-" * 200, "-" * 199]  # made up
    frame = spark.createDataFrame(enumerate(texts), "doc_id bigint, text string")
    kept = {r.doc_id: r.kept for r in suffixes.drop_repeated_passages(frame).collect()}
    assert kept == {0: b"beginend", 1: b"", 2: b"-" * 199}
