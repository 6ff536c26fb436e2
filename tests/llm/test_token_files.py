"""Token files, written and read back."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest

from dimloom.llm import bpe, token_files
from dimloom.llm.queries import vocabulary_path

#: Invented texts: empty, missing, repeated, long, and with characters beyond ASCII.
TEXTS = [None, "", "One two three.", "One two three.", "é 漢字 \U0001f600", "word " * 5000, "<|endoftext|>"]
SCHEMA = "doc_id bigint, text string, start bigint, path string"


@pytest.mark.parametrize("file_bytes", [token_files.FILE_BYTES, 300])
def test_round_trip(spark, monkeypatch, file_bytes):
    monkeypatch.setattr(token_files, "FILE_BYTES", file_bytes)
    path = vocabulary_path()
    words = bpe.vocabulary(path)
    docs = [(i, TEXTS[i * 5 % 7] if i % 3 else f"text {i} of many short ones", None, "x") for i in range(400, 0, -1)]
    docs += [(None, "no id", 1, None), docs[3]]
    files = token_files.write_token_files(spark.createDataFrame(docs, SCHEMA), partial(bpe.encode_texts, path), 7, id_bytes=2)
    found = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    start = 0
    for row, (doc_id, text, *_) in zip(found, sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0)), strict=True):
        expected = np.r_[np.frombuffer(words.encode([text or ""])[0], "<u4"), 7]
        assert (row.doc_id, row.start) == (doc_id, start)
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected.tolist()
        start += len(expected)
    listed = files.orderBy("task", "part").first()
    file = token_files.TokenFile(listed.path)
    assert [file.document(i).tobytes() for i in (1, 0)] == [found[1].token_ids, found[0].token_ids]
    file.close()


def test_ids_that_do_not_fit_and_no_documents(spark):
    path = vocabulary_path()
    empty = token_files.write_token_files(spark.createDataFrame([], SCHEMA), partial(bpe.encode_texts, path))
    assert token_files.read_token_files(empty).count() == 0
    with pytest.raises(ValueError, match="does not fit"):
        token_files._packed(np.array([70000], "<u4").tobytes(), 2)
