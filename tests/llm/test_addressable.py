"""Stored token ids against the tokenizer itself, read whole and one by one."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from rallyframe.llm import addressable, queries

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("most", [1, 250, 300, 2**17, 2**32 - 1])
def test_levels_give_back_every_id(most):
    rnd = np.random.default_rng(3)
    for n in (0, 1, 7, 512, 513, 5000):
        ids = rnd.integers(0, most, n, dtype=np.uint32, endpoint=True)
        levels = addressable.pack(ids)
        assert (addressable.unpack(levels) == ids).all()
        assert [addressable.id_at(levels, p) for p in range(n)] == ids.tolist()


def test_stored_ids_equal_the_tokenizer(spark, work_dir, monkeypatch):
    monkeypatch.setattr(addressable, "SEGMENT", 400)
    monkeypatch.setattr(addressable, "CHARS", 500)
    rnd = random.Random(8)
    # Made-up texts with odd white space, special tokens and marks; NULL, empty, long and repeated ones.
    words = ["Don't", "can 't", "a\x1cb", "x　y", "́e", "İΣΑΣ", "<|endoftext|>", "12,5", "\r\n", "\t", " ", "été", "the"]
    rows = [(n, " ".join(rnd.choices(words, k=rnd.randrange(60))), 1) for n in range(60)]
    rows += [(5, "again", 1), (5, "again", 1), (None, "no key", 1), (77, None, 1), (78, "", 1), (79, "the end " * 900, 1)]
    rnd.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    addressable.write_tokens(docs, f"{work_dir}/t", TOKENIZER)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = Counter((k, tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2])) for k, t, _ in rows)
    got = sorted(addressable.read_tokens(spark, f"{work_dir}/t").collect(), key=lambda r: r["start"])
    ids = [np.frombuffer(r["ids"], "<u4").tolist() for r in got]
    assert Counter((r["doc_id"], tuple(i)) for r, i in zip(got, ids, strict=True)) == want
    assert [r["doc_id"] for r in got] == sorted((k for k, _, _ in rows), key=lambda k: (k is not None, k))
    flat = [i for some in ids for i in some]
    assert [r["start"] for r in got] == [sum(map(len, ids[:n])) for n in range(len(ids))]
    places = [*range(0, len(flat), 7), 3, 3, len(flat) - 1]
    asked = spark.createDataFrame([(p,) for p in [*places, None, -1, len(flat)]], "position long")
    found = addressable.tokens_at(spark, f"{work_dir}/t", asked).collect()
    assert sorted(map(tuple, found)) == sorted((p, flat[p]) for p in places)


def test_no_documents(spark, work_dir):
    addressable.write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{work_dir}/t", TOKENIZER)
    assert addressable.read_tokens(spark, f"{work_dir}/t").count() == 0


def test_digests_of_stored_documents(spark, work_dir):
    rows = [(2, "b c"), (1, None), (3, "<|startoftext|>")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{work_dir}/documents.parquet")
    tokenizer, start, want = Tokenizer.from_file(TOKENIZER), 0, []
    for key, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.stored_tokens(spark, work_dir).collect())) == want
