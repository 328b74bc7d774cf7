"""Encoding and decoding against the tokenizers library; all texts are made up."""

import hashlib
import random
import tracemalloc

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedloom.llm import bpe

ODD = ["", " ", "a  b\n\n c", " \n x", "it's we're 'r 're", "x<|endoftext|>y <|endo", "ß" * 5000, "!" * 3000,
       " " * 3000 + "x", "\x1c\x1d a\x85b 　c", "日本語 テキスト" * 300, "é​\x00 \U0001f600"]
PARTS = ["'", "re", "s", " ", "  ", "\n", "\t", "a", "the", "1", "２", "Ⅷ", "!", "é", "日", "\U0001f600", "\xa0",
         "​", "<|endoftext|>", "<|", "́", "\x00", "\x1f", "ing", "-----"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_vocabulary())


@pytest.fixture(scope="module")
def vocab():
    return bpe.vocabulary(bpe.default_vocabulary())


def same(library, vocab, text):
    ids = library.encode(text, add_special_tokens=False).ids
    assert bpe.encode_text(vocab, text).tolist() == ids, text[:80]
    assert bpe.decode_ids(vocab, np.array(ids, np.int32)) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("slice_size", [16, 33, 70, 1 << 16])
def test_any_slices_give_the_library_ids(library, vocab, monkeypatch, slice_size):
    monkeypatch.setattr(bpe, "SLICE", slice_size)
    rng = random.Random(slice_size)
    for text in ODD + ["".join(rng.choices(PARTS, k=rng.randrange(1, 200))) for _ in range(400)]:
        same(library, vocab, text)


def test_long_pretokens_are_emitted_in_parts(library, vocab, monkeypatch):
    monkeypatch.setattr(bpe, "SLICE", 1000)
    rng = random.Random(2)
    for letters in ("abcdefghijklmnopqrstuvwxyz", "-=", "a", "ab", "0123456789", " ", "\n ", "etaoin"):
        text = "".join(rng.choices(letters, k=20000))
        same(library, vocab, text)
        same(library, vocab, text + "z 's")


def test_many_words_merge_as_each_alone(vocab):
    rng = random.Random(3)
    words = ["".join(rng.choices("abething -=é", k=rng.randrange(1, 40))).encode() for _ in range(3000)]
    words += [b"a" * k for k in range(1, 60)]
    assert vocab.merge_many(words) == [bpe.pack(vocab.merge(w)) for w in words]


def test_columns(spark, library):
    rows = [(1, "Hello  world"), (1, "Hello  world"), (2, None), (None, ""), (3, "ends mid-word 日")]
    path = bpe.default_vocabulary()
    docs = spark.createDataFrame([(i, t, 9) for i, t in rows], "doc_id long, text string, ids long")
    out = bpe.encode_documents(spark, docs, "").withColumn("again", bpe.decode("ids", path)).collect()
    assert sorted(((r.doc_id or 0), r.again) for r in out) == sorted(((i or 0), t or "") for i, t in rows)
    assert all(r.ids == library.encode(r.text or "", add_special_tokens=False).ids and r.n_tokens == len(r.ids)
               for r in out)
    assert bpe.encode_documents(spark, docs.limit(0), "").count() == 0


def test_digests_equal_those_of_the_whole_text(spark, library, vocab, monkeypatch):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = [(k, t) for k, t in enumerate([*ODD, None, "the same " * 3])]
    found = spark.createDataFrame(rows, "doc_id long, text string").select(
        "doc_id", bpe.token_digests("text", bpe.default_vocabulary()).alias("d")).select("doc_id", "d.*").collect()
    monkeypatch.setattr(bpe, "SLICE", 50)
    for row in found:
        text = rows[row.doc_id][1] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        want = (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))
        assert tuple(row)[1:] == want == bpe.digest_text(vocab, text)


def test_memory_does_not_grow_with_the_text(vocab):
    def peak(text):
        tracemalloc.start()
        bpe.digest_text(vocab, text)
        used = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return used

    text = "It's the same text, again and again.\n" * 50_000
    assert peak(text * 8) < 1.5 * peak(text * 3)
