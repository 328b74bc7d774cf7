"""Token files: exact round trips, ids against the tokenizers library. All texts are made up."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedloom.llm import token_files as tf
from feedloom.llm.entropy_coding import FrequencyTable, decode_ids, encode_ids
from feedloom.session import run_dir

ODD = ["", None, " ", "a  b\n\n c", "It's WE'RE 'r 're", "x<|endoftext|>Y <|ENDOFTEXT|> <|endo", "ß" * 3000, "!" * 3000,
       "\x1c\x1d a\x85b 　c\x0bd", "ΣΑΣ İstanbul ǅ", "é ́x", "日本語 テキスト" * 300, "1234 \x00 \U0001f600 ２"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], tf.VOCABULARY)


@pytest.mark.parametrize("counts", [[5], [0, 3, 0, 1], [1] * 5000, [10 ** 12] + [1] * 3000, list(range(70000))])
def test_coder_round_trip(counts):
    table = FrequencyTable(np.array(counts))
    assert int(table.share.sum()) == table.slots and ((table.share > 0) == (np.array(counts) > 0)).all()
    some = np.random.default_rng(1)
    known = np.flatnonzero(counts)
    for size in (0, 1, 255, 513, 70_001):
        ids = some.choice(known, size)
        numbers, words = encode_ids(ids, table)
        assert decode_ids(size, numbers, words, table).tolist() == ids.tolist()


def test_size_is_near_the_entropy():
    ids = np.minimum(np.random.default_rng(2).geometric(0.05, 200_000), 400)
    counts = np.bincount(ids)
    numbers, words = encode_ids(ids, FrequencyTable(counts))
    share = counts[counts > 0] / len(ids)
    assert words.nbytes + numbers.nbytes < 1.02 * len(ids) * -(share * np.log2(share)).sum() / 8


def test_ids_equal_the_library(vocabulary):
    library, known = Tokenizer.from_file(vocabulary), tf.word_ids(vocabulary)
    pick = random.Random(3)
    parts = ["'", "S", "re", " ", "  ", "\n", "\t", "A", "the", "1", "Ⅷ", "!", "É", "ø", "¾", "İ", "\xad", "\x85", "日", "\xa0", "<|endoftext|>", "́", "\x00", "\x1f"]
    for text in [t or "" for t in ODD] + ["".join(pick.choices(parts, k=40)) for _ in range(500)]:
        assert np.frombuffer(known.of_text(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text[:80]


def test_long_text_is_read_in_slices(vocabulary, monkeypatch):
    text = "some words, and more\n" * 50
    whole = tf.word_ids(vocabulary).of_text(text)
    monkeypatch.setattr(tf, "SLICE", 7)
    assert tf.word_ids(vocabulary).of_text(text) == whole


def test_files_hold_every_document_in_order(spark, vocabulary, monkeypatch):
    texts = ODD + ["the same text"] * 3
    rows = [(2 ** 60 + 7 * k % 31, t, "x") for k, t in enumerate(texts)] + [(None, "no id", "x"), (2 ** 60, "id again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    folder = run_dir(spark, "token-files-test")
    tf.write_token_files(docs.select("*", tf.packed_ids("text", vocabulary).alias("packed")), folder)
    found = sorted(tf.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(vocabulary)
    ids = lambda t: [*library.encode(t or "", add_special_tokens=False).ids, tf.END]
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda d: (d is not None, d))
    assert sorted((r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == sorted((d or 0, ids(t)) for d, t, _ in rows)
    place = 0
    for row in found:
        assert row.start == place
        place += len(row.ids) // 4


def test_damage_is_noticed():
    table = FrequencyTable(np.array([3, 1]))
    data = tf.encode_block([7, 8], [np.array([0, 1, 0]), np.array([0])], table, 5)
    assert [(d, i.tolist()) for d, i in tf.decode_block(data, table, 5)] == [(7, [0, 1, 0]), (8, [0])]
    with pytest.raises(ValueError, match="damaged"):
        list(tf.decode_block(data[:40] + b"?" + data[41:], table, 5))
    with pytest.raises(ValueError, match="another"):
        list(tf.decode_block(data, table, 6))


def test_empty_table(spark, vocabulary):
    folder = run_dir(spark, "token-files-empty")
    docs = spark.createDataFrame([], "doc_id long, text string")
    tf.write_token_files(docs.select("doc_id", tf.packed_ids("text", vocabulary).alias("packed")), folder)
    assert tf.read_token_files(spark, folder).count() == 0


def test_checksums_of_the_job(spark, small_dir, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").collect()
    found = {r.doc_id: r for r in tf.run_token_files(spark, small_dir).collect()}
    place = 0
    for doc in docs:
        ids = np.array([*library.encode(doc.text or "", add_special_tokens=False).ids, 1], "<u4")
        row = found.pop(doc.doc_id)
        assert (row.start, row.n_tokens, row.ids_crc32) == (place, len(ids), zlib.crc32(ids.tobytes()))
        place += len(ids)
    assert not found
