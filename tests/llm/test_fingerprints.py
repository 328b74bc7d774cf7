"""Winnowing against its definition; all texts are made up."""

import hashlib
import random

import pytest

from feedloom.llm import fingerprints as fp


def selected(text):
    """Positions by the definition: in each window the smallest hash, the rightmost of equals."""
    size = min(fp.GRAM, len(text))
    codes = fp.np.array([ord(c) for c in text], fp.np.uint64)
    if not size:
        return []
    hashes = [int(fp.rolling_hashes(codes[i:i + size], size)[0]) for i in range(len(text) - size + 1)]
    width = min(fp.WINDOW, len(hashes))
    return sorted({min(range(i, i + width), key=lambda k: (hashes[k], -k)) for i in range(len(hashes) - width + 1)})


def text_of(rng, n):
    return "".join(rng.choices("abcdé 日\U0001f600", k=n))


def test_selection_matches_the_definition():
    rng = random.Random(1)
    for text in ["", "a", "a" * 23, "a" * 24, "a" * 500, "ab" * 200] + [text_of(rng, rng.randrange(1, 700)) for _ in range(40)]:
        assert fp.winnow(text).positions.tolist() == selected(text)


def test_blocks_do_not_change_the_result():
    text = text_of(random.Random(2), fp.BLOCK + 3000)
    whole = fp.winnow(text)
    end = fp.winnow(text[-2000:])
    assert whole.hashes[-20:].tolist() == end.hashes[-20:].tolist()
    around = fp.winnow(text[fp.BLOCK - 2000:fp.BLOCK + 2000])
    assert set(around.hashes[3:-3].tolist()) <= set(whole.hashes.tolist())
    gaps = fp.np.diff(whole.positions)
    assert gaps.min() > 0 and gaps.max() <= fp.WINDOW


def test_shared_passages_are_always_found():
    rng = random.Random(4)
    for _ in range(50):
        passage = text_of(rng, fp.GRAM + fp.WINDOW - 1)
        a, b = (fp.winnow(text_of(rng, rng.randrange(300)) + passage + text_of(rng, rng.randrange(300))) for _ in "ab")
        assert set(a.hashes.tolist()) & set(b.hashes.tolist())


def test_short_texts_share_a_part():
    rng = random.Random(6)
    for _ in range(50):
        text = text_of(rng, 80)
        assert 0 < fp.winnow(text).likeness(fp.winnow(fp.with_tail_of(text, text_of(rng, 80)))) < 1


@pytest.mark.parametrize("parts", [1, 3, 12])
def test_neighbours(spark, parts):
    rng = random.Random(5)
    rows = [(i, text_of(rng, rng.randrange(0, 400))) for i in range(0, 60, 3)] + [(100, None), (101, "")]
    rows += [(2 ** 60 + i, text_of(rng, 90)) for i in range(6)]         # too close to differ as floating-point numbers
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, part string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    out = {r.doc_id: r for r in fp.fingerprint_neighbours(docs).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", before)
    order = sorted(rows, reverse=True)
    assert len(out) == len(rows)
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        text, following, half = text or "", following or "", len(text or "") // 2
        edited = text[:len(text) - half] + following[:half]
        r = out[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (str(fp.winnow(text)), str(fp.winnow(edited)))
        assert r.near_edited == fp.winnow(text).likeness(fp.winnow(edited))
        assert r.near_next == fp.winnow(text).likeness(fp.winnow(following))


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(7, "abcd")], "doc_id long, text string")
    assert [r.near_next for r in fp.fingerprint_neighbours(docs).collect()] == [1.0]
    assert fp.fingerprint_neighbours(docs.limit(0)).count() == 0
