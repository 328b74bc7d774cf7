"""Byte-pair encoding and decoding of texts as streams, in constant memory.

The encoder reads a vocabulary file of the ``tokenizers`` format (byte-level BPE) and
gives the same ids as that library. It never needs a whole text at once:

- A text falls into pretokens (words with their leading space, numbers, punctuation,
  white space). A space before a visible character always starts one, so everything
  up to such a space can be encoded for good.
- Inside one very long pretoken, tokens are emitted once no later byte can change them.
  How far back a later byte can reach follows from the merge list: at the old end, a
  new byte can take away a token's partner; the token then stays free for a later merge
  with its left neighbour's partner, and so on. Ranks rise along such a chain, and each
  step's right part grew from the step before. The longest chain is the lookahead.

The decoder turns ids into bytes and bytes into text with a UTF-8 state machine that
keeps the bytes of an unfinished character between calls.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
#: Unicode white space, as the pretoken pattern means it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PRETOKEN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: What continues a pretoken that has begun with such characters.
RUNS = [regex.compile(p) for p in (r"\p{L}+", r"\p{N}+", rf"[^{SPACE}\p{{L}}\p{{N}}]+")]
SPACES = regex.compile(f"[{SPACE}]+")
PIECE_BREAK = re.compile(rf" (?=[^{SPACE}])")
#: Pieces (the text between two such spaces) up to this length are remembered with their ids.
SHORT = 64
#: Bytes that remembered pieces may take, about ``PIECE_BYTES`` of them for each piece beside its characters and ids.
REMEMBERED, PIECE_BYTES = 128 << 20, 180
#: Characters of text whose pieces are learnt together.
LEARNED_CHARS = 1 << 21
#: Characters given to the encoder at a time.
SLICE = 1 << 16


def byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in the vocabulary: printable ones for themselves,
    the others, in order, for the characters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """How many bytes before the end of a text later bytes can still change its tokens."""
    left: dict[str, str] = {}
    reach: dict[str, int] = {}
    longest = 0
    for a, b in merges:
        grown_from, before = b, reach.get(b, 0)
        while grown_from in left:
            grown_from = left[grown_from]
            before = max(before, reach.get(grown_from, 0))
        reach[a] = max(reach.get(a, 0), len(a) + before)
        longest = max(longest, reach[a])
        left.setdefault(a + b, a)
    return longest


class Vocabulary:
    """Ids, merges and special tokens of a byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        symbols = byte_symbols()
        self.byte_ids = [ids[symbols[b]] for b in range(256)]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [ids[a + b] for a, b in merges]
        self.lookahead = sufficient_lookahead(merges)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.longest_special = max(map(len, self.special), default=1)
        values = {s: bytes([b]) for b, s in symbols.items()}
        self.bytes_of = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            self.bytes_of[i] = b"".join(values[c] for c in token)
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.longest_token = max(map(len, self.bytes_of))
        pairs = np.array([a * len(self.bytes_of) + b for a, b in self.ranks])
        self.pair_ranks = np.argsort(pairs)
        self.pairs = pairs[self.pair_ranks]
        self.known = KnownPieces(self)

    def merge(self, data: bytes) -> list[int]:
        """Ids of one pretoken's bytes: the merges apply in order of rank, each from left to right."""
        parts, rank_of, none = [self.byte_ids[b] for b in data], self.ranks.get, len(self.merged)
        ranks = [rank_of(pair, none) for pair in zip(parts, parts[1:])]
        while ranks:
            low = min(ranks)
            if low == none:
                break
            at = ranks.index(low)
            parts[at] = self.merged[low]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank_of((parts[at - 1], parts[at]), none)
            if at < len(ranks):
                ranks[at] = rank_of((parts[at], parts[at + 1]), none)
        return parts

    def merge_many(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of many short pretokens: what ``merge`` gives for each, in a few array steps."""
        none = len(self.merged)
        merged = np.array([*self.merged, 0], np.int32)
        size = len(self.bytes_of)

        def rank(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            at = np.minimum(np.searchsorted(self.pairs, a * size + b), none - 1)
            return np.where(self.pairs[at] == a * size + b, self.pair_ranks[at], none)

        tokens = np.array(self.byte_ids, np.int64)[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        out = [b""] * len(words)
        ranks = np.full(len(tokens), none)      # of each token with the next one of its word
        pair = np.flatnonzero(word[:-1] == word[1:])
        ranks[pair] = rank(tokens[pair], tokens[pair + 1])
        while len(tokens):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            low = np.minimum.reduceat(ranks, starts)
            lengths = np.diff(starts, append=len(tokens))
            done = low == none
            packed = tokens.astype(np.int32)
            for at, length, w in zip(starts[done].tolist(), lengths[done].tolist(), word[starts[done]].tolist()):
                out[w] = packed[at:at + length].tobytes()
            low = np.repeat(low, lengths)
            hit = np.flatnonzero((ranks == low) & (low < none))
            # Of pairs that overlap, as in "aaa", every other one merges, from the left.
            run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(run, append=len(hit)))) % 2 == 0]
            tokens[hit] = merged[ranks[hit]]
            keep = low < none
            keep[hit + 1] = False
            new = np.cumsum(keep)[hit] - 1      # where the merged tokens stand now
            tokens, word, ranks = tokens[keep], word[keep], ranks[keep]
            beside = np.zeros(len(word), bool)
            beside[new] = beside[new[new > 0] - 1] = True
            changed = np.flatnonzero(beside)
            last = changed == len(word) - 1
            ranks[changed[last]] = none
            changed = changed[~last]
            same = word[changed] == word[changed + 1]
            ranks[changed] = np.where(same, rank(tokens[changed], tokens[changed + 1]), none)
        return out


@lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


class KnownPieces(dict):
    """Packed ids of short pieces that follow a space, worked out when first asked for."""

    def __init__(self, vocab: Vocabulary):
        super().__init__()
        self.vocab = vocab
        self.size = 0

    def __missing__(self, piece: str) -> bytes:
        ids = b"".join([pack(encode_pretoken(self.vocab, p)) for p in PRETOKEN.findall(" " + piece)])
        if len(piece) <= SHORT:
            self._remember({piece: ids})
        return ids

    def _remember(self, new: dict[str, bytes]) -> None:
        size = sum(map(len, new)) + sum(map(len, new.values())) + PIECE_BYTES * len(new)
        if self.size + size > REMEMBERED:
            self.clear()
            self.size = 0
        self.update(new)
        self.size += size

    def learn(self, pieces: set[str]) -> None:
        """Work out the ids of many pieces in one go."""
        new = [p for p in pieces if len(p) <= SHORT and p not in self]
        parts = [[" " + p] if p.isalpha() else PRETOKEN.findall(" " + p) for p in new]
        words = list(set(chain.from_iterable(parts)))
        ids = dict(zip(words, self.vocab.merge_many([w.encode() for w in words])))
        self._remember({p: b"".join([ids[w] for w in own]) for p, own in zip(new, parts)})


def pack(ids: list[int]) -> bytes:
    return np.array(ids, np.int32).tobytes()


class LongRun:
    """Encodes the bytes of one pretoken as they come and emits tokens once they are stable."""

    def __init__(self, vocab: Vocabulary):
        self.vocab, self.data = vocab, b""

    def feed(self, data: bytes) -> list[int]:
        self.data += data
        stable, ids = self.vocab.lookahead + self.vocab.longest_token, []
        while len(self.data) >= stable + self.vocab.lookahead:
            done = 0
            for token in self.vocab.merge(self.data[:stable + self.vocab.lookahead]):
                if done + len(self.vocab.bytes_of[token]) > stable:
                    break
                done += len(self.vocab.bytes_of[token])
                ids.append(token)
            self.data = self.data[done:]
        return ids

    def finish(self) -> list[int]:
        rest, self.data = self.data, b""
        return self.vocab.merge(rest)


def encode_pretoken(vocab: Vocabulary, pretoken: str) -> list[int]:
    data = pretoken.encode()
    if len(data) < 2 * vocab.lookahead:
        return vocab.merge(data)
    run = LongRun(vocab)
    return run.feed(data) + run.finish()


class Encoder:
    """Encodes one text given in parts of any size."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.pending = ""                    # may end with the beginning of a special token
        self.open = ""                       # may end with an unfinished pretoken
        self.run: LongRun | None = None      # a pretoken longer than a slice
        self.run_of = SPACES                 # and what continues it

    def feed(self, text: str, last: bool = False) -> bytes:
        """Ids that are certain by now, as packed 32-bit numbers; with ``last``, all that remain."""
        self.pending += text
        out: list[bytes] = []
        while special := self.vocab.special_pattern.search(self.pending):
            out += [self._plain(self.pending[:special.start()], True), pack([self.vocab.special[special[0]]])]
            self.pending = self.pending[special.end():]
        sure = len(self.pending) if last else max(0, len(self.pending) - self.vocab.longest_special + 1)
        text, self.pending = self.pending[:sure], self.pending[sure:]
        out.append(self._plain(text, last))
        return b"".join(out)

    def _plain(self, text: str, last: bool) -> bytes:
        text, self.open = self.open + text, ""
        ids: list[int] = []
        if self.run:
            more = self.run_of.match(text)
            end = more.end() if more else 0
            if self.run_of is SPACES and not (last and end == len(text)):
                end = max(0, end - 1)        # a visible character takes the last space with it
            ids += self.run.feed(text[:end].encode())
            text = text[end:]
            if not last and (not text or self.run_of is SPACES and len(text) == 1):
                self.open = text
                return pack(ids)
            ids += self.run.finish()
            self.run = None
        if not last:
            text = self._hold_back(text, ids)
        first, *others = PIECE_BREAK.split(text)
        known = self.vocab.known
        for pretoken in PRETOKEN.findall(first):
            ids += encode_pretoken(self.vocab, pretoken)
        return pack(ids) + b"".join(map(known.__getitem__, others))

    def _hold_back(self, text: str, ids: list[int]) -> str:
        """The part of ``text`` that ends between pretokens for good; the rest stays open."""
        at = text.rfind(" ", 0, -1)
        while at > 0 and SPACES.match(text, at + 1):
            at = text.rfind(" ", 0, at)
        if at > 0 or len(text) < SLICE:
            self.open = text[max(at, 0):]
            return text[:max(at, 0)]
        pretokens = [m.span() for m in PRETOKEN.finditer(text)]
        start, end = pretokens.pop()
        long = end - start >= SLICE // 2
        # A contraction such as 're shows only with two more characters.
        sure = [(a, b) for a, b in pretokens if long or b <= len(text) - 2]
        for a, b in sure:
            ids += encode_pretoken(self.vocab, text[a:b])
        if not long:
            self.open = text[sure[-1][1] if sure else 0:]
            return ""
        self.run_of = next((r for r in RUNS if r.match(text, end - 1)), SPACES)
        self.run = LongRun(self.vocab)
        if self.run_of is SPACES:
            end -= 1
        ids += self.run.feed(text[start:end].encode())
        self.open = text[end:]
        return ""


def encode_slices(vocab: Vocabulary, text: str) -> Iterator[tuple[np.ndarray, bool]]:
    """Ids of a text, read slice by slice, and whether they are the last ones."""
    encoder = Encoder(vocab)
    for at in range(0, max(1, len(text)), SLICE):
        if at and at % LEARNED_CHARS == 0:
            vocab.known.learn(set(PIECE_BREAK.split(text[at:at + LEARNED_CHARS])[1:]))
        last = at + SLICE >= len(text)
        yield np.frombuffer(encoder.feed(text[at:at + SLICE], last), np.int32), last


def encode_text(vocab: Vocabulary, text: str) -> np.ndarray:
    """Ids of a whole text."""
    return np.concatenate([ids for ids, _ in encode_slices(vocab, text)])


class Decoder:
    """Turns ids into text as they come; bytes of an unfinished character wait for the next ids.

    Bytes that are no UTF-8 become U+FFFD.
    """

    def __init__(self, vocab: Vocabulary):
        self.bytes_of = vocab.bytes_of
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        return self.state.decode(b"".join(map(self.bytes_of.__getitem__, ids)), last)


def decode_ids(vocab: Vocabulary, ids: np.ndarray) -> str:
    """Text of a whole list of ids, read slice by slice."""
    decoder, starts = Decoder(vocab), range(0, max(1, len(ids)), SLICE)
    return "".join([decoder.feed(ids[i:i + SLICE].tolist(), i == starts[-1]) for i in starts])


def learnt_texts(vocab: Vocabulary, texts: pa.Array) -> Iterator[str]:
    """The texts, NULL as an empty one; their pieces are learnt for many texts at a time."""
    waiting, size = [], 0
    for k, text in enumerate(texts, 1):
        waiting.append(text.as_py() or "")
        size += len(waiting[-1])
        if k == len(texts) or size > LEARNED_CHARS:
            vocab.known.learn(set(chain.from_iterable(PIECE_BREAK.split(t[:LEARNED_CHARS])[1:] for t in waiting)))
            yield from waiting
            waiting, size = [], 0


def encode(text: Column | str, vocabulary_file: str) -> Column:
    """Token ids of a text column. NULL counts as empty; an empty text has no ids."""
    def encode_batch(texts: pa.Array) -> pa.Array:
        vocab = vocabulary(vocabulary_file)
        ids = [encode_text(vocab, text) for text in learnt_texts(vocab, texts)]
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()),
                                        pa.array(np.concatenate([np.empty(0, np.int32), *ids])))

    # Spark then keeps the ids for all expressions that use them, instead of encoding once for each.
    return F.arrow_udf(encode_batch, T.ArrayType(T.IntegerType())).asNondeterministic()(text)


def decode(ids: Column | str, vocabulary_file: str) -> Column:
    """Text of a column of token ids. NULL counts as no ids, which give an empty text."""
    def decode_batch(lists: pa.Array) -> pa.Array:
        vocab = vocabulary(vocabulary_file)
        return pa.array([decode_ids(vocab, ids.values.to_numpy() if ids.is_valid else np.empty(0, np.int32))
                         for ids in lists], pa.string())

    return F.arrow_udf(decode_batch, T.StringType())(ids)


def digest_text(vocab: Vocabulary, text: str) -> tuple[int, str, str]:
    """Number of ids, SHA-256 of the ids as decimals joined by commas, and SHA-256 of the text decoded from them.

    No more than a slice of ids or decoded text is held at a time.
    """
    decoder, count, comma = Decoder(vocab), 0, ""
    ids_digest, text_digest = hashlib.sha256(), hashlib.sha256()
    for packed, last in encode_slices(vocab, text):
        ids = packed.tolist()
        if ids:
            ids_digest.update((comma + ",".join(map(str, ids))).encode())
            comma = ","
        text_digest.update(decoder.feed(ids, last).encode())
        count += len(ids)
    return count, ids_digest.hexdigest(), text_digest.hexdigest()


def token_digests(text: Column | str, vocabulary_file: str) -> Column:
    """Struct of ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of a text column; NULL counts as empty."""
    def digest_batch(texts: pa.Array) -> pa.Array:
        vocab = vocabulary(vocabulary_file)
        found = [digest_text(vocab, text) for text in learnt_texts(vocab, texts)]
        names = ["n_tokens", "ids_sha256", "decoded_sha256"]
        return pa.StructArray.from_arrays([pa.array(column) for column in (zip(*found) if found else [[]] * 3)], names)

    return F.arrow_udf(digest_batch, "n_tokens long, ids_sha256 string, decoded_sha256 string")(text)


def default_vocabulary() -> str:
    """Path of the vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def run_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and text."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", token_digests("text", default_vocabulary()).alias("found")).select("doc_id", "found.*")


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: every document with its token ids (``ids``) and their number (``n_tokens``)."""
    path = default_vocabulary()
    coded = docs.drop("ids", "n_tokens").withColumn("ids", encode("text", path))
    return coded.withColumn("n_tokens", F.size("ids").cast("long"))
