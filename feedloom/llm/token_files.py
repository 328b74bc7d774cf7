"""Token ids of a corpus in compact binary files, written and read in parallel.

A folder of token files holds

- ``frequencies``: how often each id occurs in the corpus, as 64-bit numbers. All files share it.
- ``part-*.tokens``: blocks, one after the other. Documents follow each other by id.
- ``index``: a Parquet table of checkpoints, one row per block: where it begins, how long it
  is and which tokens it holds. Only what the index names counts; a file that a lost or
  repeated task left behind is never read.

A block can be decoded without any other. It holds whole documents: a header (``HEADER``), the
documents' ids and token counts, the coder's numbers and words (see ``entropy_coding``) and a
checksum of all that, everything little-endian. A document longer than a block has one of its own.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from feedloom.llm.bpe import byte_symbols
from feedloom.llm.entropy_coding import FrequencyTable, decode_ids, encode_ids
from feedloom.session import run_dir
from feedloom.sources.staging import stored
from feedloom.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: Id that ends every document.
END = 1
#: Tokens after which a block is closed, at the end of the document.
BLOCK_TOKENS = 1 << 20
#: Bytes of token files that one task reads.
TASK_BYTES = 64 << 20
#: Mark, documents, those of them without id (they come first), tokens, lanes, words, checksum of the frequencies.
HEADER = struct.Struct("<4sIIQIII")
MARK = b"TOKB"
INDEX = "part int, file string, at long, bytes long, documents long, tokens long"

#: Characters of a text split into words at a time.
SLICE = 1 << 20
#: Words remembered with their ids, of this many characters at most.
REMEMBERED, SHORT = 3 << 18, 32
#: Characters whose letters, numbers and white space ``PARTS`` doesn't know.
BEYOND_LATIN = re.compile("[^\x00-\u024f]")
#: How the vocabulary splits lower-case text of the other characters.
LETTERS, NUMBERS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\u024f", "0-9\xb2\xb3\xb9\xbc-\xbe"
PARTS = re.compile(f"[{LETTERS}]+|[{NUMBERS}]|'(?:s|t|re|ve|m|ll|d)|[^\t-\r \x85\xa0{LETTERS}{NUMBERS}]+")


class Remembered(dict):
    """Packed ids of words, worked out by ``encode`` when first met. Forgets all when it is full."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        found = self.encode(word)
        ids = struct.pack(f"<{len(found)}I", *found)
        if len(word) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


class WordIds:
    """Encodes texts with the tokenizers library, frequent words only once.

    The vocabulary drops white space and no token spans it, so a text's ids are those of its words
    in order. Latin text is split here, and its parts go to the library's model. Words of text
    with other characters or special tokens go through the whole library.
    """

    def __init__(self, path: str):
        library = Tokenizer.from_file(path)
        library.no_truncation()
        library.no_padding()
        symbols, model = byte_symbols(), library.model
        self.special = [t.content for t in library.get_added_tokens_decoder().values()]

        def encode_part(part: str) -> list[int]:
            if not (part.isascii() and part.isalpha()):         # such letters stand for themselves
                part = part.encode().decode("latin-1").translate(symbols)
            return [token.id for token in model.tokenize(part)]

        self.parts = Remembered(encode_part)
        self.words = Remembered(lambda word: library.encode(word, add_special_tokens=False).ids)

    def of_text(self, text: str) -> bytes:
        out, at = [], 0
        while at < len(text):
            end = text.find(" ", at + SLICE)
            end = len(text) if end < 0 else end
            part = text[at:end]
            if BEYOND_LATIN.search(part) or any(map(part.__contains__, self.special)):
                out += map(self.words.__getitem__, part.replace("\n", " ").split(" "))
            else:
                out += map(self.parts.__getitem__, PARTS.findall(part.lower()))
            at = end
        return b"".join(out)


@lru_cache(maxsize=2)
def word_ids(vocabulary_file: str) -> WordIds:
    return WordIds(vocabulary_file)


def packed_ids(text: Column | str, vocabulary_file: str, end: int = END) -> Column:
    """Token ids of a text column with ``end`` behind them, NULL counting as empty.

    A first byte tells how many bytes each id takes: two if all are below 2^16, else four.
    """
    def encode_batch(texts: pa.Array) -> pa.Array:
        known = word_ids(vocabulary_file)
        return pa.array([pack(np.frombuffer(known.of_text(t.as_py() or "") + struct.pack("<I", end), "<u4"))
                         for t in texts], pa.binary())

    return F.arrow_udf(encode_batch, T.BinaryType())(text)


def pack(ids: np.ndarray) -> bytes:
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    return bytes([width]) + ids.astype(f"<u{width}").tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"<u{packed[0]}", offset=1)


def _count_ids(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(0, np.int64)
    for frame in frames:
        for packed in frame["packed"]:
            more = np.bincount(unpack(packed), minlength=len(counts))
            more[:len(counts)] += counts
            counts = more
    seen = np.flatnonzero(counts)
    yield pd.DataFrame({"id": seen, "count": counts[seen]})


def id_counts(texts: DataFrame) -> np.ndarray:
    """Occurrences of every id; as long as the vocabulary at most."""
    found = (texts.select("packed").mapInPandas(_count_ids, "id long, count long")
             .groupBy("id").agg(F.sum("count").alias("count")).toPandas())
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 0, "<i8")
    counts[found["id"]] = found["count"]
    return counts


def encode_block(doc_ids: list[int | None], texts: list[np.ndarray], table: FrequencyTable, table_sum: int) -> bytes:
    ids = np.concatenate(texts)
    numbers, words = encode_ids(ids, table)
    unnamed = sum(d is None for d in doc_ids)
    data = b"".join([HEADER.pack(MARK, len(texts), unnamed, len(ids), len(numbers), len(words), table_sum),
                     np.array([d or 0 for d in doc_ids], "<i8").tobytes(), np.array(list(map(len, texts)), "<u8").tobytes(),
                     numbers.astype("<u8").tobytes(), words.tobytes()])
    return data + struct.pack("<I", zlib.crc32(data))


def decode_block(data: bytes, table: FrequencyTable, table_sum: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """Documents of a block with their ids; a damaged block or one of other frequencies raises an error."""
    if len(data) < HEADER.size + 4 or zlib.crc32(data[:-4]) != struct.unpack("<I", data[-4:])[0]:
        raise ValueError("damaged block in a token file")
    mark, documents, unnamed, tokens, lanes, words, its_sum = HEADER.unpack_from(data)
    if mark != MARK or its_sum != table_sum:
        raise ValueError("block of another token format or frequency table")
    at = HEADER.size
    parts = []
    for kind, size in (("<i8", documents), ("<u8", documents), ("<u8", lanes), ("<u4", words)):
        parts.append(np.frombuffer(data, kind, size, at))
        at += parts[-1].nbytes
    names, lengths, numbers, words = parts
    ids = decode_ids(tokens, numbers, words, table)
    ends = np.cumsum(lengths.astype(np.int64))
    for k, (name, start, end) in enumerate(zip(names.tolist(), (ends - lengths.astype(np.int64)).tolist(), ends.tolist())):
        yield (None if k < unnamed else name), ids[start:end]


def _place(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", f"{folder}/{name}"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    names, texts, size = [], [], 0
    for batch in batches:
        for name, packed in zip(batch["doc_id"].to_pylist(), batch["packed"].to_pylist()):
            names.append(name)
            texts.append(unpack(packed))
            size += len(texts[-1])
            if size >= BLOCK_TOKENS:
                yield names, texts
                names, texts, size = [], [], 0
    if texts:
        yield names, texts


def _writer(folder: str, counts: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _blocks(batches)
        first = next(blocks, None)
        if first is None:
            return
        table, table_sum = FrequencyTable(counts), zlib.crc32(counts.tobytes())
        part = TaskContext.get().partitionId()
        file = f"part-{part:06d}-{uuid.uuid4().hex[:12]}.tokens"
        system, path = _place(folder, file)
        rows, at = [], 0
        with system.open_output_stream(path) as out:
            while first:
                data = encode_block(*first, table, table_sum)
                out.write(data)
                rows.append((part, file, at, len(data), len(first[1]), sum(map(len, first[1]))))
                at += len(data)
                first = next(blocks, None)
        columns = [pa.array(values) for values in zip(*rows)]
        columns[0] = columns[0].cast(pa.int32())
        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in INDEX.split(", ")])

    return write


def write_token_files(texts: DataFrame, folder: str) -> None:
    """Write rows of ``doc_id`` and ``packed`` (see ``packed_ids``) to a new folder, in ascending order of ``doc_id``.

    Every executor must reach ``folder``, a path or the URI of a store. NULL ids come first; rows
    that repeat an id follow each other in the order of a hash of their tokens. Other columns are
    ignored. An empty table gives an index without rows.
    """
    texts = stored(texts.select("doc_id", "packed"), "token-ids")
    counts = id_counts(texts)
    system, path = _place(folder, "frequencies")
    system.create_dir(os.path.dirname(path), recursive=True)
    with system.open_output_stream(path) as out:
        out.write(counts.tobytes())
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("packed").asc()]
    (texts.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(_writer(folder, counts), INDEX).write.parquet(f"{folder}/index"))


def _reader(folder: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _place(folder, "frequencies")
        with system.open_input_file(path) as file:
            counts = np.frombuffer(file.read(), "<i8")
        table, table_sum = FrequencyTable(counts), zlib.crc32(counts.tobytes())
        for frame in frames:
            for name, at, size, start in zip(frame["file"], frame["at"], frame["bytes"], frame["start"]):
                with system.open_input_file(_place(folder, name)[1]) as file:
                    data = file.read_at(size, at)
                names, ids = zip(*decode_block(data, table, table_sum))
                lengths = np.fromiter(map(len, ids), np.int64, len(ids))
                yield pd.DataFrame({"doc_id": pd.array(names, "Int64"), "start": start + np.cumsum(lengths) - lengths,
                                    "ids": [i.astype("<u4").tobytes() for i in ids]})

    return read


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder of token files: ``doc_id``, ``start`` (tokens of all documents before it)
    and ``ids`` (each as 32 bits, little-endian). Blocks are read in parallel."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    before = lambda window: F.coalesce(F.sum("tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The first window sees one short row per file.
    files = (index.groupBy("part").agg(F.sum("tokens").alias("tokens"))
             .select("part", before(Window.orderBy("part")).alias("before_file")))
    blocks = (index.withColumn("before_block", before(Window.partitionBy("part").orderBy("at"))).join(files, "part")
              .select("file", "at", "bytes", (F.col("before_file") + F.col("before_block")).alias("start")))
    total = index.agg(F.sum("bytes")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, total // TASK_BYTES)
    return (blocks.repartition(tasks, "file", "at")
            .mapInPandas(_reader(folder), "doc_id long, start long, ids binary"))


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written to token files and read back: place, length and checksum of each one's ids."""
    folder = run_dir(spark, "token-files")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = read_table(spark, tables_dir, "documents")
    write_token_files(docs.select("doc_id", packed_ids("text", vocabulary).alias("packed")), folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
