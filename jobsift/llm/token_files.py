"""Compressed token files: ids of whole documents, entropy-coded in blocks that are decoded in parallel.

A file set has one table of token frequencies and many blocks. The frequencies, scaled to a power of two, drive a range
asymmetric numeral system: a frequent token costs few bits. Each block holds whole documents and starts afresh, so any
task can decode any block. Inside a block the ids are dealt to interleaved lanes, which are coded side by side as arrays.
Checkpoints hold the state of all lanes at regular places, so one document of a long block can be read without the rest.
A checksum tells damaged blocks.

Files are written in ascending order of id: documents are dealt out by ranges of ids, and each range is one part. Both
tables are Parquet, so they can lie wherever Spark reads and writes.

Edge cases: a null or empty text still has its end token. Rows that repeat an id follow each other, ordered by a hash of
their ids. An empty table gives an empty file set.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from jobsift.llm.common import ROWS_AT_ONCE, map_texts, read_corpus, stored
from jobsift.llm.vocabularies import byte_encoding, tokenizer_dir
from jobsift.sources.writers import new_run_id, shared_dir

VOCABULARY = "byte_bpe_50k.tiktoken"
END_TOKEN = 0
# Frequencies add up to two to this power.
PRECISION = 20
LANES = 1024
# Steps of all lanes between two checkpoints.
CHECKPOINT_STEPS = 256
# A block is closed once it holds so many ids; one document is never split.
BLOCK_IDS = 1 << 20
# States stay at or above this; below, a lane takes in the next 32-bit word.
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)
BITS = np.uint64(PRECISION)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies that add up to ``2 ** PRECISION``, one at least for every token that occurs."""
    present = counts > 0
    spare = (1 << PRECISION) - int(present.sum())
    if spare < 0:
        raise ValueError(f"more than {1 << PRECISION} different tokens")
    scaled = np.where(present, 1 + (counts * (spare / max(1, counts.sum()))).astype(np.int64), 0)
    if len(scaled):
        scaled[scaled.argmax()] += (1 << PRECISION) - scaled.sum()
    return scaled


class Coder:
    """Codes arrays of token ids by one frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
        self.tokens = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """32-bit words in reading order, and for each checkpoint its place among them and the states of all lanes."""
        state = np.full(min(LANES, len(ids)), LOWEST)
        words, places, states, written = [], [], [], 0
        for step in range((len(ids) - 1) // LANES, -1, -1):
            part = ids[step * LANES : (step + 1) * LANES]
            lanes, frequency = state[: len(part)], self.frequencies[part]
            full = lanes >= frequency << np.uint64(63 - PRECISION)
            words.append(lanes[full].astype(np.uint32))
            written += len(words[-1])
            lanes[full] >>= WORD
            times, rest = np.divmod(lanes, frequency)
            lanes[:] = (times << BITS) + rest + self.starts[part]
            if step % CHECKPOINT_STEPS == 0:
                places.append(written)
                states.append(state.copy())
        return np.concatenate(words[::-1]), written - np.array(places[::-1]), np.stack(states[::-1])

    def decode(self, words: np.ndarray, places: np.ndarray, states: np.ndarray, size: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids from ``first`` up to ``last`` of a block of ``size`` ids, read from the checkpoint before them on."""
        last = size if last is None else last
        checkpoint = first // (LANES * CHECKPOINT_STEPS)
        state, at = states[checkpoint].copy(), int(places[checkpoint])
        begin = checkpoint * LANES * CHECKPOINT_STEPS
        out = np.empty(min(size, -(-last // LANES) * LANES) - begin, np.uint32)
        for place in range(0, len(out), LANES):
            lanes = state[: len(out) - place]
            slot = lanes & np.uint64((1 << PRECISION) - 1)
            token = self.tokens[slot]
            out[place : place + LANES] = token
            lanes[:] = self.frequencies[token] * (lanes >> BITS) + slot - self.starts[token]
            low = np.flatnonzero(lanes < LOWEST)
            lanes[low] = lanes[low] << WORD | words[at : at + len(low)]
            at += len(low)
        return out[first - begin : last - begin]


def document_ids(docs: DataFrame, id_col: str, text_col: str, vocabulary: str) -> DataFrame:
    """``id`` and ``packed``: the little-endian 32-bit ids of every whole text and its end token, compressed for the way."""

    def make():
        encode = byte_encoding(vocabulary).encode_ordinary
        compress = zstandard.ZstdCompressor(level=1).compress
        return lambda texts: [[compress(array("I", [*encode(text), END_TOKEN]).tobytes()) for text in texts]]

    return map_texts(docs, id_col, text_col, "packed binary", make)


def unpacked(column: pa.Array) -> Iterator[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    return (np.frombuffer(decompress(packed.as_buffer()), "<u4") for packed in column)


def token_frequencies(packed: DataFrame) -> np.ndarray:
    """Scaled frequency of every token id; no more rows than the vocabulary reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            # Counts are as long as the vocabulary, so documents are counted many at a time.
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                ids = np.concatenate(list(unpacked(batch.column(0).slice(at, ROWS_AT_ONCE))))
                found = np.bincount(ids, minlength=len(total))
                found[: len(total)] += total
                total = found
        tokens = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(total[tokens])], names=["token", "count"])

    rows = packed.select("packed").mapInArrow(count, "token bigint, count bigint").groupBy("token").agg(F.sum("count").alias("count")).collect()
    counts = np.zeros(max((row["token"] for row in rows), default=-1) + 1, np.int64)
    for row in rows:
        counts[row["token"]] = row["count"]
    return scaled_frequencies(counts)


BLOCK_FIELDS = "part int, offset bigint, size int, lengths array<int>, words binary, places array<int>, states binary, checksum bigint"


def checksum(*parts: bytes) -> int:
    code = 0
    for part in parts:
        code = zlib.crc32(part, code)
    return code


def coded_blocks(packed: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """Blocks of the rows of each partition in order; ``offset`` counts the ids before a block in its part."""
    fields = T.StructType([T.StructField("ids", T.ArrayType(packed.schema["id"].dataType)), *T._parse_datatype_string(BLOCK_FIELDS).fields])
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, offset = Coder(frequencies), 0
        names, texts, size = [], [], 0

        def block(part: int) -> pa.RecordBatch:
            words, places, states = coder.encode(np.concatenate(texts))
            body = words.astype("<u4").tobytes(), states.astype("<u8").tobytes()
            row = [names, part, offset, size, [len(ids) for ids in texts], body[0], places.tolist(), body[1], checksum(*body)]
            return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, arrow, strict=True)], schema=arrow)

        for batch in batches:
            for name, part, ids in zip(batch.column(0), batch.column(1), unpacked(batch.column(2)), strict=True):
                names.append(name.as_py())
                texts.append(ids)
                size += len(ids)
                if size >= BLOCK_IDS:
                    yield block(part.as_py())
                    names, texts, offset, size = [], [], offset + size, 0
        if size:
            yield block(part.as_py())

    return packed.select("id", F.spark_partition_id().alias("part"), "packed").mapInArrow(run, fields)


def write_token_files(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> None:
    """Tokenise every whole text and write the ids, in ascending order of document id, to the new ``folder``."""
    vocabulary = vocabulary or os.path.join(tokenizer_dir(), VOCABULARY)
    packed = stored(document_ids(docs, id_col, text_col, vocabulary), "token-ids")
    frequencies = token_frequencies(packed)
    # The hash splits an id that very many rows repeat.
    order = ["id", F.xxhash64("packed")]
    blocks = coded_blocks(packed.repartitionByRange(*order).sortWithinPartitions(*order), frequencies)
    blocks.write.parquet(os.path.join(folder, "blocks"))
    table = [(token, count) for token, count in enumerate(frequencies.tolist())]
    docs.sparkSession.createDataFrame(table, "token int, frequency int").coalesce(1).write.parquet(os.path.join(folder, "frequencies"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``id``, ``start`` (ids of all documents before it) and ``token_ids`` of every document, one block at a time per task."""
    table = spark.read.parquet(os.path.join(folder, "frequencies")).orderBy("token").toPandas()
    frequencies = table["frequency"].to_numpy().astype(np.int64)
    blocks = spark.read.parquet(os.path.join(folder, "blocks"))
    sizes = blocks.groupBy("part").agg(F.sum("size").alias("total"))  # one row per part
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    placed = blocks.join(F.broadcast(starts), "part").withColumn("start", F.col("before") + F.col("offset"))
    fields = T.StructType([T.StructField("id", blocks.schema["ids"].dataType.elementType), *T._parse_datatype_string("start bigint, token_ids binary").fields])
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at] for name in batch.schema.names}
                words, states = row["words"].as_buffer(), row["states"].as_buffer()
                if checksum(words, states) != row["checksum"].as_py():
                    raise ValueError(f"damaged block of ids from {row['start']} on in {folder}")
                places = row["places"].values.to_numpy()
                lanes = np.frombuffer(states, "<u8").reshape(len(places), -1)
                ids = coder.decode(np.frombuffer(words, "<u4"), places, lanes, row["size"].as_py())
                ends = np.concatenate([[0], np.cumsum(row["lengths"].values.to_numpy())])
                slices = [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
                texts = pa.Array.from_buffers(pa.binary(), len(ends) - 1, slices)
                yield pa.RecordBatch.from_arrays([row["ids"].values, pa.array(row["start"].as_py() + ends[:-1]), texts], schema=arrow)

    return placed.select("ids", "start", "size", "lengths", "words", "places", "states", "checksum").mapInArrow(run, fields)


def token_file_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write the corpus as token files, read them back, and return place, length and checksum of every document's ids."""
    folder = os.path.join(shared_dir(spark), "corpus", f"token-files-{new_run_id()}")
    write_token_files(read_corpus(spark, tables_dir), folder, vocabulary=vocabulary)
    found = read_token_files(spark, folder)
    return found.select(
        F.col("id").alias("doc_id"), "start", F.expr("length(token_ids) div 4").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )
