"""Byte-level BPE encoding and decoding of whole texts, with long texts encoded in parallel chunks.

A text is cut into chunks that overlap. Each chunk is pre-tokenised on its own, starting at a place that may lie inside a
pre-token. Soon the boundaries it finds are those its left neighbour finds too; the first shared boundary in the overlap
is where the two are stitched, and the pieces between stitches are encoded on their own. A text with an overlap that
holds no shared boundary (one endless word, say) is encoded in one piece. The ids are those of encoding the whole text.

Decoding joins the raw bytes of the ids, so it also restores texts whose characters were split over several ids.

Edge cases: a null or empty text has no ids. Repeated ids are encoded row by row. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from jobsift.llm.common import map_texts, read_corpus, stored
from jobsift.llm.vocabularies import SPLIT_PATTERN, UnitEncoder, byte_encoding, read_ranks, tokenizer_dir

VOCABULARY = "byte_bpe_50k.tiktoken"
CHUNK_CHARS = 16_384
OVERLAP_CHARS = 512


def cut_chunks(text: str, size: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[str]:
    """Chunks of ``size`` characters, each with ``overlap`` characters of the next; always one at least."""
    return [text[at : at + size + overlap] for at in range(0, max(1, len(text)), size)]


def boundaries(chunk: str, size: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> tuple[list[int], list[int]]:
    """Ends of the chunk's pre-tokens in the overlap with the chunk before it, and in that with the one after it (there
    from that chunk's start). The last pre-token may be cut short by the chunk's end, so its end is left out."""
    ends = [match.end() for match in regex.finditer(SPLIT_PATTERN, chunk)][:-1]
    return [end for end in ends if end < overlap], [end - size for end in ends if end >= size]


def id_array(ids: bytes) -> np.ndarray:
    return np.frombuffer(ids, "<u4")


def encode_texts(docs: DataFrame, id_col: str, text_col: str, vocabulary: str) -> DataFrame:
    """``id`` and ``token_ids`` (little-endian 32-bit integers, as binary) of every row's whole text.

    A text of one chunk is encoded where it is read; only the chunks of longer texts are dealt out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    one_chunk = F.length("text") <= CHUNK_CHARS
    keyed = rows.where(~one_chunk).select(F.struct("id", F.monotonically_increasing_id().alias("row")).alias("key"), "text")
    cut = map_texts(keyed, "key", "text", "chunks array<string>", lambda: lambda texts: [[cut_chunks(text) for text in texts]])
    dealt = cut.select("id", F.posexplode("chunks").alias("part", "text")).repartition("id", "part")
    return encode_pieces(rows.where(one_chunk), "id", vocabulary).union(_encode_chunks(stored(dealt, "chunks"), vocabulary))


def encode_pieces(rows: DataFrame, key: str, vocabulary: str) -> DataFrame:
    """``id`` (the ``key``) and ``token_ids`` of texts that begin and end with a pre-token."""

    def make():
        encoder = UnitEncoder(byte_encoding(vocabulary))
        return lambda texts: [[encoder.encode(text) for text in texts]]

    return map_texts(rows, key, "text", "token_ids binary", make)


def _encode_chunks(chunks: DataFrame, vocabulary: str) -> DataFrame:
    """Stitch and encode the stored chunks (``id``, ``part``, ``text``) of long texts."""

    def make_boundaries():
        return lambda texts: list(zip(*[boundaries(text) for text in texts], strict=True))

    key = F.struct("id", "part").alias("key")
    found = map_texts(chunks.select(key, "text"), "key", "text", "head array<int>, tail array<int>", make_boundaries)
    text_order = Window.partitionBy("id.id").orderBy("id.part")
    whole_text = Window.partitionBy("id.id")
    stitches = (
        found.withColumn("next", F.lead("head").over(text_order))
        .withColumn("stitch", F.array_min(F.array_intersect("tail", "next")))
        .withColumn("unstitched", F.max(F.col("next").isNotNull() & F.col("stitch").isNull()).over(whole_text))
        .withColumn("from", F.coalesce(F.lag("stitch").over(text_order), F.lit(0)))
        .select("id.id", "id.part", "from", "stitch", "unstitched")
    )
    joined = chunks.join(stitches, ["id", "part"])
    end = F.coalesce(F.col("stitch") + CHUNK_CHARS, F.length("text"))
    stitched = joined.where(~F.col("unstitched")).select(key, F.col("text").substr(F.col("from") + 1, end - F.col("from")).alias("text"))
    # A text without a shared boundary in some overlap is put together again.
    own = F.struct("part", F.substring("text", 1, CHUNK_CHARS).alias("text"))
    whole = joined.where("unstitched").groupBy("id").agg(F.array_join(F.sort_array(F.collect_list(own))["text"], "").alias("text"))
    pieces = stitched.union(whole.select(F.struct("id", F.lit(0).alias("part")).alias("key"), "text"))
    encoded = encode_pieces(pieces, "key", vocabulary)
    rows = encoded.groupBy("id.id").agg(F.sort_array(F.collect_list(F.struct("id.part", "token_ids"))).alias("parts"))
    return rows.select("id.id", F.aggregate("parts.token_ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("token_ids"))


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``id`` and the ``decoded`` bytes of every row of ``id``, ``token_ids``."""
    return map_ids(encoded, "decoded binary", vocabulary, lambda ids, tokens: (b"".join(map(tokens.__getitem__, ids)),))


def map_ids(encoded: DataFrame, columns: str, vocabulary: str, apply) -> DataFrame:
    """Apply ``apply(ids, tokens)`` to the ids of every row; ``tokens`` maps an id to its bytes."""
    fields = T.StructType([encoded.schema["id"], *T._parse_datatype_string(columns).fields])
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(vocabulary).items()}
        for batch in batches:
            rows = [apply(id_array(ids.as_py()).tolist(), tokens) for ids in batch.column(1)]
            values = [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), list(arrow)[1:], strict=True)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *values], schema=arrow)

    return encoded.select("id", "token_ids").mapInArrow(run, fields)


def _digests(ids: list[int], tokens: dict[int, bytes]) -> tuple[int, str, str]:
    decoded = b"".join(map(tokens.__getitem__, ids))
    return len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(decoded).hexdigest()


def encoding_digests(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    vocabulary = os.path.join(tokenizer_dir(folder), VOCABULARY)
    encoded = encode_texts(read_corpus(spark, tables_dir), "doc_id", "text", vocabulary)
    digests = map_ids(encoded, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", vocabulary, _digests)
    return digests.withColumnRenamed("id", "doc_id")
