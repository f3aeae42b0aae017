"""Phrases whose words occur together more often than apart, counted over a prefix-free parse of the corpus.

Texts are split into pieces at punctuation, and pieces into chunks: a chunk begins at every trigger, a word chosen by its
own hash, so a repeated passage is cut at the same places wherever it stands. Each chunk also holds the few words after
it that phrases begun inside may need. Equal chunks are kept once with their number. Phrases are then counted in distinct
chunks, times that number, and only where they begin in a chunk's own words, so each occurrence counts once.

Words are counted first, then pairs, then longer phrases. A phrase can only be frequent if its words and pairs are, which
a filter of fixed size tells: it may let a rare phrase through, which its count then drops, but never holds back a
frequent one.

Edge cases: a null or empty text has no words; a null language is ``und``. Repeated rows count each time. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.common import ROWS_AT_ONCE, read_corpus, stored

MAX_WORDS = 4
MIN_COUNT = 30
TOP = 2000
NO_LANGUAGE = "und"
# A phrase is dropped if a longer one around it has at least this percentage of its occurrences.
COVERED_PERCENT = 80
SCORE_SCALE = 2_000_000

BREAK, BLANK = ord("\n"), ord(" ")
# Bytes as they are counted: A-Z in lower case, punctuation that ends a piece as a line feed, tabs as blanks.
AS_COUNTED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz\n\n\n\n\n\n\n\n\n ")
# One word in so many begins a new chunk.
TRIGGER_EVERY = 16
# Bits of the filter as a power of two; 16 MB whatever the size of the corpus.
FILTER_BITS = 27
BASE = 0x9E3779B97F4A7C15


def range_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code of the bytes of ``data`` in each range: a polynomial over them, whose sums are taken once for all."""
    powers = np.cumprod(np.full(len(data), BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers)])
    back = np.cumprod(np.full(len(data), pow(BASE, -1, 1 << 64), np.uint64))
    code = (sums[ends] - sums[starts]) * back[starts]
    return (code ^ code >> np.uint64(32)) * np.uint64(BASE)


def cut_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of ``data`` in each range, which may overlap, as strings."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[places])]).cast(pa.string())


def parse(text: bytes, overlap: int = MAX_WORDS - 1) -> tuple[pa.Array, np.ndarray]:
    """Chunks of a text, as words joined by single blanks, and how many of its words are each chunk's own."""
    text = text.translate(AS_COUNTED)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    data = np.frombuffer(b"\n%b\n" % text, np.uint8)
    inside = (data != BREAK) & (data != BLANK)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return pa.array([], pa.string()), starts
    # Words are numbered by piece; a line feed may stand apart from the word after it by a blank.
    piece = np.cumsum(data == BREAK)[starts]
    first = np.append(True, piece[1:] != piece[:-1])
    trigger = range_codes(data, starts, ends) >> np.uint64(32)
    begin = np.flatnonzero(first | (trigger % np.uint64(TRIGGER_EVERY) == 0))
    after = np.append(begin[1:], len(starts))
    last_of_piece = np.append(np.flatnonzero(first)[1:], len(starts))[np.cumsum(first)[begin] - 1]
    return cut_out(data, starts[begin], ends[np.minimum(after + overlap, last_of_piece) - 1]), after - begin


def chunk_dictionary(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """``lang``, ``chunk``, ``own`` (words that are its own) and ``count`` of every distinct chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                texts: dict[str, list[bytes]] = {}
                for lang, text in zip(*(column.to_pylist() for column in batch.slice(at, ROWS_AT_ONCE).columns), strict=True):
                    texts.setdefault(lang, []).append(text.encode())
                for lang, together in texts.items():
                    chunks, own = parse(b"\n".join(together))
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own), pa.string()), chunks, pa.array(own, pa.int32())], names=["lang", "chunk", "own"])

    rows = docs.select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)), F.coalesce(F.col(text_col), F.lit("")))
    return rows.mapInArrow(run, "lang string, chunk string, own int").groupBy("lang", "chunk", "own").agg(F.count("own").alias("count"))


def word_places(phrases: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all ``phrases``, where each word starts and ends in them, and the number of the phrase it is from."""
    offsets = np.frombuffer(phrases.buffers()[1], np.int32)[phrases.offset : phrases.offset + len(phrases) + 1]
    data = np.frombuffer(phrases.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    blanks = np.flatnonzero(data == BLANK)
    starts = np.sort(np.concatenate([offsets[:-1], blanks + 1]))
    ends = np.sort(np.concatenate([offsets[1:], blanks]))
    return data, starts, ends, np.searchsorted(offsets, starts, "right") - 1


def frequent_filter(phrases: DataFrame) -> np.ndarray:
    """A filter of all ``phrases``. It is put together in the cluster; the driver gets the finished bits."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                data, starts, ends, owner = word_places(batch.column(0))
                first = np.searchsorted(owner, np.arange(batch.num_rows))
                last = np.append(first[1:], len(starts)) - 1
                code = range_codes(data, starts[first], ends[last]) >> np.uint64(64 - FILTER_BITS)
                yield pa.RecordBatch.from_arrays([pa.array(code.astype(np.int64))], names=["bit"])

    found = phrases.select("phrase").mapInArrow(bits, "bit bigint")
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("bit") % 64).cast("int"))
    cells = found.groupBy(F.shiftright("bit", 6).alias("cell")).agg(F.bit_or(one).alias("bits")).toArrow()
    out = np.zeros(1 << FILTER_BITS - 6, np.int64)
    out[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return out


def phrases_of_length(chunks: DataFrame, lengths: tuple[int, ...], part_words: int = 0, frequent: Broadcast | None = None) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``count`` of all phrases of the given ``lengths``.

    With a filter of ``frequent`` phrases of ``part_words`` words, only phrases are counted whose parts of that length
    all pass it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            data, starts, ends, owner = word_places(batch.column(1))
            place = np.arange(len(starts))
            first = np.searchsorted(owner, np.arange(batch.num_rows))
            own = place - first[owner] < batch.column(2).to_numpy()[owner]
            left = np.append(first[1:], len(starts))[owner] - place
            if frequent is not None:
                end = ends[np.minimum(place + part_words, len(ends)) - 1]
                bits = (range_codes(data, starts, np.maximum(end, starts)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                passed = (frequent.value[bits >> 6] >> (bits & 63)) & 1 == 1
            for length in lengths:
                begin = np.flatnonzero(own & (left >= length))
                for at in range(length - part_words + 1 if frequent is not None else 0):
                    begin = begin[passed[begin + at]]
                rows = pa.array(owner[begin])
                phrase = cut_out(data, starts[begin], ends[begin + length - 1])
                words = pa.array(np.full(len(begin), length, np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), phrase, words, batch.column(3).take(rows)], names=["lang", "phrase", "words", "count"])

    found = chunks.select("lang", "chunk", "own", "count").mapInArrow(run, "lang string, phrase string, words int, count bigint")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))


def frequent_phrases(chunks: DataFrame, min_count: int = MIN_COUNT) -> list[DataFrame]:
    """For each length from one word to ``MAX_WORDS``, the phrases with ``min_count`` occurrences: ``lang, phrase, count``."""
    context = chunks.sparkSession.sparkContext
    enough = F.col("count") >= min_count
    words = stored(phrases_of_length(chunks, (1,)).where(enough), "words")
    pairs = stored(phrases_of_length(chunks, (2,), 1, context.broadcast(frequent_filter(words))).where(enough), "pairs")
    lengths = tuple(range(3, MAX_WORDS + 1))
    longer = stored(phrases_of_length(chunks, lengths, 2, context.broadcast(frequent_filter(pairs))).where(enough), "phrases")
    return [table.select("lang", "phrase", "count") for table in (words, pairs, *[longer.where(F.col("words") == n) for n in lengths])]


def part(words: Column, first: int, size: int) -> Column:
    """``size`` words from the ``first`` (0-based) on, as a phrase."""
    return F.array_join(F.slice(words, first + 1, size), " ")


def weakest_cuts(found: list[DataFrame]) -> DataFrame:
    """``lang``, ``phrase``, ``a`` and, for the cut with the lowest ``score``, the counts ``l`` and ``r`` of its two parts."""
    words = F.split("phrase", " ")
    cuts = [
        phrases.select("lang", "phrase", F.col("count").alias("a"), F.lit(k).alias("k"), part(words, 0, k).alias("left"), part(words, k, size - k).alias("right"))
        for size, phrases in enumerate(found, 1)
        for k in range(1, size)
    ]
    counts = reduce(DataFrame.union, found[:-1])
    cut = (
        reduce(DataFrame.union, cuts)
        .join(counts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"])
    )
    # Decimals keep the product exact beyond 64 bits; ``div`` rounds down.
    exact = F.expr(f"(CAST(a AS DECIMAL(20, 0)) * {SCORE_SCALE}) div (CAST(l AS DECIMAL(20, 0)) + r)")
    lowest = cut.groupBy("lang", "phrase").agg(F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut"), F.first("a").alias("a"))
    return lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def covering(found: list[DataFrame]) -> DataFrame:
    """``lang``, ``phrase`` and ``around``, the count of the most frequent longer phrase that holds it."""
    words = F.split("phrase", " ")
    inner = [
        phrases.select("lang", F.col("count"), F.explode(F.array(*[part(words, at, size) for size in range(2, length) for at in range(length - size + 1)])).alias("phrase"))
        for length, phrases in enumerate(found, 1)
        if length > 2
    ]
    return reduce(DataFrame.union, inner).groupBy("lang", "phrase").agg(F.max("count").alias("around"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, by how much more often their words occur together.

    ``a`` is a phrase's count, ``l`` and ``r`` those of its parts at the weakest cut, ``n`` all words of the language.
    """
    chunks = stored(chunk_dictionary(docs, text_col, lang_col), "chunks")
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("count")).alias("n"))
    found = frequent_phrases(chunks, min_count=min_count)
    scored = weakest_cuts(found).join(covering(found), ["lang", "phrase"], "left")
    covered = F.col("around").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * COVERED_PERCENT
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.where(~F.coalesce(covered, F.lit(False))).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language of the corpus."""
    return collocations(read_corpus(spark, tables_dir))
