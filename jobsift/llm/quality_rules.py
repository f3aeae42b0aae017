"""Quality rules: word statistics of a text, and how well public tokenizer vocabularies fit it.

Text that is not fluent prose in its language costs more tokens per character, falls back to single bytes, or repeats
few tokens over and over. Each measure has a band per language and script, set around the quartiles of its own documents,
and a document outside a band is rejected. Vocabularies cover scripts very differently, so fixed limits also go by script.

Edge cases: a null or empty text has no words and fails the base rules. Repeated ids are judged row by row. A null
language is a language of its own. A text without letters counts as Latin. Of fewer than
five documents no quartile leaves one out, so their language only has the fixed limits.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections import Counter
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.common import map_texts, read_corpus, stored
from jobsift.llm.vocabularies import UNIT_CHARS, byte_encoding, piece_processor, tokenizer_dir

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"

# Whatever its language, text outside these limits is no prose: characters per token, share of byte pieces, bits.
OUTER_LIMITS = {"chars_per_token": (0.0, 15.0), "byte_share": (0.0, 1.0), "token_entropy": (1.5, 20.0)}
# The vocabularies hold pieces for all letters of Latin text. Prose in other scripts may fall back to bytes throughout.
LATIN_LIMITS = OUTER_LIMITS | {"chars_per_token": (1.0, 15.0), "byte_share": (0.0, 0.5)}
# A band reaches this many interquartile ranges beyond the quartiles, and at least this share of the median.
BAND_RANGES = 3.0
BAND_LEAST = {"chars_per_token": 0.15, "byte_share": 0.15, "token_entropy": 0.2}
# A single emoji in a language without other byte pieces is no reason to reject a text.
LEAST_BYTE_SHARE = 0.02
# The interquartile range of a few documents says little: the usual one of the script counts as much as so many documents.
SCRIPT_WEIGHT = 100
# Words whose tokens a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
# Scripts that one language mixes.
JOINED_SCRIPTS = {"HIRAGANA": "CJK", "KATAKANA": "CJK"}

MEASURES = tuple(OUTER_LIMITS)
SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "chars_per_token double, byte_share double, token_entropy double, script string"
)


@cache
def script_of(letter: str) -> str:
    """Script of a letter, as its Unicode name begins; empty for other characters."""
    name = unicodedata.name(letter, "").split(" ")[0] if letter.isalpha() else ""
    return JOINED_SCRIPTS.get(name, name)


def main_script(text: str) -> str:
    """The script that most letters of a text are in."""
    if text.isascii():
        return "LATIN"
    letters: Counter[str] = Counter()
    for letter, count in Counter(text).items():
        letters[script_of(letter)] += count
    del letters[""]
    return max(letters, key=lambda name: (letters[name], name), default="LATIN")


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words inside windows of ``size`` words that occur twice or more; windows are compared by 64-bit hashes."""
    if len(words) <= size:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = len(words) - size + 1
    keys = np.zeros(windows, np.uint64)
    for i in range(size):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + windows]
    order = np.sort(keys)
    if not (order[1:] == order[:-1]).any():
        return 0
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    twice = np.flatnonzero(counts[inverse] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + size, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


class Fertility:
    """Characters per token, byte share and token entropy, with each frequent word tokenised once."""

    def __init__(self, folder: str):
        self.bytewise = byte_encoding(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
        self.pieces = piece_processor(os.path.join(folder, "piece_bpe_32k.model"))
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.vocab_size())])
        self.known: dict[bytes, tuple[int, bytes]] = {}
        self.long_words: list[bytes] = []

    def learn(self, documents: list[list[bytes]]) -> None:
        # Text without blanks is one long word, which hardly comes again.
        for word in self.long_words:
            del self.known[word]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = list({word for words in documents for word in words if word not in self.known})
        self.long_words = [word for word in new if len(word) > UNIT_CHARS]
        texts = [word.decode() for word in new]
        pieces = self.pieces.encode(texts, num_threads=1) if texts else []
        encode = self.bytewise.encode_ordinary
        for word, text, ids in zip(new, texts, pieces, strict=True):
            self.known[word] = len(encode(" " + text)), array("I", ids).tobytes()

    def measure(self, words: list[bytes], chars: int) -> tuple[float | None, float | None, float | None]:
        if not words:
            return None, None, None
        tokens, pieces = zip(*map(self.known.__getitem__, words), strict=True)
        ids = np.frombuffer(b"".join(pieces), np.uint32)
        if not len(ids):
            return chars / sum(tokens), 0.0, 0.0
        shares = np.unique(ids, return_counts=True)[1] / len(ids)
        bits = float(-(shares * np.log2(shares)).sum())
        return chars / sum(tokens), float(self.is_byte[ids].mean()), bits


def text_measures(docs: DataFrame, id_col: str, text_col: str, language_col: str, folder: str | None = None) -> DataFrame:
    """Word statistics and tokenizer measures of every document: ``id``, ``language`` and the columns of ``SCHEMA``."""
    folder = tokenizer_dir(folder)

    def make():
        fertility = Fertility(folder)

        def apply(texts: list[str]) -> list[list]:
            documents = [text.encode().split() for text in texts]
            fertility.learn(documents)
            rows = []
            for text, words in zip(texts, documents, strict=True):
                chars = len(text) - sum(map(text.count, BLANKS))
                counts = (len(words), chars, sum(map(text.count, SYMBOLS)), duplicate_lines(text), repeated_words(words))
                rows.append((*counts, *fertility.measure(words, chars), main_script(text)))
            return list(map(list, zip(*rows, strict=True)))

        return apply

    keyed = docs.select(F.struct(F.col(id_col).alias("id"), F.col(language_col).alias("language")).alias("key"), F.col(text_col).alias("text"))
    return map_texts(keyed, "key", "text", SCHEMA, make).select("id.*", *[name.split()[0] for name in SCHEMA.split(", ")])


def language_bands(measures: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of each measure per language and script, from the quartiles of all its documents."""
    quartiles = measures.groupBy("language", "script").agg(
        F.count("chars_per_token").alias("documents"),
        *[F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(name) for name in MEASURES],
    )

    script, documents = Window.partitionBy("script"), F.col("documents")

    def reach(name: str) -> Column:
        low, middle, high = (F.col(name)[i] for i in range(3))
        usual = F.sum(documents * (high - low)).over(script) / F.sum(documents).over(script)
        between = (documents * (high - low) + SCRIPT_WEIGHT * usual) / (documents + SCRIPT_WEIGHT)
        least = F.lit(LEAST_BYTE_SHARE if name == "byte_share" else 0.0)
        return F.greatest(BAND_RANGES * between, BAND_LEAST[name] * middle, least)

    return quartiles.select(
        F.col("language").alias("band_language"),
        F.col("script").alias("band_script"),
        *[(F.col(name)[0] - reach(name)).alias(f"{name}_low") for name in MEASURES],
        *[(F.col(name)[2] + reach(name)).alias(f"{name}_high") for name in MEASURES],
    )


def judge(measures: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to stored measures."""
    bands = language_bands(measures)
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    fits = F.lit(True)
    latin = F.col("script") == "LATIN"
    for name in MEASURES:
        low, high = (F.when(latin, a).otherwise(b) for a, b in zip(LATIN_LIMITS[name], OUTER_LIMITS[name], strict=True))
        fits &= F.col(name).between(F.greatest(low, F.col(f"{name}_low")), F.least(high, F.col(f"{name}_high")))
    return (
        measures.join(bands, F.col("language").eqNullSafe(F.col("band_language")) & (F.col("script") == F.col("band_script")), "left")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(fits, F.lit(False)))
        .select(*measures.columns, "base_failed", "kept")
        .drop("script")
    )


def quality_rules(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang", folder: str | None = None
) -> DataFrame:
    """One verdict per document row: its measures, ``base_failed`` and ``kept``."""
    return judge(stored(text_measures(docs, id_col, text_col, language_col, folder), "quality-measures"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document of the corpus by the quality rules."""
    return quality_rules(read_corpus(spark, tables_dir)).drop("language").withColumnRenamed("id", "doc_id")
