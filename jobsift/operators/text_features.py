"""Text features of postings: term counts, vocabulary, TF-IDF weights and model input rows.

Terms are unigrams of two or more letters of the cleaned combined text plus
adjacent pairs. A posting's terms are counted inside its row, a batch of postings
at a time, so that occurrences are never sorted, spilled or sent on; the
vocabulary is a bounded table (its size is a parameter) and goes to every task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobsift.functions.text import combined_text, tokens
from jobsift.operators.curate import CONFORMED_STRINGS, NUMERIC_FEATURES, first_per_key
from jobsift.sources.writers import shared_dir, write_snapshot


# Postings whose cleaned combined text is this short are not used to train.
MIN_TEXT_CHARS = 10


def with_text(postings: DataFrame) -> DataFrame:
    """Add ``text``, the cleaned combined text of title, profile, description, requirements, benefits."""
    return postings.withColumn("text", combined_text())


def training_rows(curated: DataFrame, min_chars: int = MIN_TEXT_CHARS) -> DataFrame:
    """Postings whose cleaned combined text has more than ``min_chars`` characters."""
    # A condition on the column would clean every text a second time.
    long_enough = F.filter(F.array(combined_text()), lambda text: F.length(text) > min_chars)
    return curated.select("*", F.explode(long_enough).alias("text"))


def training_labels(job_ads: DataFrame, min_chars: int = MIN_TEXT_CHARS) -> DataFrame:
    """``job_id, fraudulent`` of the :func:`training_rows` of raw postings, without moving any text.

    Whether the text is long enough is found on every raw row; the first row per job_id is then picked from labels only.
    """
    title = F.substring(F.coalesce("title", F.lit("")), 1, dict(CONFORMED_STRINGS)["title"])
    long_enough = F.length(combined_text()) > min_chars
    flagged = job_ads.withColumn("title", title).select("job_id", "fraudulent", "line_no", long_enough.alias("_long"))
    return first_per_key(flagged).where("_long").select("job_id", "fraudulent")


def posting_tokens(postings: DataFrame) -> Column:
    """Words of each posting: its ``tokens`` column, or else those of its ``text``, or of its combined text."""
    if "tokens" in postings.columns:
        return F.col("tokens")
    return tokens(F.col("text") if "text" in postings.columns else combined_text())


def occurrences(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Every term occurrence in a batch of token lists, with the place of its posting in the batch."""
    row = np.repeat(np.arange(len(words)), pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False))
    flat = words.flatten()
    adjacent = row[1:] == row[:-1]
    pairs = pc.binary_join_element_wise(flat[:-1], flat[1:], pa.scalar(" ", flat.type)).filter(pa.array(adjacent))
    return np.concatenate([row, row[1:][adjacent]]), pa.concat_arrays([flat, pairs])


def counted(row: np.ndarray, code: np.ndarray, codes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ``row`` and ``code`` in order, and how often each occurs."""
    pairs, counts = np.unique(row * max(codes, 1) + code, return_counts=True)
    return pairs // max(codes, 1), pairs % max(codes, 1), counts


def as_lists(row: np.ndarray, rows: int, **fields: pa.Array) -> pa.Array:
    """One list of structs per row, from fields in order of ``row``."""
    starts = pa.array(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32))
    return pa.ListArray.from_arrays(starts, pa.StructArray.from_arrays(list(fields.values()), list(fields)))


class Weigher:
    """TF-IDF weights over a vocabulary of ``term, idf`` and maybe other numbers, for batches of token lists."""

    def __init__(self, vocabulary: DataFrame):
        rows = sorted(vocabulary.collect(), key=lambda row: row["term"].encode())
        self.terms = [row["term"] for row in rows]
        numbers = [name for name in vocabulary.columns if name != "term"]
        self.numbers = {name: np.array([row[name] for row in rows], float) for name in numbers}

    def weights(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Place of the posting, place of the term, count and weight of each known term; a term without IDF weighs NaN."""
        row, found = occurrences(words)
        code = pc.index_in(found, value_set=pa.array(self.terms, found.type)).fill_null(-1).to_numpy()
        row, code, counts = counted(row[code >= 0], code[code >= 0], len(self.terms))
        raw = (np.log(counts) + 1.0) * self.numbers["idf"][code]
        squares = np.bincount(row, np.nan_to_num(raw * raw), len(words))
        with np.errstate(invalid="ignore"):
            return row, code, counts, raw / np.sqrt(squares)[row]


def term_counts(postings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each term per posting: ``job_id, term, count`` (plus ``keep`` columns). ``postings`` has a row per posting."""

    @F.arrow_udf("array<struct<term: string, count: int>>")
    def counted_terms(words: pa.Array) -> pa.Array:
        row, found = occurrences(words)
        coded = found.dictionary_encode()
        row, code, counts = counted(row, coded.indices.to_numpy(), len(coded.dictionary))
        return as_lists(row, len(words), term=coded.dictionary.take(pa.array(code)), count=pa.array(counts.astype(np.int32)))

    found = postings.select("job_id", *keep, F.explode(counted_terms(posting_tokens(postings))).alias("_t"))
    return found.select("job_id", *keep, "_t.term", "_t.count")


def term_statistics(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``term, df, total``: postings with the term and its occurrences, for each combination of the ``keep`` columns.

    The row without a term has the number of all postings as its ``df``. Each batch of postings is summed up before its
    terms leave it.
    """
    words = rows.select(*keep, posting_tokens(rows).alias("_tokens"))
    schema = StructType([*words.select(*keep).schema, *StructType.fromDDL("term string, df long, total long")])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(*(batch.column(name).to_pylist() for name in keep))) if keep else [()] * batch.num_rows
            for key in dict.fromkeys(keys):
                own = batch.column("_tokens").filter(pa.array([other == key for other in keys]))
                row, found = occurrences(own)
                coded = found.dictionary_encode()
                _, code, counts = counted(row, coded.indices.to_numpy(), len(coded.dictionary))
                df = np.bincount(code, minlength=len(coded.dictionary)).astype(np.int64)
                total = np.bincount(code, counts, len(coded.dictionary)).astype(np.int64)
                terms = pa.concat_arrays([coded.dictionary.cast(pa.string()), pa.nulls(1, pa.string())])
                same = [pa.array([value] * len(terms), batch.schema.field(name).type) for name, value in zip(keep, key)]
                numbers = [pa.array(np.append(df, len(own))), pa.array(np.append(total, 0))]
                yield pa.RecordBatch.from_arrays([*same, terms, *numbers], [*keep, "term", "df", "total"])

    return words.mapInArrow(summed, schema).groupBy(*keep, "term").agg(F.sum("df").alias("df"), F.sum("total").alias("total"))


def vocabulary(statistics: DataFrame, n: int, size: int = 5000, min_df: int = 2, max_df: float = 0.95) -> DataFrame:
    """``term, index, df, total, idf`` of the terms to learn from ``n`` postings with the given term ``statistics``.

    Keeps terms with ``min_df <= df <= max_df * n``, takes the ``size`` with the
    highest total count (ties by term), indexes them alphabetically and sets
    ``idf = ln((1 + n) / (1 + df)) + 1``.
    """
    kept = statistics.where(F.col("term").isNotNull() & (F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df * n)))
    top = kept.orderBy(F.col("total").desc(), F.col("term").asc()).limit(size)
    return top.select(
        "term",
        (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("index"),
        F.col("df").cast("long").alias("df"),
        F.col("total").cast("long").alias("total"),
        (F.log((F.lit(1.0 + n)) / (F.col("df") + 1.0)) + 1.0).alias("idf"),
    )


def fit_vocabulary(rows: DataFrame, size: int = 5000, min_df: int = 2, max_df: float = 0.95) -> DataFrame:
    """Learn the :func:`vocabulary` of training postings; the text is read once."""
    spark = rows.sparkSession
    known = term_statistics(rows).where(F.col("term").isNull() | (F.col("df") >= min_df))
    known = spark.read.parquet(write_snapshot(known, os.path.join(shared_dir(spark), "work", "terms")))
    n = known.where("term IS NULL").agg(F.sum("df")).first()[0] or 0
    return vocabulary(known, n, size, min_df, max_df)


def model_vocabulary(model_terms: DataFrame) -> DataFrame:
    """``term, idf, coefficient, index`` of the term rows of a model table (index alphabetical)."""
    t = model_terms.where(F.col("kind") == "term")
    return t.select(
        F.col("feature").alias("term"),
        "idf",
        "coefficient",
        (F.row_number().over(Window.orderBy("feature")) - 1).cast("int").alias("index"),
    )


def term_weights(postings: DataFrame, vocabulary: DataFrame) -> Column:
    """Known terms of each posting with ``term, count, weight``, as an array."""
    weigher = Weigher(vocabulary.select("term", "idf"))

    @F.arrow_udf("array<struct<term: string, count: int, weight: double>>")
    def weighted_terms(words: pa.Array) -> pa.Array:
        row, code, counts, weight = weigher.weights(words)
        term = pa.array(weigher.terms, pa.string()).take(pa.array(code))
        return as_lists(row, len(words), term=term, count=pa.array(counts.astype(np.int32)), weight=pa.array(weight, from_pandas=True))

    return weighted_terms(posting_tokens(postings))


def tfidf_weights(postings: DataFrame, vocabulary: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sublinear TF times IDF, L2-normalised per posting: ``job_id, term, count, weight`` (plus ``keep`` columns).

    ``postings`` has a row per posting. Terms outside the vocabulary are dropped before counting.
    """
    found = postings.select("job_id", *keep, F.explode(term_weights(postings, vocabulary)).alias("_t"))
    return found.select("job_id", *keep, "_t.*")


def numeric_values(features=NUMERIC_FEATURES) -> Column:
    """Numeric features of a posting with ``feature, value``, as an array."""
    return F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])


def feature_rows(training: DataFrame, vocabulary: DataFrame, features=NUMERIC_FEATURES) -> DataFrame:
    """Long-form model inputs: TF-IDF weights and the unscaled numerics, with the label. The text is read once."""
    weights = F.transform(term_weights(training, vocabulary), lambda t: F.struct(t["term"].alias("feature"), t["weight"].alias("value")))
    found = training.select("job_id", "fraudulent", F.explode(F.concat(weights, numeric_values(features))).alias("_f"))
    return found.select("job_id", "_f.feature", "_f.value", "fraudulent")
