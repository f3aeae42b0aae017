"""Profiling and exploration tables over enriched postings (the data behind the charts).

Every table is one or two global or low-cardinality aggregates with map-side
combine; wide-to-long reshaping happens after aggregation, on a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.frames import top_per_group
from jobsift.functions.numeric import pct, round_half_even
from jobsift.functions.text import combined_text
from jobsift.operators.curate import NUMERIC_FEATURES, RAW_COLUMNS

DESCRIBE_NUMERIC = (
    "telecommuting",
    "has_company_logo",
    "has_questions",
    "has_salary",
    "has_company_profile",
    "has_requirements",
    "has_benefits",
    "has_urgency_words",
    "desc_length",
    "req_length",
    "title_length",
    "profile_completeness",
    "fraudulent",
)
DESCRIBE_CATEGORIES = ("employment_type", "required_experience", "required_education", "industry", "function")
MISSING_FIELDS = ("salary_range", "company_profile", "requirements", "benefits")
AVAILABILITY_FLAGS = ("has_salary", "has_company_profile", "has_requirements", "has_benefits", "has_company_logo")
DISTINCT_COLUMNS = ("title", "location", "industry", "function", "employment_type", "required_experience", "required_education")
LENGTH_COLUMNS = ("desc_length", "req_length", "title_length")
QUANTILE_POINTS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)

# Words left out of word counts: very common English words.
STOP_WORDS = (
    "the", "and", "to", "of", "a", "in", "for", "with", "is", "our", "you", "we", "be",
    "will", "are", "on", "as", "or", "your", "this", "an", "at", "by", "from", "that", "all",
)

# A label column has a handful of values; their per-label statistics are joined


def class_distribution(enriched: DataFrame) -> DataFrame:
    """Two rows, legitimate and fraudulent, with count and unrounded share (NULL on no rows)."""
    agg = enriched.agg(
        F.count_if(F.col("fraudulent") == 0).alias("n0"),
        F.count_if(F.col("fraudulent") == 1).alias("n1"),
        F.count(F.lit(1)).alias("n"),
    )
    rows = F.array(
        F.struct(F.lit(0).alias("fraudulent"), F.col("n0").alias("jobs"), pct("n0", "n").alias("share_pct")),
        F.struct(F.lit(1).alias("fraudulent"), F.col("n1").alias("jobs"), pct("n1", "n").alias("share_pct")),
    )
    return agg.select(F.explode(rows).alias("r")).select("r.*")


def missing_profile(first_rows: DataFrame) -> DataFrame:
    """NULL count and percent (half to even, 2 places) of each column with any NULL."""
    cols = [c for c in RAW_COLUMNS]
    agg = first_rows.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in cols])
    out = agg.select("_n", F.explode(arr).alias("r")).select("_n", "r.*").where(F.col("missing") > 0)
    return out.select(
        "column_name", "missing", round_half_even(F.col("missing") * 100.0 / F.col("_n"), 2).alias("missing_pct")
    ).orderBy(F.col("missing").desc(), F.col("column_name").asc())


def describe_columns(enriched: DataFrame) -> DataFrame:
    """count, mean, sample std, min, exact quartiles, max of numerics; count, distinct, top, freq of categories."""
    aggs = []
    for c in DESCRIBE_NUMERIC:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = enriched.agg(*aggs)
    numeric_rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__count").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("std"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__q")[0].alias("q25"),
            F.col(f"{c}__q")[1].alias("q50"),
            F.col(f"{c}__q")[2].alias("q75"),
            F.col(f"{c}__max").alias("max"),
            F.lit(None).cast("long").alias("distinct"),
            F.lit(None).cast("string").alias("top"),
            F.lit(None).cast("long").alias("freq"),
        )
        for c in DESCRIBE_NUMERIC
    ]
    numeric = wide.select(F.explode(F.array(*numeric_rows)).alias("r")).select("r.*")

    pairs = enriched.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in DESCRIBE_CATEGORIES])).alias("p")
    ).select("p.*").where(F.col("value").isNotNull())
    value_counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    categories = value_counts.groupBy("column_name").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("distinct"),
        F.min_by(F.col("value"), F.struct(-F.col("n"), F.col("value"))).alias("top"),
        F.max("n").alias("freq"),
    )
    categories = categories.select(
        "column_name",
        F.col("count").cast("long").alias("count"),
        *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "q25", "q50", "q75", "max")],
        "distinct",
        "top",
        F.col("freq").cast("long").alias("freq"),
    )
    # Categories absent from the data still get a row with count 0.
    spark = enriched.sparkSession
    names = spark.createDataFrame([(c,) for c in DESCRIBE_CATEGORIES], "column_name string")
    categories = names.join(categories, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0).cast("long")).alias("count"),
        "mean", "std", "min", "q25", "q50", "q75", "max",
        F.coalesce(F.col("distinct"), F.lit(0).cast("long")).alias("distinct"),
        "top",
        "freq",
    )
    return numeric.unionByName(categories)


def missing_by_class(enriched: DataFrame) -> DataFrame:
    """Unrounded percent of rows with a NULL salary, profile, requirements or benefits, per label."""
    agg = enriched.groupBy("fraudulent").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in MISSING_FIELDS]
    )
    arr = F.array(*[F.struct(F.lit(c).alias("field"), pct(c, "_n").alias("missing_pct")) for c in MISSING_FIELDS])
    return agg.select("fraudulent", F.explode(arr).alias("r")).select("fraudulent", "r.*")


def completeness_crosstab(enriched: DataFrame) -> DataFrame:
    return (
        enriched.groupBy("profile_completeness")
        .agg(F.count_if(F.col("fraudulent") == 0).alias("legit"), F.count_if(F.col("fraudulent") == 1).alias("fraud"))
        .orderBy("profile_completeness")
    )


def employment_breakdown(enriched: DataFrame, min_rows: int | None = 50, title_case: bool = False) -> DataFrame:
    """Rate per raw employment type with more than ``min_rows`` rows (None: no minimum), lowest rate first.

    ``title_case`` capitalises each word of the label for display (``initcap``).
    """
    out = (
        enriched.where(F.col("employment_type").isNotNull())
        .groupBy("employment_type")
        .agg(F.count(F.lit(1)).alias("total_jobs"), F.avg(F.col("fraudulent").cast("double")).alias("_mean"))
    )
    if min_rows is not None:
        out = out.where(F.col("total_jobs") > min_rows)
    label = F.initcap("employment_type") if title_case else F.col("employment_type")
    return out.select(
        label.alias("employment_type"), "total_jobs", round_half_even(F.col("_mean") * 100.0, 2).alias("fraud_rate_pct")
    ).orderBy("fraud_rate_pct", "employment_type")


def _assign_bin(v: Column, lo: Column, w: Column, nbins: int) -> Column:
    """Bin b with lo + b*w <= v < lo + (b+1)*w, the top edge going to the last bin."""
    b = F.floor((v - lo) / w).cast("int")
    b = F.when(v < lo + b * w, b - 1).when(v >= lo + (b + 1) * w, b + 1).otherwise(b)
    return F.least(F.greatest(b, F.lit(0)), F.lit(nbins - 1))


def _full_grid(counts: DataFrame, nbins: int, extra: list[str]) -> DataFrame:
    """Every bin of every label, empty ones included; ``counts`` has one row per label and occupied bin."""
    occupied = F.collect_list(F.when(F.col("bin").isNotNull(), F.struct("bin", "rows")))
    labels = counts.groupBy("fraudulent", "_lo", "_w", *extra).agg(F.map_from_entries(occupied).alias("_rows"))
    grid = labels.select("*", F.explode(F.sequence(F.lit(0), F.lit(nbins - 1))).alias("bin"))
    return grid.select(
        "fraudulent",
        "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_start"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("bin_end"),
        F.coalesce(F.try_element_at("_rows", F.col("bin")), F.lit(0).cast("long")).alias("rows"),
        *extra,
    ).orderBy("fraudulent", "bin")


def length_histogram_clipped(enriched: DataFrame, nbins: int = 40, clip: int = 5000) -> DataFrame:
    """Per label, description length clipped to 0..clip in equal bins over that label's own range.

    Postings are counted once per label and length; the ranges and bins come from those at most ``clip + 1`` rows a label.
    """
    v = F.least(F.greatest(F.col("desc_length"), F.lit(0)), F.lit(clip)).cast("double")
    lengths = enriched.groupBy("fraudulent", v.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    label = Window.partitionBy("fraudulent")
    ranged = lengths.withColumns({"_min": F.min("v").over(label), "_max": F.max("v").over(label)})
    margin = F.when(F.col("_min") == F.col("_max"), F.lit(0.5)).otherwise(F.lit(0.0))
    ranged = ranged.withColumns({"_lo": F.col("_min") - margin, "_hi": F.col("_max") + margin})
    ranged = ranged.withColumn("_w", (F.col("_hi") - F.col("_lo")) / nbins)
    bins = ranged.groupBy("fraudulent", "_lo", "_w", _assign_bin(F.col("v"), F.col("_lo"), F.col("_w"), nbins).alias("bin"))
    return _full_grid(bins.agg(F.sum("n").alias("rows")), nbins, [])


def length_histogram_filtered(enriched: DataFrame, nbins: int = 60, limit: int = 5000) -> DataFrame:
    """Per label, lengths under ``limit`` in fixed equal bins, with the label's mean over all rows."""
    w = limit / nbins
    v = F.col("desc_length").cast("double")
    bin_or_null = F.when(F.col("desc_length") < limit, _assign_bin(v, F.lit(0.0), F.lit(w), nbins))
    bins = enriched.groupBy("fraudulent", bin_or_null.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(v).alias("_sum"), F.count(v).alias("_known")
    )
    label = Window.partitionBy("fraudulent")
    mean = F.try_divide(F.sum("_sum").over(label), F.sum("_known").over(label))
    counts = bins.select("fraudulent", "bin", "rows", mean.alias("mean_desc_length"), F.lit(0.0).alias("_lo"), F.lit(w).alias("_w"))
    return _full_grid(counts, nbins, ["mean_desc_length"])


def word_frequencies(enriched: DataFrame, k: int = 150, stop_words=STOP_WORDS) -> DataFrame:
    """Top-k words per label over the cleaned combined text of every posting, common words left out."""
    words = enriched.select("fraudulent", F.explode(F.split(combined_text(), " ")).alias("word"))
    words = words.where((F.length("word") >= 2) & ~F.col("word").isin(*stop_words))
    counts = words.groupBy("fraudulent", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    top = top_per_group(counts, ["fraudulent"], [F.col("occurrences").desc(), F.col("word").asc()], k)
    return top.select("fraudulent", "word", "occurrences", "rank").orderBy("fraudulent", "rank")


def label_correlation(enriched: DataFrame, features=NUMERIC_FEATURES) -> DataFrame:
    """Pearson correlation of each numeric feature with the label; NULL when either is constant."""
    y = F.col("fraudulent").cast("double")
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs.append(F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias(f))
    wide = enriched.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("correlation")) for f in features])
    return wide.select(F.explode(arr).alias("r")).select("r.*").orderBy(F.col("correlation").asc_nulls_last(), "feature")


def correlation_matrix(enriched: DataFrame, features=NUMERIC_FEATURES + ("fraudulent",)) -> DataFrame:
    """Pearson correlation of every pair of model numerics and the label, in long form.

    One global aggregate of pairwise sample covariances and deviations; NULL
    where either column is constant.
    """
    cols = [F.col(f).cast("double") for f in features]
    aggs = [F.stddev_samp(c).alias(f"_sd{i}") for i, c in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            aggs.append(F.covar_samp(cols[i], cols[j]).alias(f"_cv{i}_{j}"))
    wide = enriched.agg(*aggs)
    cells = []
    for i, a in enumerate(features):
        for j, b in enumerate(features):
            if i == j:
                value = F.when(F.col(f"_sd{i}") > 0, F.lit(1.0))
            else:
                lo, hi = min(i, j), max(i, j)
                value = F.try_divide(F.col(f"_cv{lo}_{hi}"), F.col(f"_sd{i}") * F.col(f"_sd{j}"))
            cells.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), value.alias("correlation")))
    return wide.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def class_profile(enriched: DataFrame) -> DataFrame:
    per = enriched.groupBy("fraudulent").agg(
        F.count(F.lit(1)).alias("jobs"),
        (F.avg(F.col("has_salary").cast("double")) * 100.0).alias("salary_pct"),
        (F.avg(F.col("has_urgency_words").cast("double")) * 100.0).alias("urgency_pct"),
        F.avg(F.col("desc_length").cast("double")).alias("mean_desc_length"),
        F.avg(F.col("profile_completeness").cast("double")).alias("mean_completeness"),
        F.max("profile_completeness").alias("_max"),
    )
    # The window spans the result rows only (one per label).
    whole = Window.partitionBy()
    return per.select(
        "fraudulent",
        "jobs",
        (F.col("jobs") * 100.0 / F.sum("jobs").over(whole)).alias("share_pct"),
        "salary_pct",
        "urgency_pct",
        "mean_desc_length",
        "mean_completeness",
        F.max("_max").over(whole).cast("int").alias("max_completeness"),
    ).orderBy("fraudulent")


def feature_availability(enriched: DataFrame) -> DataFrame:
    agg = enriched.groupBy("fraudulent").agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in AVAILABILITY_FLAGS])
    arr = F.array(*[F.struct(F.lit(f).alias("feature"), round_half_even(F.col(f) * 100.0, 1).alias("pct")) for f in AVAILABILITY_FLAGS])
    return agg.select("fraudulent", F.explode(arr).alias("r")).select("fraudulent", "r.*").orderBy("fraudulent", "feature")


def completeness_quartiles(enriched: DataFrame) -> DataFrame:
    """Box-plot statistics of completeness per label, with 1.5 IQR whiskers and outlier counts.

    Postings are counted once per label and value; completeness has a handful of values, which then travel as an array.
    """
    values = enriched.groupBy("fraudulent", F.col("profile_completeness").cast("double").alias("v")).agg(F.count(F.lit(1)).alias("n"))
    quartiles = F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n"))
    stats = values.groupBy("fraudulent").agg(
        F.min("v").alias("min"), quartiles.alias("_q"), F.max("v").alias("max"), F.collect_list(F.struct("v", "n")).alias("_values")
    )
    stats = stats.select("*", *[F.col("_q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))])
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    low, high = F.col("q1") - reach, F.col("q3") + reach

    def values_where(condition) -> Column:
        return F.transform(F.filter("_values", lambda x: condition(x["v"])), lambda x: x["v"])

    outside = F.filter("_values", lambda x: (x["v"] < low) | (x["v"] > high))
    return stats.select(
        "fraudulent",
        "min",
        "q1",
        "median",
        "q3",
        "max",
        F.array_min(values_where(lambda v: v >= low)).alias("lower_whisker"),
        F.array_max(values_where(lambda v: v <= high)).alias("upper_whisker"),
        F.aggregate(outside, F.lit(0).cast("long"), lambda total, x: total + x["n"]).alias("outliers"),
    ).orderBy("fraudulent")


def rate_by_category(enriched: DataFrame, column: str, min_rows: int = 30) -> DataFrame:
    """Rate (1 place, half to even) per raw value of ``column`` with more than ``min_rows`` rows; NULL dropped."""
    out = (
        enriched.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("total_jobs"), F.count_if(F.col("fraudulent") == 1).alias("fraud_jobs"))
        .where(F.col("total_jobs") > min_rows)
    )
    return out.withColumn(
        "fraud_rate_pct", round_half_even(F.col("fraud_jobs") * 100.0 / F.col("total_jobs"), 1)
    ).orderBy(F.col("fraud_rate_pct").desc(), column)


def rate_by_experience(enriched: DataFrame, min_rows: int = 30) -> DataFrame:
    return rate_by_category(enriched, "required_experience", min_rows)


def rate_by_education(enriched: DataFrame, min_rows: int = 30) -> DataFrame:
    return rate_by_category(enriched, "required_education", min_rows)


REPOST_TEXT_FIELDS = ("title", "description", "requirements")


def repost_report(job_ads: DataFrame) -> DataFrame:
    """Per job_id exported more than once: later rows that are exact copies of the first, or edits.

    Only 64-bit hashes of the contents are shuffled. Rows are counted per job, part (the whole row, or one text field) and
    hash; the count that goes with the job's first line is that of the unchanged rows. Every step aggregates partially before
    its shuffle, so a job_id with a large share of all rows is no burden to one task.
    """
    content = [c for c in RAW_COLUMNS if c != "job_id"]
    # The hash skips nulls, so each column is hashed with its null flag.
    code = lambda *names: F.xxhash64(*[part for c in names for part in (F.col(c), F.col(c).isNull())])
    parts = {"row": code(*content)} | {c: code(c) for c in REPOST_TEXT_FIELDS}
    hashes = F.explode(F.array(*[F.struct(F.lit(name).alias("part"), h.alias("hash")) for name, h in parts.items()]))
    versions = job_ads.select("job_id", "line_no", hashes.alias("h")).groupBy("job_id", "h.part", "h.hash")
    versions = versions.agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line"))
    per_part = versions.groupBy("job_id", "part").agg(F.sum("n").alias("rows"), F.min_by("n", "first_line").alias("unchanged"))
    of = lambda part, value: F.max(F.when(F.col("part") == part, value))
    changed = F.col("rows") - F.col("unchanged")
    out = per_part.where("rows > 1").groupBy("job_id").agg(
        F.max("rows").alias("rows"),
        of("row", F.col("unchanged") - 1).alias("exact_copies"),
        of("row", changed).alias("edited"),
        *[of(c, changed).alias(f"{c}_changed") for c in REPOST_TEXT_FIELDS],
    )
    return out.orderBy(F.col("rows").desc(), "job_id")


def salary_label_counts(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("has_salary", "fraudulent").agg(F.count(F.lit(1)).alias("rows")).orderBy("has_salary", "fraudulent")


def approx_length_quantiles(enriched: DataFrame, points=QUANTILE_POINTS, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of the length columns per label (sketch of bounded size per group)."""
    ps = F.array(*[F.lit(float(p)) for p in points])
    agg = enriched.groupBy("fraudulent").agg(
        *[F.percentile_approx(F.col(c), ps, accuracy).alias(c) for c in LENGTH_COLUMNS]
    )
    rows = []
    for c in LENGTH_COLUMNS:
        for i, p in enumerate(points):
            rows.append(
                F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("p"), F.col(c)[i].cast("int").alias("value"))
            )
    return agg.select("fraudulent", F.explode(F.array(*rows)).alias("r")).select("fraudulent", "r.*")


def approx_distinct_values(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-NULL values per label and column."""
    agg = enriched.groupBy("fraudulent").agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in DISTINCT_COLUMNS])
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("approx_distinct")) for c in DISTINCT_COLUMNS])
    return agg.select("fraudulent", F.explode(arr).alias("r")).select("fraudulent", "r.*")
