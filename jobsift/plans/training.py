"""Training jobs: split, oversample, fit, cross-validate and save the fraud classifiers.

Feature vectors are written once to the shared folder and read back, so model
fitting (many passes over the data) never recomputes text features and a lost
executor only costs re-reading a Parquet split.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import math
import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.frames import top_ranked
from jobsift.functions.numeric import round_half_even
from jobsift.operators import evaluation, explain, models, newton, sampling, scoring, smote, text_features
from jobsift.operators.curate import NUMERIC_FEATURES
from jobsift.sources.postings import load_curated
from jobsift.sources.tables import Tables
from jobsift.sources.writers import new_run_id, shared_dir, write_snapshot

log = logging.getLogger(__name__)

LOGISTIC = "Logistic Regression"
NAIVE_BAYES = "Naive Bayes"
RANDOM_FOREST = "Random Forest"
DROPPED_ROWS_WARNING = 500
# Folds fitted at the same time; each fits three models at once. More would let
# small jobs (broadcasts, Newton passes) queue behind forest levels for long.
FOLD_PARALLELISM = 2


def _work_dir(spark: SparkSession, name: str) -> str:
    return os.path.join(shared_dir(spark), "training", name)


def _model_dir(spark: SparkSession, name: str) -> str:
    return os.path.join(shared_dir(spark), "models", name, f"version={new_run_id()}")


def model_features(model_terms: DataFrame) -> list[str]:
    """Numeric features of a model table, in model column order."""
    _, numerics = scoring.numeric_coefficients(model_terms)
    return [f for f in NUMERIC_FEATURES if f in numerics]


class FeatureSet:
    """Training postings with their vocabulary, feature index and stored sparse vectors."""

    def __init__(self, spark: SparkSession, rows: DataFrame, vocabulary: DataFrame, numeric: list[str], name: str):
        self.numeric, self.vocabulary = numeric, vocabulary
        weigher = text_features.Weigher(vocabulary)
        self.names = [*weigher.terms, *numeric]
        self.size = len(self.names)
        self.path = write_snapshot(models.posting_vectors(rows, weigher, numeric), _work_dir(spark, name))
        self.vectors = models.read_vectors(spark, self.path)


def training_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated postings with more than 10 characters of cleaned text (the rows models learn from)."""
    return text_features.training_rows(load_curated(spark, tables_dir))


def model_feature_set(spark: SparkSession, tables_dir: str, name: str) -> FeatureSet:
    """Features over the vocabulary and IDF of the given model table."""
    t = Tables(spark, tables_dir)
    vocab = text_features.model_vocabulary(t.model_terms).select("term", "idf")
    return FeatureSet(spark, training_postings(spark, tables_dir), vocab, model_features(t.model_terms), name)


# ---------------------------------------------------------------- split

def stratified_split(spark: SparkSession, tables_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Train or test per training posting; labels are stored first, so that the text is read once."""
    labels = text_features.training_labels(Tables(spark, tables_dir).job_ads)
    rows = spark.read.parquet(write_snapshot(labels, _work_dir(spark, "labels")))
    return sampling.stratified_split(rows, test_size, seed).select("job_id", "fraudulent", "split")


# ---------------------------------------------------------------- single models

def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the L2 logistic regression on all training postings; save it; return coefficients by feature.

    It is saved as a model table (``feature, kind, idf, coefficient``), which the scoring jobs take as it is.
    """
    fs = model_feature_set(spark, tables_dir, "logistic")
    numeric = [fs.names.index(name) for name in fs.numeric]
    weights = newton.fit_logistic(newton.read_rows(spark, fs.path), fs.size, numeric)
    fitted = models.coefficient_table(spark, fs.names, weights[:-1].tolist(), float(weights[-1]))
    kinds = Tables(spark, tables_dir).model_terms.where("kind <> 'intercept'").select("feature", "kind", "idf")
    table = fitted.join(kinds, "feature", "left").select("feature", F.coalesce("kind", F.lit("intercept")).alias("kind"), "idf", "coefficient")
    path = _model_dir(spark, "logistic")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path).select("feature", "coefficient")


def train_naive_bayes(spark: SparkSession, tables_dir: str, smoothing: float = 0.1) -> DataFrame:
    """Fit multinomial naive Bayes; save it; return smoothed log probabilities and unsmoothed priors."""
    fs = model_feature_set(spark, tables_dir, "naive_bayes")
    model = models.naive_bayes(smoothing).fit(fs.vectors)
    model.write().save(_model_dir(spark, "naive_bayes"))
    theta = model.theta.toArray()
    labels = [int(x) for x in range(theta.shape[0])]
    counts = {r["fraudulent"]: r["n"] for r in fs.vectors.groupBy("fraudulent").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    rows = [(c, fs.names[j], float(theta[c, j])) for c in labels if c in counts for j in range(len(fs.names))]
    rows += [(c, "(prior)", math.log(counts[c] / total)) for c in labels if c in counts]
    return spark.createDataFrame(rows, "fraudulent int, feature string, log_prob double")


def _split_vectors(spark: SparkSession, tables_dir: str, name: str, seed: int = 42):
    fs = model_feature_set(spark, tables_dir, name)
    split = sampling.stratified_split(fs.vectors.select("job_id", "fraudulent"), 0.2, seed).select("job_id", "split")
    # Trees depend on the order of the rows, so it is fixed: the same postings always give the same forest.
    tagged = fs.vectors.join(split, "job_id").repartition("job_id").sortWithinPartitions("job_id")
    return fs, tagged.where(F.col("split") == "train"), tagged.where(F.col("split") == "test")


def _fit_forest(spark: SparkSession, tables_dir: str, seed: int = 42):
    fs, train, test = _split_vectors(spark, tables_dir, "random_forest", seed)
    model = models.random_forest(seed=seed).fit(train)
    return fs, models.save_and_reload(model, _model_dir(spark, "random_forest")), test


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train 100 trees on the training split; return test-split fraud probabilities."""
    _, model, test = _fit_forest(spark, tables_dir)
    scored = models.fraud_probability(model.transform(test))
    return scored.select("job_id", "fraudulent", F.col("probability_fraud").alias("probability"))


def forest_importance(spark: SparkSession, tables_dir: str, k: int = 12) -> DataFrame:
    """Top term features by the forest's impurity-decrease importance (all importances sum to 1)."""
    fs, model, _ = _fit_forest(spark, tables_dir)
    imp = model.featureImportances.toArray().tolist()
    n_terms = len(fs.names) - len(fs.numeric)
    table = spark.createDataFrame([(fs.names[i], float(imp[i])) for i in range(n_terms)], "feature string, importance double")
    return top_ranked(table, [F.col("importance").desc(), F.col("feature").asc()], k)


def forest_posting_keywords(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Per posting, the terms that weigh most in the trained forest: 1000 * importance * weight (4 places, half to even)."""
    fs, model, _ = _fit_forest(spark, tables_dir)
    importances = model.featureImportances.toArray().tolist()
    terms = fs.names[: len(fs.names) - len(fs.numeric)]
    table = spark.createDataFrame(list(zip(terms, importances)), "term string, importance double")
    vocabulary = fs.vocabulary.join(table.where("importance > 0"), "term", "left")
    return explain.weighted_keywords(load_curated(spark, tables_dir), vocabulary, "importance", k, 1000.0)


# ---------------------------------------------------------------- oversampling

def smote_oversample(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Synthetic fraud rows between near fraud neighbours; writes the balanced training set.

    Returns ``synth_id, base_job_id, neighbour_job_id, u``.
    """
    t = Tables(spark, tables_dir)
    vocabulary = text_features.model_vocabulary(t.model_terms).select("term", "idf")
    return balanced_training_set(training_postings(spark, tables_dir), vocabulary, model_features(t.model_terms), "balanced_training", k, seed)[1]


def balanced_training_set(rows: DataFrame, vocabulary: DataFrame, numeric: list[str], name: str, k: int = 3, seed: int = 42) -> tuple[str, DataFrame]:
    """Store the vectors of ``rows`` and, beside them, of synthetic fraud rows; return the table's path and the rows' plan.

    The table has ``job_id, fraudulent, features`` and ``part``, which is 'original' or 'synthetic'; its columns are named in
    the table ``<name>_columns``.
    """
    spark = rows.sparkSession
    weigher = text_features.Weigher(vocabulary)
    names = spark.createDataFrame(list(enumerate([*weigher.terms, *numeric])), "index int, feature string")
    write_snapshot(names.coalesce(1), _work_dir(spark, f"{name}_columns"))
    path = os.path.join(_work_dir(spark, name), f"version={new_run_id()}")
    original = os.path.join(path, "part=original")
    models.posting_vectors(rows, weigher, numeric).write.parquet(original)
    stored = spark.read.schema(f"job_id long, fraudulent int, features {models.STORED_VECTOR}").parquet(original)
    fraud = text_features.feature_rows(rows.where("fraudulent = 1"), vocabulary, numeric)
    plan = smote.smote_plan(fraud, stored.select("job_id", "fraudulent"), k=k, seed=seed)
    plan = spark.read.parquet(write_snapshot(plan, _work_dir(spark, f"{name}_plan")))
    smote.synthetic_vectors(stored.where("fraudulent = 1"), plan).write.parquet(os.path.join(path, "part=synthetic"))
    return path, plan


# ---------------------------------------------------------------- full training with validation

def tokenised_postings(spark: SparkSession, tables_dir: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Training postings as every fit needs them: label, numerics and tokens, with ``split`` and, in 'train', ``fold``.

    They are stored, so the text is read, cleaned and tokenised once, whatever number of models is fitted.
    """
    texted = training_postings(spark, tables_dir)
    tokenised = texted.select("job_id", "fraudulent", *NUMERIC_FEATURES, text_features.posting_tokens(texted).alias("tokens"))
    rows = spark.read.parquet(write_snapshot(tokenised, _work_dir(spark, "tokens")))
    split = sampling.stratified_split(rows.select("job_id", "fraudulent"), 0.2, seed).select("job_id", "fraudulent", "split")
    fold = sampling.assign_folds(split.where("split = 'train'"), folds, seed).select("job_id", "fold")
    dealt = rows.join(split.drop("fraudulent").join(fold, "job_id", "left"), "job_id")
    return spark.read.parquet(write_snapshot(dealt, _work_dir(spark, "training_rows")))


def in_parallel(tasks: list, max_workers: int | None = None) -> list:
    """Run independent Spark jobs from driver threads, so small jobs (a Newton pass,
    a tree level) of one fit fill the cores another fit leaves idle."""
    with ThreadPoolExecutor(max_workers=max(1, min(len(tasks), max_workers or len(tasks)))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


class TrainedModels:
    """Classifiers fitted on balanced training rows over a vocabulary of their own.

    The logistic regression is a model table (``feature, kind, idf, coefficient``), which the scoring jobs take as it is;
    the others are MLlib models over the same features.
    """

    def __init__(self, spark: SparkSession, rows: DataFrame, vocabulary: DataFrame, numeric: list[str], name: str, only: tuple[str, ...] = (), seed: int = 42):
        self.spark, self.numeric, self.name = spark, numeric, name
        self.vocabulary = spark.read.parquet(write_snapshot(vocabulary, _work_dir(spark, f"{name}_vocabulary")))
        self.weigher = text_features.Weigher(self.vocabulary)
        names = [*self.weigher.terms, *numeric]
        self.size = len(names)
        path, _ = balanced_training_set(rows, self.vocabulary, numeric, f"{name}_vectors", seed=seed)
        # Trees depend on the order of the rows, so it is fixed.
        vectors = models.read_vectors(spark, path).repartition("job_id").sortWithinPartitions("job_id")

        def fit_linear() -> DataFrame:
            weights = newton.fit_logistic(newton.read_rows(spark, path), self.size, [names.index(n) for n in numeric])
            fitted = models.coefficient_table(spark, names, weights[:-1].tolist(), float(weights[-1]))
            kind = F.when(F.col("feature") == "(intercept)", "intercept").when(F.col("feature").isin(numeric), "numeric").otherwise("term")
            idf = self.vocabulary.select(F.col("term").alias("feature"), "idf")
            table = fitted.withColumn("kind", kind).join(idf, "feature", "left").select("feature", "kind", "idf", "coefficient")
            out = _model_dir(spark, f"{name}_logistic")
            table.coalesce(1).write.parquet(out)
            return spark.read.schema(table.schema).parquet(out)

        def fit_other(estimator, model: str):
            return models.save_and_reload(estimator.fit(vectors), _model_dir(spark, f"{name}_{model.lower().replace(' ', '_')}"))

        fits = {
            LOGISTIC: fit_linear,
            NAIVE_BAYES: lambda: fit_other(models.naive_bayes(), NAIVE_BAYES),
            RANDOM_FOREST: lambda: fit_other(models.random_forest(seed=seed), RANDOM_FOREST),
        }
        chosen = [model for model in fits if not only or model in only]
        self.models = dict(zip(chosen, in_parallel([fits[model] for model in chosen]), strict=True))

    def scores(self, rows: DataFrame) -> DataFrame:
        """``model, job_id, probability, fraudulent`` of tokenised ``rows`` under every model, stored."""
        linear = scoring.score_postings(rows, self.models[LOGISTIC], keep=("fraudulent",)).withColumn("model", F.lit(LOGISTIC))
        found = [linear.select("model", "job_id", "probability", "fraudulent")]
        others = {model: fitted for model, fitted in self.models.items() if model != LOGISTIC}
        if others:
            path = write_snapshot(models.posting_vectors(rows, self.weigher, self.numeric), _work_dir(self.spark, f"{self.name}_test"))
            vectors = models.read_vectors(self.spark, path)
            for model, fitted in others.items():
                scored = models.fraud_probability(fitted.transform(vectors))
                found.append(scored.select(F.lit(model).alias("model"), "job_id", F.col("probability_fraud").alias("probability"), "fraudulent"))
        return self.spark.read.parquet(write_snapshot(reduce(DataFrame.unionByName, found), _work_dir(self.spark, f"{self.name}_scores")))


def cross_fitted_scores(rows: DataFrame, numeric: list[str], name: str, only: tuple[str, ...] = (), seed: int = 42) -> DataFrame:
    """Scores of every row by models that never saw its ``fold``: ``fold, model, job_id, probability, fraudulent``.

    Terms are counted once per fold; the vocabulary of the other folds comes from their sums. Oversampling is also done
    on the other folds only, so nothing of a fold reaches the models that score it.
    """
    spark = rows.sparkSession
    statistics = text_features.term_statistics(rows, ("fold",))
    statistics = spark.read.parquet(write_snapshot(statistics, _work_dir(spark, f"{name}_terms")))
    sizes = {row["fold"]: row["count"] for row in rows.groupBy("fold").count().collect()}

    def run_fold(fold: int) -> DataFrame:
        others = statistics.where(F.col("fold") != fold).groupBy("term").agg(F.sum("df").alias("df"), F.sum("total").alias("total"))
        vocabulary = text_features.vocabulary(others, sum(sizes.values()) - sizes[fold]).select("term", "idf")
        trained = TrainedModels(spark, rows.where(F.col("fold") != fold), vocabulary, numeric, f"{name}{fold}", only, seed)
        return trained.scores(rows.where(F.col("fold") == fold)).withColumn("fold", F.lit(fold))

    return reduce(DataFrame.unionByName, in_parallel([lambda fold=fold: run_fold(fold) for fold in sorted(sizes)], FOLD_PARALLELISM))


def fold_scores(rows: DataFrame, numeric: list[str], seed: int = 42) -> DataFrame:
    """F1 of each model on each fold of the training split, with the model's mean and deviation."""
    scored = cross_fitted_scores(rows.where("split = 'train'"), numeric, "cv", seed=seed)
    keyed = scored.withColumn("model", F.concat_ws("|", "model", "fold"))
    parts = F.split("model", r"\|")
    table = evaluation.classification_metrics(keyed).select(parts[0].alias("model"), parts[1].cast("int").alias("fold"), F.col("f1_score").alias("f1"))
    stats = table.groupBy("model").agg(F.avg("f1").alias("mean_f1"), F.stddev_pop("f1").alias("std_f1"))
    return table.join(stats, "model").orderBy("model", "fold")


def cross_validate_models(spark: SparkSession, tables_dir: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Stratified k-fold F1 of the three classifiers on the training split."""
    return fold_scores(tokenised_postings(spark, tables_dir, folds, seed), model_features(Tables(spark, tables_dir).model_terms), seed)


def validation_predictions(spark: SparkSession, tables_dir: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Fraud probability of every labelled posting by a logistic regression that never saw its fold; stored as a table."""
    rows = tokenised_postings(spark, tables_dir, folds, seed).drop("split", "fold")
    fold = sampling.assign_folds(rows.select("job_id", "fraudulent"), folds, seed).select("job_id", "fold")
    numeric = model_features(Tables(spark, tables_dir).model_terms)
    scored = cross_fitted_scores(rows.join(fold, "job_id"), numeric, "validation", (LOGISTIC,), seed)
    path = write_snapshot(scored.select("job_id", "fold", "fraudulent", "probability"), os.path.join(shared_dir(spark), "validation_predictions"))
    return spark.read.parquet(path)


def fit_final_models(rows: DataFrame, numeric: list[str], only: tuple[str, ...] = (), seed: int = 42) -> tuple[TrainedModels, DataFrame]:
    """The classifiers fitted on the training split of tokenised postings, and their scores of the test split."""
    train = rows.where("split = 'train'")
    vocabulary = text_features.fit_vocabulary(train).select("term", "idf")
    trained = TrainedModels(rows.sparkSession, train, vocabulary, numeric, "final", only, seed)
    return trained, trained.scores(rows.where("split = 'test'"))


def compare_trained_models(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Train the three classifiers and compare them on the same held-out postings; metrics to 4 places, half to even."""
    rows = tokenised_postings(spark, tables_dir, seed=seed)
    _, scores = fit_final_models(rows, model_features(Tables(spark, tables_dir).model_terms), seed=seed)
    metrics = evaluation.classification_metrics(scores).join(evaluation.roc_auc(scores), "model")
    rounded = [round_half_even(name, 4).alias(name) for name in ("accuracy", "precision", "recall", "f1_score", "auc_roc")]
    return metrics.select("model", "tp", "fp", "fn", "tn", *rounded, (F.col("model") == LOGISTIC).alias("chosen")).orderBy("model")


def train_fraud_model(spark: SparkSession, tables_dir: str, seed: int = 42, with_cv: bool = True) -> DataFrame:
    """Train, compare and save the fraud classifier; write and return its model card.

    Saves the three fitted models, the vocabulary with IDF, the numeric column
    order and the card (JSON) under one versioned folder.
    """
    return fit_fraud_model(spark, tables_dir, seed, with_cv)[0]


def fit_fraud_model(spark: SparkSession, tables_dir: str, seed: int = 42, with_cv: bool = True) -> tuple[DataFrame, str]:
    """The work of :func:`train_fraud_model`; also returns the folder the model was saved in."""
    labels = load_curated(spark, tables_dir).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("fraudulent") == 1).alias("f")).first()
    rows = tokenised_postings(spark, tables_dir, seed=seed)
    sizes = {row["split"]: row["count"] for row in rows.groupBy("split").count().collect()}
    total = sum(sizes.values())
    dropped = labels["n"] - total
    log.info("train_fraud_model: %d postings dropped for short text", dropped)
    if dropped > DROPPED_ROWS_WARNING:
        log.warning("train_fraud_model: %d postings dropped for short text (more than %d)", dropped, DROPPED_ROWS_WARNING)
    numeric = model_features(Tables(spark, tables_dir).model_terms)
    # Cross-validation is independent of the final fit: they run side by side.
    tasks = [lambda: fit_final_models(rows, numeric, seed=seed)]
    if with_cv:
        tasks.append(lambda: fold_scores(rows, numeric, seed).where(F.col("model") == LOGISTIC).first())
    (trained, scores), *validated = in_parallel(tasks)
    cv = validated[0] if validated else {"mean_f1": None, "std_f1": None}
    chosen = scores.where(F.col("model") == LOGISTIC)
    m = evaluation.classification_metrics(chosen).first()
    auc = evaluation.roc_auc(chosen).first()["auc_roc"]

    out_dir = _model_dir(spark, "fraud_classifier")
    trained.vocabulary.write.parquet(os.path.join(out_dir, "vocabulary"))
    trained.models[LOGISTIC].write.parquet(os.path.join(out_dir, "logistic_regression"))
    for name in (NAIVE_BAYES, RANDOM_FOREST):
        trained.models[name].write().save(os.path.join(out_dir, name.lower().replace(" ", "_")))
    spark.createDataFrame(list(enumerate(numeric)), "position int, feature string").write.parquet(os.path.join(out_dir, "numeric_columns"))
    card = {
        "best_model": LOGISTIC,
        "threshold": 0.35,
        "precision": float(m["precision"]),
        "recall": float(m["recall"]),
        "f1_score": float(m["f1_score"]),
        "accuracy": float(m["accuracy"]),
        "auc_roc": float(auc) if auc is not None else None,
        "cv_mean_f1": cv["mean_f1"],
        "cv_std_f1": cv["std_f1"],
        "total_records": int(total),
        "train_samples": sizes.get("train", 0),
        "test_samples": sizes.get("test", 0),
        "fraud_rate_pct": (math.floor((20000 * labels["f"] + labels["n"]) / (2 * labels["n"])) / 100) if labels["n"] else None,
        "tfidf_features": trained.size - len(numeric),
        "numeric_features": len(numeric),
        "smote_applied": True,
        "numeric_features_list": list(numeric),
        "trained_on": dt.datetime.now(dt.timezone.utc).isoformat(),
    }
    card_df = spark.createDataFrame([card], CARD_SCHEMA)
    card_df.coalesce(1).write.json(os.path.join(out_dir, "model_card"))
    log.info("train_fraud_model: saved to %s: %s", out_dir, json.dumps(card))
    return card_df, out_dir


CARD_SCHEMA = (
    "best_model string, threshold double, precision double, recall double, f1_score double, accuracy double, "
    "auc_roc double, cv_mean_f1 double, cv_std_f1 double, total_records bigint, train_samples bigint, "
    "test_samples bigint, fraud_rate_pct double, tfidf_features bigint, numeric_features bigint, "
    "smote_applied boolean, numeric_features_list array<string>, trained_on string"
)


def load_fraud_model(spark: SparkSession, model_dir: str) -> dict:
    """Reload a saved fraud classifier folder: the logistic model as a model table, vocabulary, numeric column order and card."""
    numeric = [r["feature"] for r in spark.read.parquet(os.path.join(model_dir, "numeric_columns")).orderBy("position").collect()]
    return {
        "model": spark.read.parquet(os.path.join(model_dir, "logistic_regression")),
        "vocabulary": spark.read.parquet(os.path.join(model_dir, "vocabulary")),
        "numeric": numeric,
        "card": spark.read.json(os.path.join(model_dir, "model_card")),
    }


def score_with_saved_model(spark: SparkSession, model_dir: str, postings: DataFrame) -> DataFrame:
    """Fraud probability of curated postings under a saved classifier: ``job_id, probability``."""
    return scoring.score_postings(postings, load_fraud_model(spark, model_dir)["model"]).select("job_id", "probability")


# ---------------------------------------------------------------- deployment

def _deployments(spark: SparkSession) -> str:
    return os.path.join(shared_dir(spark), "models", "deployments")


def save_version(model: DataFrame, numeric: list[str], trained_on: str | None) -> str:
    """Save a linear model with its vocabulary, numeric column order and training date as one version; return its path."""
    spark = model.sparkSession
    path = _model_dir(spark, "linear")
    # The date is written last: a version without it is not complete.
    model.write.parquet(os.path.join(path, "logistic_regression"))
    model.where("kind = 'term'").select(F.col("feature").alias("term"), "idf").write.parquet(os.path.join(path, "vocabulary"))
    spark.createDataFrame(list(enumerate(numeric)), "position int, feature string").write.parquet(os.path.join(path, "numeric_columns"))
    spark.createDataFrame([(trained_on,)], "trained_on string").write.json(os.path.join(path, "model_card"))
    return path


def deploy(spark: SparkSession, model_dir: str) -> None:
    """Make a saved version the active one. Earlier versions stay; deploying one again returns to it."""
    row = spark.createDataFrame([(new_run_id(), model_dir)], "deployed_at string, path string")
    row.write.mode("append").parquet(_deployments(spark))


def active_version(spark: SparkSession) -> str:
    """Folder of the version deployed last."""
    return spark.read.parquet(_deployments(spark)).agg(F.max_by("path", "deployed_at")).first()[0]


def score_with_active_model(spark: SparkSession, postings: DataFrame) -> DataFrame:
    """Fraud probability of curated postings under the active version: ``job_id, probability``."""
    return score_with_saved_model(spark, active_version(spark), postings)


def retrain_and_promote(spark: SparkSession, tables_dir: str, deployed: DataFrame | None = None, seed: int = 42) -> DataFrame:
    """Retrain the logistic regression, measure it and the deployed one on the same held-out postings, deploy the better.

    The higher recall at the production threshold wins, then the higher F1; where both are equal, the deployed model stays.
    ``deployed`` is a model table, by default ``model_terms``. Both are saved as versions, so one can return to either.
    """
    deployed = Tables(spark, tables_dir).model_terms if deployed is None else deployed
    rows = tokenised_postings(spark, tables_dir, seed=seed)
    trained, new_scores = fit_final_models(rows, model_features(deployed), (LOGISTIC,), seed)
    old_scores = scoring.score_postings(rows.where("split = 'test'"), deployed, keep=("fraudulent",))
    columns = ["job_id", "probability", "fraudulent"]
    scores = new_scores.select(F.lit("new").alias("model"), *columns).unionByName(old_scores.select(F.lit("deployed").alias("model"), *columns))
    scores = spark.read.parquet(write_snapshot(scores, _work_dir(spark, "promotion_scores")))
    table = evaluation.metrics_at_threshold(scores).join(evaluation.roc_auc(scores), "model")
    measured = {row["model"]: row for row in table.collect()}
    better = max(("deployed", "new"), key=lambda name: (measured[name]["recall"], measured[name]["f1_score"]))
    versions = {
        "new": save_version(trained.models[LOGISTIC], trained.numeric, dt.datetime.now(dt.timezone.utc).isoformat()),
        "deployed": save_version(deployed, model_features(deployed), None),
    }
    deploy(spark, versions[better])
    names = ["model", "tp", "fp", "fn", "tn", "precision", "recall", "f1_score", "auc_roc"]
    return spark.createDataFrame(
        [(*[row[name] for name in names], row["model"] == better) for row in measured.values()],
        "model string, tp long, fp long, fn long, tn long, precision double, recall double, f1_score double, auc_roc double, active boolean",
    )
