"""Upset prediction with MLlib: three classifiers trained on earlier seasons, compared on later ones.

Inputs come from :mod:`matchstats.plans.features`: the encoded feature matrix
(unscaled, for the tree ensembles) and its standardised form (for the linear
model). The matrix is materialised once and shared by every fit. All fits and
evaluations are distributed MLlib / DataFrame jobs; only model parameters and
one row of scaling statistics reach the driver.

Models and their settings:

* Logistic Regression: L2 penalty of 0.5 x squared weight norm on the summed
  log-loss (MLlib averages the loss, so the penalty is ``1 / n_train``),
  unpenalised intercept, at most 1,000 iterations, on standardised inputs.
* Random Forest: 100 Gini trees of depth at most 10, bootstrap samples, square
  root of the feature count tried per split, seed 42.
* Gradient Boosting: 100 rounds of depth-5 regression trees, learning rate 0.1,
  logistic loss, seed 42.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchstats.functions.columns import uses_history
from matchstats.operators.bootstrap import auc_difference_intervals
from matchstats.operators.career import career_positions
from matchstats.operators.evaluation import binned_roc_auc, confusion_metrics, exact_roc_auc, roc_curve_points
from matchstats.plans.features import NUMERIC_FEATURES, TEST_FROM_YEAR, encode_features, standardize, upset_features
from matchstats.sources.storage import export_table, materialize, result_folder
from matchstats.sources.tables import read_match_results

LOGISTIC = "Logistic Regression"
FOREST = "Random Forest"
BOOSTING = "Gradient Boosting"
MODEL_ORDER = (LOGISTIC, FOREST, BOOSTING)
"""Model names, in the order that breaks ties between equally good models."""

RANKING = "Ranking"
"""Name of the score that only compares the players' ranks."""
CV_FOLDS = 5
MAX_BINS = 128
"""Candidate split points per feature for the tree ensembles."""
SEED = 42
FIT_PARALLELISM = 3
"""Independent model fits submitted to Spark at the same time."""
PREDICTION_COLUMNS = ["model", "match_id", "probability", "prediction", "upset"]


@dataclass(frozen=True)
class ModelInputs:
    """Materialised model rows and the names of the feature positions.

    ``frame`` holds match_id, date, split, features (vector), scaled (vector),
    label (double) and upset (int); ``names`` holds (position, feature).
    """

    frame: DataFrame
    names: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.frame.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.frame.where(F.col("split") == "test")


def model_inputs(deliveries: DataFrame, before_date: bool = False) -> ModelInputs:
    """Build, scale and materialise the model rows of every ranked match.

    With ``before_date`` the history features hold results of earlier dates only.

    The feature rows are read three times (category levels, scaling statistics
    and the scaled rows), so they are materialised once first.
    """
    return scaled_inputs(materialize(upset_features(deliveries, before_date)))


def scaled_inputs(features: DataFrame, test_from: int = TEST_FROM_YEAR, keep: bool = True) -> ModelInputs:
    """Encode and scale feature rows by what the seasons before ``test_from`` hold.

    With ``keep`` the rows are materialised for several fits; else each use computes them from ``features``.
    """
    encoded = encode_features(features, test_from)
    scaled = standardize(encoded)
    frame = scaled.select(
        "match_id",
        "date",
        "split",
        array_to_vector("features").alias("features"),
        array_to_vector("scaled").alias("scaled"),
        F.col("upset").cast("double").alias("label"),
        "upset",
    )
    return ModelInputs(materialize(frame) if keep else frame, encoded.names)


def _estimator(name: str, n_train: int):
    if name == LOGISTIC:
        return LogisticRegression(
            featuresCol="scaled",
            labelCol="label",
            regParam=1.0 / max(n_train, 1),
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=1000,
            tol=1e-6,
        )
    if name == FOREST:
        return RandomForestClassifier(
            featuresCol="features",
            labelCol="label",
            numTrees=100,
            maxDepth=10,
            impurity="gini",
            featureSubsetStrategy="sqrt",
            bootstrap=True,
            subsamplingRate=1.0,
            maxBins=MAX_BINS,
            seed=SEED,
            # Else every pass walks each row down all trees from their roots. The few dozen passes need no checkpoints.
            cacheNodeIds=True,
            checkpointInterval=-1,
        )
    if name == BOOSTING:
        return GBTClassifier(
            featuresCol="features",
            labelCol="label",
            maxIter=100,
            maxDepth=5,
            stepSize=0.1,
            lossType="logistic",
            subsamplingRate=1.0,
            maxBins=MAX_BINS,
            seed=SEED,
        )
    raise ValueError(f"unknown model {name!r}")


def fit(name: str, train: DataFrame):
    """Fit one named model on the given rows (runs the distributed training jobs)."""
    return _estimator(name, train.count()).fit(train)


def fit_many(jobs: Sequence[tuple[str, DataFrame]], parallelism: int = FIT_PARALLELISM) -> list:
    """Fit each (model name, rows) pair, submitting up to ``parallelism`` fits to Spark at once.

    The fits are independent, so their jobs can share the cluster instead of
    waiting for each other; every fit still runs on the executors and is seeded,
    so the models do not depend on the order in which the fits finish.
    """
    if parallelism <= 1 or len(jobs) <= 1:
        return [fit(name, rows) for name, rows in jobs]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(jobs))) as pool:
        return list(pool.map(lambda job: fit(*job), jobs))


def score(name: str, model, rows: DataFrame) -> DataFrame:
    """Per row: model name, match_id, probability of an upset, predicted class, true class."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(rows).select(
        F.lit(name).alias("model"),
        "match_id",
        probability.alias("probability"),
        (probability >= 0.5).cast("int").alias("prediction"),
        "upset",
    )


def test_predictions(inputs: ModelInputs, name: str) -> DataFrame:
    """Fit ``name`` on the training seasons and score the test seasons."""
    return score(name, fit(name, inputs.train), inputs.test)


def all_test_predictions(inputs: ModelInputs) -> DataFrame:
    """Test predictions of all three models, one row per model and test match."""
    fitted = fit_many([(name, inputs.train) for name in MODEL_ORDER])
    out = None
    for name, model in zip(MODEL_ORDER, fitted):
        p = score(name, model, inputs.test)
        out = p if out is None else out.unionByName(p)
    return out


def fold_column(rows: DataFrame, folds: int = CV_FOLDS) -> DataFrame:
    """Add ``fold`` 0..folds-1: within each label, (date, match_id) order cut into equal contiguous blocks.

    Block sizes differ by at most one, the larger blocks first. Positions are
    numbered with chunked career positions keyed by the label.
    """
    pos = career_positions(rows, "upset", chunk="date", tiebreak="match_id", nulls_last=False)
    n, i = F.col("career_rows"), F.col("position") - 1
    q, r = F.floor(n / folds), n % folds
    big = r * (q + 1)
    fold = F.when(i < big, F.floor(i / (q + 1))).otherwise(r + F.floor((i - big) / q))
    return pos.withColumn("fold", fold.cast("int")).drop("position", "career_rows")


def cross_validated_auc(inputs: ModelInputs, folds: int = CV_FOLDS) -> DataFrame:
    """Mean and population deviation of each model's ROC AUC over stratified folds of the training rows."""
    train = materialize(fold_column(inputs.train, folds))
    runs = [(name, k) for name in MODEL_ORDER for k in range(folds)]
    fitted = fit_many([(name, train.where(F.col("fold") != k)) for name, k in runs])
    per_fold = None
    for (name, k), model in zip(runs, fitted):
        auc = exact_roc_auc(score(name, model, train.where(F.col("fold") == k))).withColumn("fold", F.lit(k))
        per_fold = auc if per_fold is None else per_fold.unionByName(auc)
    return per_fold.groupBy("model").agg(
        F.avg("roc_auc").alias("cv_roc_auc"), F.stddev_pop("roc_auc").alias("cv_std")
    )


def _model_rank() -> Column:
    expr = None
    for i, name in enumerate(MODEL_ORDER):
        expr = F.when(F.col("model") == name, i) if expr is None else expr.when(F.col("model") == name, i)
    return expr


def best_model(aucs: DataFrame) -> DataFrame:
    """The model with the highest ``roc_auc``; ties go to the earlier model in ``MODEL_ORDER``."""
    return aucs.orderBy(F.col("roc_auc").desc_nulls_last(), _model_rank()).limit(1).select("model", "roc_auc")


def forest_importances(inputs: ModelInputs, forest=None) -> DataFrame:
    """Impurity importance of every input of the random forest, ranked, with a history flag.

    The importances are a vector of one number per feature position, held by
    the fitted model; they become a small DataFrame here.
    """
    forest = forest or fit(FOREST, inputs.train)
    values = forest.featureImportances.toArray().tolist()
    imp = inputs.frame.sparkSession.createDataFrame(list(enumerate(values)), "position int, importance double")
    imp = inputs.names.join(imp, "position")
    ranked = imp.orderBy(F.col("importance").desc(), "position").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("importance").desc(), "position")).cast("int")
    )
    return ranked.select("rank", "feature", "importance", uses_history("feature").alias("uses_history"))


def top_importances(importances: DataFrame, k: int = 15, head: int = 5) -> DataFrame:
    """The ``k`` most important features, marking the first ``head`` and whether any of them uses history."""
    top = importances.where(F.col("rank") <= k)
    in_head = F.col("rank") <= head
    flag = F.bool_or(in_head & F.col("uses_history")).over(Window.partitionBy())
    return top.select("*", in_head.alias("in_top5"), flag.alias("any_top5_history")).orderBy("rank")


def model_comparison(inputs: ModelInputs) -> tuple[DataFrame, DataFrame]:
    """The job's comparison table (one row per model) and the forest's importances."""
    preds = None
    forest = None
    for name, model in zip(MODEL_ORDER, fit_many([(name, inputs.train) for name in MODEL_ORDER])):
        if name == FOREST:
            forest = model
        p = score(name, model, inputs.test)
        preds = p if preds is None else preds.unionByName(p)
    preds = materialize(preds)
    metrics = confusion_metrics(preds).select("model", "accuracy", "precision", "recall", "f1")
    table = (
        metrics.join(exact_roc_auc(preds), "model")
        .join(cross_validated_auc(inputs), "model")
        .withColumn("_order", _model_rank())
        .orderBy("_order")
        .drop("_order")
    )
    return table, forest_importances(inputs, forest)


def upset_prediction_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run the whole upset job and write the comparison and the importances as CSV under ``out_dir``.

    No result of a match's own date is among its features.
    """
    table, importances = model_comparison(model_inputs(read_match_results(spark, data_dir), before_date=True))
    table = materialize(table)
    export_table(table, f"{out_dir}/model_comparison")
    export_table(importances, f"{out_dir}/feature_importance")
    export_table(top_importances(importances), f"{out_dir}/top_features")
    return table


def _inputs(spark: SparkSession, data_dir: str) -> ModelInputs:
    return model_inputs(read_match_results(spark, data_dir))


def model_auc_intervals(inputs: ModelInputs) -> DataFrame:
    """Whether one model, or the ranking gap alone, really beats another on the test seasons, or may do so by chance."""
    ratio_at = NUMERIC_FEATURES.index("rank_ratio")
    ranking = inputs.test.select(
        F.lit(RANKING).alias("model"), "match_id", (-vector_to_array("features")[ratio_at]).alias("probability"), "upset"
    )
    scores = materialize(all_test_predictions(inputs).drop("prediction").unionByName(ranking))
    return auc_difference_intervals(scores, [*MODEL_ORDER, RANKING])


def run_model_auc_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_auc_intervals(_inputs(spark, data_dir))


def run_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return test_predictions(_inputs(spark, data_dir), LOGISTIC)


def run_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return test_predictions(_inputs(spark, data_dir), FOREST)


def run_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    return test_predictions(_inputs(spark, data_dir), BOOSTING)


def run_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_metrics(all_test_predictions(_inputs(spark, data_dir)))


def run_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_roc_auc(all_test_predictions(_inputs(spark, data_dir)))


def run_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_curve_points(all_test_predictions(_inputs(spark, data_dir)))


def run_approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return binned_roc_auc(all_test_predictions(_inputs(spark, data_dir)))


def run_cross_validated_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_validated_auc(_inputs(spark, data_dir))


def run_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_model(exact_roc_auc(all_test_predictions(_inputs(spark, data_dir))))


def run_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return forest_importances(_inputs(spark, data_dir))


def run_top_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_importances(forest_importances(_inputs(spark, data_dir)))


def run_upset_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return upset_prediction_report(spark, data_dir, result_folder(spark, "upset-prediction"))
