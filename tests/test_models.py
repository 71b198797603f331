"""Model inputs are exact; fitted models obey the laws of their outputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchstats.plans import features, models
from matchstats.sources.tables import read_match_results


@pytest.fixture(scope="module")
def upsets(spark, small_dir):
    return features.upset_features(read_match_results(spark, small_dir)).toPandas()


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return models.model_inputs(read_match_results(spark, small_dir))


def names_of(encoded):
    return [r["feature"] for r in encoded.names.orderBy("position").collect()]


def test_categories_may_have_any_number_of_values(spark, small_dir):
    rows = features.upset_features(read_match_results(spark, small_dir))
    many = rows.withColumn("tourney_level", F.format_string("L%03d", F.pmod("match_id", F.lit(100))))
    encoded = features.encode_features(many)
    train = {r[0] for r in many.where(F.col("year") < features.TEST_FROM_YEAR).select("tourney_level").distinct().collect()}
    assert len(train) > 64
    names = names_of(encoded)
    assert names[-len(train) + 1 :] == [f"tourney_level_{v}" for v in sorted(train)[1:]]
    for r in encoded.frame.join(many.select("match_id", "tourney_level"), "match_id").limit(50).collect():
        marked = {n for n, x in zip(names, r["features"]) if n.startswith("tourney_level_") and x}
        assert marked == {f"tourney_level_{r['tourney_level']}"} & set(names)


def test_encoding_and_scaling_match_numpy(spark, small_dir, upsets):
    enc = features.encode_features(features.upset_features(read_match_results(spark, small_dir)))
    scaled = features.standardize(enc).toPandas().sort_values("match_id")
    train = upsets[upsets["year"] < features.TEST_FROM_YEAR]
    expected_names = list(features.NUMERIC_FEATURES)
    for c in features.CATEGORICAL_FEATURES:
        expected_names += [f"{c}_{v}" for v in sorted(train[c].dropna().unique())[1:]]
    assert names_of(enc) == expected_names

    u = upsets.sort_values("match_id").reset_index(drop=True)
    cols = [u[c].astype(float).to_numpy() for c in features.NUMERIC_FEATURES]
    for name in expected_names[len(features.NUMERIC_FEATURES):]:
        c, v = ("surface", name[len("surface_"):]) if name.startswith("surface_") else ("tourney_level", name[len("tourney_level_"):])
        cols.append((u[c] == v).astype(float).to_numpy())
    x = np.column_stack(cols)
    is_train = (u["year"] < features.TEST_FROM_YEAR).to_numpy()
    mean, sd = x[is_train].mean(axis=0), x[is_train].std(axis=0)
    want = np.where(sd > 0, (x - mean) / np.where(sd > 0, sd, 1), x - mean)
    got_raw = np.vstack(scaled["features"].to_numpy())
    got = np.vstack(scaled["scaled"].to_numpy())
    assert np.allclose(got_raw, x)
    assert np.allclose(got, want, atol=1e-9)
    assert (scaled["split"] == np.where(is_train, "train", "test")).all()


def test_fold_blocks_are_stratified_and_even(inputs, upsets):
    folded = models.fold_column(inputs.train).select("match_id", "date", "upset", "fold").toPandas()
    for label, part in folded.groupby("upset"):
        part = part.sort_values(["date", "match_id"])
        sizes = part.groupby("fold").size()
        assert sorted(sizes.index) == [0, 1, 2, 3, 4]
        assert sizes.max() - sizes.min() <= 1
        assert list(part["fold"]) == sorted(part["fold"])


@pytest.mark.parametrize("name", models.MODEL_ORDER)
def test_model_laws(inputs, name):
    pred = models.test_predictions(inputs, name)
    assert pred.columns == models.PREDICTION_COLUMNS
    pdf = pred.toPandas()
    n_test = inputs.test.count()
    assert len(pdf) == n_test == pdf["match_id"].nunique()
    assert pdf["probability"].between(0, 1).all()
    assert ((pdf["probability"] >= 0.5).astype(int) == pdf["prediction"]).all()
    auc = models.exact_roc_auc(pred).first()["roc_auc"]
    assert auc > 0.5


def test_forest_remembers_where_rows_stand_and_stays_the_same(inputs):
    """The forest keeps each row's node between passes; walking the trees anew gives the same trees."""
    forest = models._estimator(models.FOREST, 1).setNumTrees(5)
    assert forest.getCacheNodeIds()
    assert forest.fit(inputs.train).toDebugString.split("\n")[1:] == forest.setCacheNodeIds(False).fit(inputs.train).toDebugString.split("\n")[1:]


def test_feature_importance_laws(inputs):
    imp = models.forest_importances(inputs).toPandas()
    assert list(imp["rank"]) == list(range(1, len(names_of(inputs)) + 1))
    assert set(imp["feature"]) == set(names_of(inputs))
    assert (imp["importance"] >= 0).all()
    assert imp["importance"].sum() == pytest.approx(1.0)
    assert imp.loc[imp["feature"] == "form_diff", "uses_history"].item()
    assert not imp.loc[imp["feature"] == "rank_diff", "uses_history"].item()


def test_top_importances(inputs):
    imp = models.forest_importances(inputs)
    top = models.top_importances(imp).toPandas()
    full = imp.toPandas().sort_values("rank")
    assert list(top["feature"]) == list(full["feature"][:15])
    assert list(top["in_top5"]) == [r <= 5 for r in top["rank"]]
    assert (top["any_top5_history"] == bool(full["uses_history"][:5].any())).all()


def test_best_model_tie_goes_to_first(spark):
    aucs = spark.createDataFrame(
        [("Gradient Boosting", 0.7), ("Random Forest", 0.7), ("Logistic Regression", 0.6)], "model string, roc_auc double"
    )
    assert models.best_model(aucs).first()["model"] == "Random Forest"


def test_base_rate_counts(spark, small_dir, upsets):
    row = features.upset_base_rate(features.upset_features(read_match_results(spark, small_dir))).first()
    assert row["n_train"] + row["n_test"] == len(upsets)
    assert row["upset_rate"] == pytest.approx(upsets["upset"].mean())


def test_concurrent_fits_equal_one_by_one(inputs):
    jobs = [(models.LOGISTIC, inputs.train), (models.FOREST, inputs.train)]
    together = models.fit_many(jobs, parallelism=2)
    one_by_one = models.fit_many(jobs, parallelism=1)
    for (name, _), a, b in zip(jobs, together, one_by_one):
        got = sorted(models.score(name, a, inputs.test).select("match_id", "probability").collect())
        want = sorted(models.score(name, b, inputs.test).select("match_id", "probability").collect())
        assert got == want, name
