"""No-show model: exact logistic optimum, tree laws, folds, weights and held-out accuracy.

The model rows are made up for the tests: a planted signal on age, lead time
and coverage, with some categorical noise.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenwise.operators import model as ML

GENDERS = ["F", "M", "O", "Unknown"]
ETHNICITIES = ["Asian", "Black", "Hispanic", "White"]
EDUCATION = ["Bachelor", "High School", "Some College"]
COVERAGE = ["Medicaid", "Private", "Self-Pay"]
FACILITIES = ["FQHC", "Hospital Outpatient"]
SPECIALTIES = ["Family Medicine", "OB/GYN"]


def _rows(n: int, seed: int):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        age = round(rng.uniform(21, 70), 1)
        lead = rng.randint(1, 90)
        cov = rng.choice(COVERAGE)
        eta = -1.2 + 0.04 * (40 - age) + 0.01 * lead + (0.9 if cov == "Self-Pay" else 0.0)
        y = int(rng.random() < 1 / (1 + math.exp(-eta)))
        out.append((i + 1, "No-Show" if y else "Completed", age, lead, rng.choice(GENDERS), rng.choice(ETHNICITIES),
                    rng.choice(EDUCATION), cov, rng.choice(FACILITIES), rng.choice(SPECIALTIES), y))
    return out


SCHEMA = ("appointment_id long, status string, age double, lead_time_days int, gender string, ethnicity string, "
          "education_level string, coverage_type string, facility_type string, specialty string, no_show int")


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(_rows(600, 11), SCHEMA).cache()


def _newton(X: np.ndarray, y: np.ndarray, w: np.ndarray, C: float = 1.0) -> np.ndarray:
    """Minimize ½‖β‖² + C Σ wᵢ logloss with an unpenalized intercept (last column of ones)."""
    Xa = np.hstack([X, np.ones((X.shape[0], 1))])
    beta = np.zeros(Xa.shape[1])
    pen = np.ones(Xa.shape[1])
    pen[-1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-Xa @ beta))
        grad = pen * beta + C * Xa.T @ (w * (p - y))
        hess = np.diag(pen) + C * (Xa * (w * p * (1 - p))[:, None]).T @ Xa
        step = np.linalg.solve(hess + 1e-12 * np.eye(len(beta)), grad)
        beta -= step
        if np.abs(step).max() < 1e-13:
            break
    return beta


def test_logistic_reaches_the_exact_optimum(spark, rows):
    fitted = ML.fit_logistic_model(rows)
    enc = fitted.encoding
    data = rows.collect()
    X = np.array([[
        (r["age"] - enc.means["age"]) / enc.sds["age"],
        (r["lead_time_days"] - enc.means["lead_time_days"]) / enc.sds["lead_time_days"],
        *[1.0 if r[c] == lvl else 0.0 for c in ML.CATEGORICAL_FEATURES for lvl in enc.levels[c]],
    ] for r in data])
    y = np.array([r["no_show"] for r in data], dtype=float)
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    beta = _newton(X, y, w)
    assert np.abs(fitted.model.coefficients - beta[:-1]).max() < 1e-8
    assert abs(fitted.model.intercept - beta[-1]) < 1e-8
    # Population deviation, and levels sorted by code point.
    ages = np.array([r["age"] for r in data])
    assert enc.sds["age"] == pytest.approx(ages.std(ddof=0))
    assert enc.levels["gender"] == sorted(GENDERS)


def test_coefficients_follow_feature_names(spark, rows):
    fitted = ML.fit_logistic_model(rows)
    coefs = ML.coefficients(spark, fitted)
    assert [r["feature"] for r in coefs.collect()] == fitted.encoding.feature_names
    top = ML.top_coefficients(coefs, 5).collect()
    mags = [r["abs_coef"] for r in top]
    assert mags == sorted(mags, reverse=True) and len(top) == 5
    names = {r["feature"]: r["display_name"] for r in ML.top_coefficients(coefs, None).collect()}
    assert names["age"] == "Patient Age" and names["gender_O"] == "Gender: O" and names["gender_F"] == "Gender: Female"


def test_folds_don_t_depend_on_further_columns(rows):
    with_status = {r["appointment_id"]: r["fold"] for r in ML.stratified_folds(rows.selectExpr("'x' as status", "*")).collect()}
    assert with_status == {r["appointment_id"]: r["fold"] for r in ML.stratified_folds(rows).collect()}


def test_probabilities_match_mllib(spark, rows):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector, vector_to_array

    fitted = ML.fit_logistic_model(rows)
    ours = {r["appointment_id"]: r["probability"] for r in fitted.transform(rows).collect()}
    weighted = ML.balanced_weights(rows).select(
        "appointment_id", F.col("no_show").alias("label"), "weight", array_to_vector(fitted.encoding.features()).alias("features")
    )
    # The same objective, divided by the sum of the weights.
    theirs = LogisticRegression(weightCol="weight", regParam=1 / 600, standardization=False, maxIter=1000, tol=1e-12).fit(weighted)
    for r in theirs.transform(weighted).select("appointment_id", vector_to_array("probability")[1].alias("p")).collect():
        assert ours[r["appointment_id"]] == pytest.approx(r["p"], abs=1e-5)


def test_models_fitted_together_equal_models_fitted_alone(rows):
    folded = ML.stratified_folds(rows.where("gender <> 'O' or appointment_id % 7 = 0"))
    trainings = ML.training_parts(folded, "fold", [[1, 2, 3, 4], [0, 2], range(5)])
    for training, together in zip(trainings, ML.fit_logistic_models(folded, "fold", trainings), strict=True):
        alone = ML.fit_logistic_model(folded.where(F.col("fold").isin(*training.parts)))
        mine, own = (dict(zip(m.encoding.feature_names, m.model.coefficients, strict=True)) for m in (together, alone))
        assert {name: mine[name] for name in own} == pytest.approx(own, abs=1e-8)
        assert not any(value for name, value in mine.items() if name not in own)
        assert together.encoding.sds == pytest.approx(alone.encoding.sds)


def test_tree_laws(spark, rows):
    scores = ML.tree_scores(rows, ML.fit_tree_model(rows)).join(rows.drop("no_show"), "appointment_id").collect()
    by_value: dict[float, int] = {}
    for r in scores:
        by_value[r["probability"]] = by_value.get(r["probability"], 0) + 1
    assert len(by_value) <= 16
    assert min(by_value.values()) >= 20
    # A leaf's probability is the share of no-shows among its rows, each class weighing half.
    missed = sum(r["no_show"] for r in scores)
    weight = {1: 1 / missed, 0: 1 / (len(scores) - missed)}
    for value in by_value:
        leaf = [r["no_show"] for r in scores if r["probability"] == value]
        assert value == pytest.approx(sum(leaf) * weight[1] / sum(weight[v] for v in leaf), abs=1e-9)
    feats: dict[tuple, set] = {}
    for r in scores:
        key = tuple(r[c] for c in (*ML.NUMERIC_FEATURES, *ML.CATEGORICAL_FEATURES))
        feats.setdefault(key, set()).add(r["probability"])
    assert all(len(v) == 1 for v in feats.values())


def test_balanced_weights_give_each_class_half(spark, rows):
    w = ML.balanced_weights(rows).groupBy("no_show").agg(F.sum("weight").alias("s")).collect()
    assert all(r["s"] == pytest.approx(600 / 2) for r in w)
    with pytest.raises(ValueError):
        ML.balanced_weights(rows.where(F.col("no_show") == 0))


def test_stratified_folds_are_balanced_and_independent_of_partitioning(spark, rows, monkeypatch):
    folds = ML.stratified_folds(rows).select("appointment_id", "no_show", "fold")
    sizes: dict[tuple[int, int], int] = {}
    for r in folds.collect():
        sizes[(r["no_show"], r["fold"])] = sizes.get((r["no_show"], r["fold"]), 0) + 1
    for label in (0, 1):
        per_fold = [sizes.get((label, f), 0) for f in range(5)]
        assert max(per_fold) - min(per_fold) <= 1
    monkeypatch.setattr(ML, "ROWS_PER_FOLD_BUCKET", 13)  # many hash buckets
    again = ML.stratified_folds(rows.repartition(7)).select("appointment_id", "no_show", "fold")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, folds.collect()))
    with pytest.raises(ValueError):
        ML.stratified_folds(rows.limit(3))


def test_cross_validation_beats_chance_on_the_planted_signal(spark, rows):
    cv = ML.cross_validated_auc(rows).collect()
    assert len(cv) == 10
    for model in ("logistic", "tree"):
        aucs = [r["auc"] for r in cv if r["model"] == model]
        assert all(0 <= a <= 1 for a in aucs) and sum(aucs) / len(aucs) > 0.6


def test_confusion_matrix_and_report(spark, rows):
    scored = ML.score_appointments(rows, ML.fit_logistic_model(rows))
    cm = {(r["label"], r["prediction"]): r["n"] for r in ML.confusion_matrix(scored).collect()}
    assert set(cm) == {(0, 0), (0, 1), (1, 0), (1, 1)} and sum(cm.values()) == 600
    report = {r["class"]: r for r in ML.classification_report(ML.confusion_matrix(scored)).collect()}
    tp, fp = cm[(1, 1)], cm[(0, 1)]
    assert report["1"]["precision"] == pytest.approx(tp / (tp + fp))
    assert report["accuracy"]["precision"] == pytest.approx((cm[(0, 0)] + tp) / 600)
    assert report["macro avg"]["support"] == 600
    zero = {r["class"]: r for r in ML.classification_report(ML.confusion_matrix(
        spark.createDataFrame([(0, 0), (1, 0)], "no_show int, prediction int"))).collect()}
    assert zero["1"]["precision"] == 0.0 and zero["1"]["f1"] == 0.0


def test_scoring_records_handles_nulls_and_unseen_levels(spark, rows):
    fitted = ML.fit_logistic_model(rows)
    records = spark.createDataFrame(
        [(1, "Scheduled", None, 10, "F", "White", "Bachelor", "Private", "FQHC", "OB/GYN", 0),
         (2, "Scheduled", 40.0, 10, "F", "White", "Bachelor", "Never Seen", "FQHC", "OB/GYN", 0),
         (3, "Scheduled", 40.0, 10, "F", "White", "Bachelor", "Private", "FQHC", "OB/GYN", 0)],
        SCHEMA,
    )
    got = {r["appointment_id"]: r for r in ML.score_records(records, fitted).collect()}
    assert got[1]["probability"] is None and got[1]["risk_tier"] is None
    p2 = got[2]["probability"]
    assert 0 < p2 < 1 and got[2]["show_probability"] == pytest.approx(1 - p2)
    coef = dict(zip(fitted.encoding.feature_names, fitted.model.coefficients))
    logit = math.log(got[3]["probability"] / (1 - got[3]["probability"]))
    assert logit - math.log(p2 / (1 - p2)) == pytest.approx(coef["coverage_type_Private"], abs=1e-9)


def test_standardize_and_one_hot_helpers_match_the_feature_vector(spark, rows):
    enc = ML.fit_encoding(rows)
    wide = ML.one_hot_encode(ML.standardize_numeric(rows, enc), enc)
    names = enc.feature_names
    first = wide.orderBy("appointment_id").select(*names).first()
    vec = ML.feature_matrix(rows.orderBy("appointment_id"), enc).first()["features"]
    assert list(first) == pytest.approx(vec)


def test_temporal_validation_trains_on_earlier_years_only(rows):
    dated = rows.withColumn("year", F.lit(2021) + F.pmod("appointment_id", F.lit(3)).cast("int"))
    found = ML.temporal_validation(dated).collect()
    sizes = {r["year"]: r["count"] for r in dated.groupBy("year").count().collect()}
    assert [(r["test_year"], r["n_train"], r["n_test"]) for r in found] == [
        (2022, sizes[2021], sizes[2022]), (2023, sizes[2021] + sizes[2022], sizes[2023])
    ]
    # What happens later doesn't change a year's result.
    again = ML.temporal_validation(dated.where("year < 2023")).first()
    assert again["auc"] == pytest.approx(found[0]["auc"]) and 0 < again["average_precision"] <= 1
    assert ML.temporal_validation(dated.where("year = 2021")).collect() == []


def _pooled(points):
    """The closest never falling values for ``(score, outcome)`` pairs: neighbours in the wrong order are pooled."""
    pools = []
    for score in sorted({s for s, _ in points}):
        own = [y for s, y in points if s == score]
        pools.append([[score], sum(own), len(own)])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            scores, total, n = pools.pop()
            pools[-1] = [pools[-1][0] + scores, pools[-1][1] + total, pools[-1][2] + n]
    return {score: total / n for scores, total, n in pools for score in scores}


def test_calibrated_probabilities_are_the_closest_rising_ones(spark, rows):
    few = rows.withColumns({"age": F.round("age", -1), "lead_time_days": F.lit(5)}).select(*rows.columns)  # many equal scores
    few = few.withColumns({c: F.lit("x") for c in ML.CATEGORICAL_FEATURES if c != "coverage_type"})
    for data in (rows, few):
        calibrated = ML.calibrate(data)
        found = calibrated.probability(calibrated.held_out).collect()
        expected = _pooled([(r["score"], r["no_show"]) for r in found])
        assert len(found) == 600 and {r["score"]: r["probability"] for r in found} == pytest.approx(expected, abs=1e-12)
        assert all(r["risk_tier"] == ("Low Risk" if r["probability"] < 0.1 else "Moderate Risk" if r["probability"] < 0.2 else "High Risk") for r in found)
    # The scores come from models that were fitted on the other folds.
    folded = ML.stratified_folds(rows)
    alone = ML.fit_logistic_model(folded.where("fold <> 2")).transform(folded.where("fold = 2"))
    scores = {r["appointment_id"]: r["score"] for r in ML.calibrate(rows).held_out.collect()}
    assert all(scores[r["appointment_id"]] == pytest.approx(r["probability"], abs=1e-8) for r in alone.collect())


def test_rows_are_dealt_by_key_before_they_are_encoded(rows, monkeypatch):
    plans, fit = [], ML.fit_together
    monkeypatch.setattr(ML, "fit_together", lambda design, *rest: plans.append(design._jdf.queryExecution().executedPlan().toString()) or fit(design, *rest))
    monkeypatch.setattr(ML, "ROWS_PER_FIT_PARTITION", 100)
    ML.fit_logistic_model(rows)
    assert "hashpartitioning(appointment_id" in plans[0] and "RoundRobin" not in plans[0]


def test_fits_read_few_values_per_row(rows, monkeypatch):
    designs, fit = [], ML.fit_together
    monkeypatch.setattr(ML, "fit_together", lambda design, *rest: designs.append(design.first()) or fit(design, *rest))
    encoding = ML.fit_logistic_model(rows).encoding
    assert len(designs[0]["numbers"]) == len(ML.NUMERIC_FEATURES) and len(designs[0]["places"]) == len(ML.CATEGORICAL_FEATURES)
    features = ML.tree_points(rows, encoding).first()["features"]
    assert len(features) == len(encoding.feature_names) and len(features.indices) <= 8  # the others are 0 and not kept


def test_folds_are_dealt_evenly_to_the_fits(rows, monkeypatch):
    monkeypatch.setattr(ML, "ROWS_PER_FIT_PARTITION", 50)
    folded = ML._dealt_folds(rows, 5, 42)
    sizes = [r["count"] for r in folded.groupBy(F.spark_partition_id()).count().collect()]
    folded.unpersist()
    assert sum(sizes) == 600 and max(sizes) < 100


def test_tree_scores_of_the_training_job_are_computed_once(rows):
    plan = ML.train_and_evaluate(rows).tree_scores._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" in plan and "UDF" not in plan
