"""Model jobs over a folder of extracts: what they write and load again."""

from __future__ import annotations

import pytest
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import functions as F

from screenwise.operators import model as ML
from screenwise.plans import model
from screenwise.sources import store


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_training_job_writes_models_that_scoring_loads(spark, folder, monkeypatch):
    metrics = model.train_and_evaluate(spark, folder).first()
    assert all(0.5 < metrics[name] <= 1 for name in ("lr_cv_auc_mean", "lr_auc", "dt_cv_auc_mean", "dt_auc"))
    base = model._model_dir(spark, folder)
    folds = store.read_latest(spark, f"{base}/cv_auc").collect()
    for name in ("logistic", "tree"):
        own = [r["auc"] for r in folds if r["model"] == name]
        assert len(own) == 5 and sum(own) / 5 == pytest.approx(metrics["lr_cv_auc_mean" if name == "logistic" else "dt_cv_auc_mean"])

    def not_again(*args, **kwargs):
        raise AssertionError("a stored model was fitted again")

    monkeypatch.setattr(ML, "fit_logistic_model", not_again)
    monkeypatch.setattr(ML, "fit_tree_model", not_again)
    scored = {r["appointment_id"]: r for r in model.score_appointments(spark, folder).collect()}
    written = store.read_latest(spark, f"{base}/scores").collect()
    assert len(written) and all(scored[r["appointment_id"]]["probability"] == pytest.approx(r["probability"], abs=1e-12) for r in written)
    leaves = {r["probability"] for r in model.fit_tree(spark, folder).collect()}
    assert leaves == {r["probability"] for r in store.read_latest(spark, f"{base}/tree_scores").collect()}

    # The histogram counts every scored visit with a status once, on one grid.
    bins = model.score_histogram_by_status(spark, folder).collect()
    by_status = {r["status"]: r["count"] for r in model.score_appointments(spark, folder).where("status is not null").groupBy("status").count().collect()}
    for status, n in by_status.items():
        own = [r for r in bins if r["status"] == status]
        assert sum(r["count"] for r in own) == n and all(1 <= r["bin"] <= 30 for r in own)
    assert len({(r["bin"], r["lo"], r["hi"]) for r in bins}) == len({r["bin"] for r in bins})

    # Visits still scheduled are scored by the same model; without age or lead time there is no score.
    waiting = model.score_scheduled_appointments(spark, folder).collect()
    known = [r for r in waiting if r["probability"] is not None]
    assert known and all(r["probability"] == pytest.approx(scored[r["appointment_id"]]["probability"], abs=1e-12) for r in known)
    assert {r["appointment_id"] for r in known} == {key for key, r in scored.items() if r["status"] == "Scheduled"}


def test_calibrated_risk_of_resolved_and_scheduled_visits(spark, folder):
    rows = model.calibrated_noshow_risk(spark, folder)
    assert rows.columns == ["appointment_id", "no_show", "score", "probability", "risk_tier"]
    resolved = model.model_table(spark, folder).where(F.col("status").isin("Completed", "No-Show"))
    assert rows.count() == resolved.count()
    pools = rows.groupBy("probability").agg(F.avg("no_show").alias("share"), F.min("score").alias("low"), F.max("score").alias("high")).orderBy("probability").collect()
    assert all(r["share"] == pytest.approx(r["probability"], abs=1e-12) for r in pools)
    assert all(a["high"] < b["low"] for a, b in zip(pools, pools[1:], strict=False))

    base = f"{model._model_dir(spark, folder)}/calibrated"
    version = store.latest_version(spark, f"{base}/calibration", marker="metadata/_SUCCESS")
    kept = IsotonicRegressionModel.load(store.version_path(f"{base}/calibration", version))
    waiting = store.read_latest(spark, f"{base}/scheduled").collect()
    assert waiting and all(r["probability"] == pytest.approx(kept.predict(r["score"])) and r["risk_tier"] for r in waiting)


def test_scheduled_visits_are_scored_without_joining_the_tables_again(spark, data_root, monkeypatch):
    folder, joined, build = f"{data_root}/sf0.001", [], model.M.build_master
    monkeypatch.setattr(model.M, "build_master", lambda *args, **kwargs: joined.append(1) or build(*args, **kwargs))
    assert model.score_scheduled_appointments(spark, folder).count() and len(joined) <= 1
    model.score_scheduled_appointments(spark, folder)
    assert len(joined) <= 1
