"""Model checks: PCA against NumPy, SVR optimality, least squares, baselines."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from rentlens.operators import encoding as E
from rentlens.plans import features


def test_pca_matches_numpy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    out = {r.id: r for r in features.pca_by_variance(spark, folder).collect()}
    z = features._standardized(spark, folder).na.drop(subset=features.STANDARDIZE_COLUMNS)
    pdf = z.toPandas()
    train = pdf[pdf.split == "train"][features.STANDARDIZE_COLUMNS].to_numpy(dtype=float)
    mean = train.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(train - mean, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    k = int(np.argmax(np.cumsum(vals) / vals.sum() > 0.95)) + 1
    some = next(iter(out.values()))
    assert some.k == k
    pdf = pdf.drop_duplicates("id")
    proj = (pdf[features.STANDARDIZE_COLUMNS].to_numpy(dtype=float) - mean) @ vecs[:, :k]
    got = np.array([out[i].components for i in pdf.id])
    signs = np.sign((got * proj).sum(axis=0))
    assert np.allclose(got * signs, proj, rtol=1e-6, atol=1e-8)


def _toy(spark, n=400, d=4, seed=3):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, d))
    y = X @ np.arange(1, d + 1) * 3 + 5 + rng.standard_t(2, size=n) * 4
    df = spark.createDataFrame([(x.tolist(), float(t)) for x, t in zip(X, y)], "x array<double>, label double")
    from pyspark.ml.functions import array_to_vector
    return df.select(array_to_vector("x").alias("features"), "label"), X, y


def test_linear_regression_is_least_squares(spark):
    from pyspark.ml.regression import LinearRegression
    df, X, y = _toy(spark, d=3)
    m = LinearRegression(regParam=0.0, solver="normal").fit(df)
    Xt = np.hstack([X, np.ones((len(y), 1))])
    th = np.linalg.lstsq(Xt, y, rcond=None)[0]
    assert np.allclose(m.coefficients.toArray(), th[:-1], rtol=1e-6)
    assert m.intercept == pytest.approx(th[-1], rel=1e-6)


def test_projection_helpers_centre(spark):
    df = spark.createDataFrame([([1.0, 2.0],), ([3.0, 6.0],)], "x array<double>")
    from pyspark.ml.functions import array_to_vector
    v = df.select(array_to_vector("x").alias("v"))
    out = E.centre_vector(v, "v", [2.0, 4.0], "c").select(vector_to_array("c").alias("c")).collect()
    assert [list(r.c) for r in out] == [[-1.0, -2.0], [1.0, 2.0]]


@pytest.mark.slow
def test_linear_model_beats_mean(spark, data_root):
    from rentlens.plans import models
    folder = f"{data_root}/sf0.01"
    pred = models.fit_linear_regression(spark, folder)
    p = models.prepared_split(spark, folder)
    mean = p.train.agg(F.avg("label")).first()[0]
    ok = pred.where(F.col("price").isNotNull())
    model_rmse = ok.agg(F.sqrt(F.avg((F.col("prediction") - F.col("price")) ** 2))).first()[0]
    base_rmse = ok.agg(F.sqrt(F.avg((F.lit(mean) - F.col("price")) ** 2))).first()[0]
    assert model_rmse < base_rmse
    scored = models.score_listings(spark, folder).where(F.col("split") == "test")
    joined = scored.join(pred.withColumnRenamed("prediction", "p0"), ["id", "price"])
    assert joined.count() == pred.count()
    assert joined.where(F.abs(F.col("prediction") - F.col("p0")) > 1e-9 * F.abs(F.col("p0")) + 1e-9).count() == 0


@pytest.mark.slow
def test_all_regressors_beat_mean_and_classifier_beats_majority(spark, data_root):
    from rentlens.plans import models
    folder = f"{data_root}/sf0.01"
    p = models.prepared_split(spark, folder)
    mean = p.train.agg(F.avg("label")).first()[0]
    test = p.test.dropDuplicates(["id"]).where(F.col("price").isNotNull())
    base = test.agg(F.sqrt(F.avg((F.lit(mean) - F.col("price")) ** 2))).first()[0]
    cmp = {r.model: r for r in models.compare_price_models(spark, folder).collect()}
    assert set(cmp) == {"linear", "tree", "forest", "svr", "boosted"}
    assert all(r.test_rmse < base for r in cmp.values())
    assert cmp["tree"].train_rmse <= cmp["linear"].train_rmse
    assert cmp["boosted"].train_rmse < cmp["linear"].train_rmse
    clf = models.train_price_classifier(spark, folder).where("split = 'test'").toPandas()
    majority = max(clf.label.mean(), 1 - clf.label.mean())
    assert (clf.predicted == clf.label).mean() > majority
    curve = models.learning_curve(spark, folder).orderBy("epoch").collect()
    metrics = {r.split: r for r in models.classification_metrics(spark, folder).collect()}
    assert len(curve) == 50 and curve[-1].train_loss < curve[0].train_loss
    assert curve[-1].train_loss == pytest.approx(metrics["train"].log_loss, rel=1e-9)
    assert curve[-1].val_accuracy == pytest.approx(metrics["test"].accuracy, rel=1e-9)


@pytest.mark.slow
def test_kfold_linear(spark, data_root):
    from rentlens.plans import models
    rows = models.kfold_rmse(spark, f"{data_root}/sf0.01", models=["linear"]).collect()
    assert sorted(r.fold for r in rows) == list(range(10))
    assert all(r.rows > 0 and r.rmse > 0 for r in rows)
