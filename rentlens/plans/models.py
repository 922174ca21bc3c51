"""Price model jobs: recipe, five regressors, scoring, validation, classifier.

The export is split by the seeded md5 bucket of the id; the recipe and every
model learn from training rows only and test rows are only transformed.
Within one session the prepared split of a data folder is built once and
shared by the jobs that need it.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions.listing import hash_bucket
from rentlens.models import training as T
from rentlens.models.recipe import FittedRecipe
from rentlens.operators import cleaning as C
from rentlens.operators.encoding import split_assignment
from rentlens.operators.history import dedupe_listing_days
from rentlens.operators.staging import clean_listing_rows
from rentlens.schema import EXPORT_DATE_COLUMNS
from rentlens.session import lake_dir, written
from rentlens.sources.layers import latest_snapshot, path_exists
from rentlens.sources.tables import amenity_aliases, exports, snapshots


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_assignment(exports(spark, data_dir), "id", seed=0)


def prepared_split(spark: SparkSession, data_dir: str) -> T.Prepared:
    df = _split(spark, data_dir)
    train = df.where(F.col("split") == "train").drop("bucket", "split")
    test = df.where(F.col("split") == "test").drop("bucket", "split")
    return T.prepare(train, test, amenity_aliases(spark, data_dir))


def _per_id(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["id"])


def prepare_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready rows: id, split, raw price, label and principal components."""
    p = prepared_split(spark, data_dir)
    def side(df, name):
        return _per_id(df).select("id", F.lit(name).alias("split"), F.col("price").cast("int").alias("price"),
                                  "label", T.vector_to_array(F.col("features")).alias("features"))
    return side(p.train, "train").unionByName(side(p.test, "test"))


def _test_predictions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    p = prepared_split(spark, data_dir)
    model = T.fit_model(name, p.train)
    if name == "linear":
        _save_linear(spark, data_dir, p.recipe, model)
    pred = T.predict(model, _per_id(p.test))
    return pred.select("id", F.col("price").cast("int").alias("price"), F.col("prediction").cast("double"))


def fit_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares with intercept; test predictions. Saves recipe and model."""
    return _test_predictions(spark, data_dir, "linear")


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """One regression tree grown to depth 30 at most; test predictions."""
    return _test_predictions(spark, data_dir, "tree")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 bootstrapped trees over all features; test predictions."""
    return _test_predictions(spark, data_dir, "forest")


def fit_linear_svr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVR (C = 1, epsilon = 0.1); test predictions."""
    return _test_predictions(spark, data_dir, "svr")


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 rounds of depth-6 boosted trees, rate 0.3; test predictions."""
    return _test_predictions(spark, data_dir, "boosted")


def _model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the linear price model of these exports belongs; new rows get a new place."""
    rows = exports(spark, data_dir)
    state = rows.agg(F.count("*"), F.bit_xor(F.xxhash64(*rows.columns)), F.sum(F.hash(*rows.columns))).first()
    tag = hashlib.sha1(repr((data_dir.rstrip("/"), *state)).encode()).hexdigest()[:12]
    return f"{lake_dir(spark)}/models/price-linear-{tag}"


def _save_linear(spark: SparkSession, data_dir: str, recipe: FittedRecipe, model) -> None:
    PipelineModel([*recipe.stages(), model]).write().overwrite().save(_model_path(spark, data_dir))


def saved_price_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved recipe and linear model; if there is none yet, the linear job makes it."""
    path = _model_path(spark, data_dir)
    if not path_exists(spark, f"{path}/metadata"):
        fit_linear_regression(spark, data_dir).count()
    return PipelineModel.load(path)


def score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every listing with the saved recipe and linear model; write the table."""
    model = saved_price_model(spark, data_dir)
    listings = _split(spark, data_dir)
    scored = _per_id(model.transform(listings)).select("id", F.col("price").cast("int").alias("price"), "prediction")
    return written(listings.select("id", "split").distinct().join(scored, "id")
                   .select("id", "split", "price", "prediction"), "listing-scores")


def as_export_rows(cleaned: DataFrame) -> DataFrame:
    """Cleaned snapshot rows in the form of the listing export, which the recipe reads."""
    dates = {name: F.date_format(name, "yyyy-MM-dd") for name in EXPORT_DATE_COLUMNS}
    return cleaned.withColumns({**dates, "processed_date": F.date_format("snapshot_date", "yyyy-MM-dd")})


def score_newest_snapshot(spark: SparkSession, data_dir: str, as_of: str = "2026-04-30") -> DataFrame:
    """Predicted price of each listing in the newest snapshot on or before ``as_of``.

    The saved price model is loaded and nothing is fitted on the snapshot.
    Each listing counts with its latest scrape, cleaned as for staging. The
    predictions are written as a table of their own.
    """
    model = saved_price_model(spark, data_dir)
    newest = dedupe_listing_days(latest_snapshot(snapshots(spark, data_dir), as_of))
    scored = model.transform(as_export_rows(clean_listing_rows(newest)))
    return written(scored.select("id", F.col("price").cast("int").alias("price"), "prediction"), "snapshot-scores")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE and MAE of the linear model's scores, per split."""
    scores = score_listings(spark, data_dir)
    ok = scores.where(F.col("price").isNotNull() & F.col("prediction").isNotNull())
    err = F.col("prediction") - F.col("price")
    return ok.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.avg(err * err).alias("mse"),
                                   F.avg(F.abs(err)).alias("mae")).select(
        "split", "rows", "mse", F.sqrt("mse").alias("rmse"), "mae")


def kfold_rmse(spark: SparkSession, data_dir: str, folds: int = 10, models: list[str] | None = None) -> DataFrame:
    """RMSE of each regressor on each of ten hash folds of the training split.

    For fold f the recipe and the models are fitted on the training rows
    outside f; the rows of f are scored with their prices cleaned as in
    training. Folds run concurrently from separate driver threads.
    """
    df = _split(spark, data_dir).where(F.col("split") == "train").drop("bucket", "split")
    df = df.withColumn("_fold", hash_bucket("id", 1, folds))
    aliases = amenity_aliases(spark, data_dir)
    names = models or T.MODEL_NAMES

    def one_fold(f: int):
        fit_rows = df.where(F.col("_fold") != f).drop("_fold")
        held = df.where(F.col("_fold") == f).drop("_fold")
        p = T.prepare(fit_rows, held, aliases, clean_test_label=True)
        scored_rows = _per_id(p.test)
        out = []
        for name in names:
            model = T.fit_model(name, p.train)
            r = T.rmse(T.predict(model, scored_rows)).first()
            out.append((name, f, int(r["rows"]), r["rmse"]))
        return out

    scores = [r for fold_rows in T.in_parallel(one_fold, range(folds), threads=folds) for r in fold_rows]
    return spark.createDataFrame(scores, "model string, fold int, rows bigint, rmse double")


def cv_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of each regressor's fold RMSEs."""
    k = kfold_rmse(spark, data_dir)
    return k.groupBy("model").agg(F.count(F.lit(1)).cast("int").alias("folds"),
                                  F.avg("rmse").alias("mean_rmse"), F.stddev_pop("rmse").alias("std_rmse"))


def compare_price_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test RMSE of all five regressors on one fitted recipe."""
    p = prepared_split(spark, data_dir)
    train_ids, test_ids = _per_id(p.train), _per_id(p.test)

    def one(name: str):
        model = T.fit_model(name, p.train)
        tr = T.rmse(T.predict(model, train_ids)).first()
        te = T.rmse(T.predict(model, test_ids)).first()
        return (name, int(tr["rows"]), int(te["rows"]), tr["rmse"], te["rmse"])

    rows = T.in_parallel(one, T.MODEL_NAMES, threads=len(T.MODEL_NAMES))
    return spark.createDataFrame(
        rows, "model string, train_rows bigint, test_rows bigint, train_rmse double, test_rmse double")


def _classifier_inputs(spark: SparkSession, data_dir: str):
    p = prepared_split(spark, data_dir)
    raw = _split(spark, data_dir)
    median = C.medians(raw.where(F.col("split") == "train"), ["price"])["price"]
    label = F.when(F.col("price").isNull(), F.lit(None)).when(F.col("price") > F.lit(median), 1).otherwise(0)
    train = p.train.withColumn("label", label.cast("double"))
    test = p.test.withColumn("label", label.cast("double"))
    width = len(train.select("features").first()["features"])
    return train, test, width


def _epoch_models(spark: SparkSession, data_dir: str):
    train, test, width = _classifier_inputs(spark, data_dir)
    models = T.train_mlp_epochs(train.where(F.col("label").isNotNull()), width, epochs=50)
    return train, test, models


def train_price_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network predicting whether a price is above the training median.

    Listings without a price are scored too; their label is null.
    """
    train, test, models = _epoch_models(spark, data_dir)
    final = models[-1]
    sides = []
    for name, df in (("train", train), ("test", test)):
        scored = T.probability_of_one(final, _per_id(df))
        sides.append(scored.select("id", F.lit(name).alias("split"), F.col("label").cast("int").alias("label"),
                                   "probability", "predicted"))
    return sides[0].unionByName(sides[1])


def _classification_metrics(rows: DataFrame, by: list[str]) -> DataFrame:
    p = F.least(F.greatest(F.col("probability"), F.lit(1e-7)), F.lit(1 - 1e-7))
    y = F.col("label").cast("double")
    ok = rows.where(F.col("label").isNotNull())
    return ok.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(-(y * F.ln(p) + (1 - y) * F.ln(1 - p))).alias("log_loss"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and log loss of the classifier, per split."""
    return _classification_metrics(train_price_classifier(spark, data_dir), ["split"])


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss and accuracy on both splits after each of the 50 epochs.

    Each split is read once: all 50 networks score a row together.
    """
    train, test, models = _epoch_models(spark, data_dir)
    sides = [T.probabilities_by_epoch(models, _per_id(df).where(F.col("label").isNotNull()))
             .withColumn("side", F.lit(name)) for name, df in (("train", train), ("val", test))]
    m = _classification_metrics(sides[0].unionByName(sides[1]), ["epoch", "side"])
    wide = m.groupBy("epoch").pivot("side", ["train", "val"]).agg(F.first("log_loss").alias("loss"),
                                                                 F.first("accuracy").alias("acc"))
    return wide.select(F.col("epoch").cast("int"), F.col("train_loss"), F.col("val_loss"),
                       F.col("train_acc").alias("train_accuracy"), F.col("val_acc").alias("val_accuracy")
                       ).orderBy("epoch")


