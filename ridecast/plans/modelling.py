"""Model jobs: feature scaling and components, fits of the five model families, the final
model, its diagnostics, and forecasts for tables of requests.

Training rows come from the train/test split, stored once per input folder in
the shared work folder. Fitted models are saved under names built from family,
variant and feature set, and later jobs load them instead of refitting.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridecast import config
from ridecast.functions.units import floor_count
from ridecast.ml import linear
from ridecast.ml.binning import Binning
from ridecast.ml.learners import BoostSpec, ForestSpec, binned_rows, fit_forests
from ridecast.ml.metrics import extra_metrics, regression_metrics
from ridecast.ml.trees import TreeEnsemble, TreeParams
from ridecast.plans import requests as request_plans
from ridecast.plans import tables
from ridecast.plans.store import is_complete, save, save_once
from ridecast.session import work_path

FEATURE_SETS = {name: list(cols) for name, cols in config.FEATURE_SETS.items()}
WEATHER = list(config.WEATHER_FEATURES)
LABEL = config.LABEL

# Base models of each family (the untuned variant).
BASE_FOREST = ForestSpec(TreeParams("poisson", 10, 14, 7), trees=70, bootstrap=True, max_features=None)
BASE_TREE = ForestSpec(TreeParams("poisson", None, 2, 1), trees=1, bootstrap=False, max_features=None)
BASE_GRADIENT_BOOSTING = BoostSpec(rounds=100, rate=0.1, max_depth=3, l2=0.0, min_split=2, min_leaf=1)
BASE_REGULARIZED_BOOSTING = BoostSpec(rounds=100, rate=0.3, max_depth=6, l2=1.0, min_split=2, min_leaf=1)
BASE_SPECS = {
    "tree": BASE_TREE, "forest": BASE_FOREST, "gradient_boosting": BASE_GRADIENT_BOOSTING, "regularized_boosting": BASE_REGULARIZED_BOOSTING,
}
BASE_ELASTIC_NET = {"alpha": 1.0, "l1_ratio": 0.5, "components": None}
# The chosen model: 50 Poisson trees, depth 100, sqrt features per split, split 14, leaf 7.
FINAL_FOREST = ForestSpec(TreeParams("poisson", 100, 14, 7), trees=50, bootstrap=True, max_features="sqrt")


# ---------------------------------------------------------------- inputs


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train/test split of ``data_dir``, built and stored once."""
    path = work_path(spark, data_dir, "model_rows", "train_test_split", tables=config.MODEL_TABLES)
    return save_once(lambda: tables.build_train_test_split(spark, data_dir), spark, path)


def model_path(spark: SparkSession, data_dir: str, family: str, variant: str, feature_set: str) -> str:
    """Where a model is saved: one name from family, variant and feature set."""
    return work_path(spark, data_dir, "models", f"{family}__{variant}__{feature_set}", tables=config.MODEL_TABLES)


def _binned(split: DataFrame) -> tuple[Binning, DataFrame]:
    train = split.filter(F.col("split") == "train")
    binning = Binning.fit(train, WEATHER)
    return binning, binned_rows(train, binning, LABEL)


def _save_ensembles(spark, data_dir, family, variant, models: dict[str, TreeEnsemble]) -> None:
    for fs, model in models.items():
        model.save(spark, model_path(spark, data_dir, family, variant, fs))


def _load_ensembles(spark, data_dir, family, variant) -> dict[str, TreeEnsemble] | None:
    paths = {fs: model_path(spark, data_dir, family, variant, fs) for fs in FEATURE_SETS}
    if all(is_complete(spark, f"{p}/nodes") for p in paths.values()):
        return {fs: TreeEnsemble.load(spark, p) for fs, p in paths.items()}
    return None


def base_tree_models(spark: SparkSession, data_dir: str, family: str) -> dict[str, TreeEnsemble]:
    """Base models of a tree family for both feature sets: loaded when saved, else fitted and saved."""
    loaded = _load_ensembles(spark, data_dir, family, "base")
    if loaded is not None:
        return loaded
    split = model_rows(spark, data_dir)
    binning, rows = _binned(split)
    models = fit_forests(spark, rows, binning, FEATURE_SETS, BASE_SPECS[family], seed=config.SEED)
    _save_ensembles(spark, data_dir, family, "base", models)
    return models


def final_model(spark: SparkSession, data_dir: str, refit: bool = False) -> TreeEnsemble:
    """The chosen Poisson forest refitted on train and test rows with weather; saved once."""
    path = model_path(spark, data_dir, "final", "final", "weather")
    if not refit and is_complete(spark, f"{path}/nodes"):
        return TreeEnsemble.load(spark, path)
    split = model_rows(spark, data_dir)
    binning = Binning.fit(split, WEATHER)
    rows = binned_rows(split, binning, LABEL)
    model = fit_forests(spark, rows, binning, {"weather": WEATHER}, FINAL_FOREST, seed=config.SEED)["weather"]
    model.save(spark, path)
    return TreeEnsemble.load(spark, path)


def score(model, df: DataFrame, output: str = "predicted") -> DataFrame:
    """Rows of ``df`` with the model's floored prediction; every row keeps its own prediction."""
    if isinstance(model, PipelineModel):
        raw = model.transform(df)
    else:
        raw = model.transform(df, "prediction")
    return raw.withColumn(output, floor_count("prediction")).drop("prediction")


def _metrics_by_split(scored: DataFrame) -> DataFrame:
    return regression_metrics(scored, ["split"]).select(
        "split", F.col("rows").cast("bigint"), "rmse", "mae", "explained_variance", "r2"
    )


def _fit_report(spark: SparkSession, data_dir: str, models: dict) -> DataFrame:
    split = model_rows(spark, data_dir)
    parts = []
    for fs, model in models.items():
        m = _metrics_by_split(score(model, split)).withColumn("feature_set", F.lit(fs))
        parts.append(m)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feature_set", "split", "rows", "rmse", "mae", "explained_variance", "r2")


# ---------------------------------------------------------------- linear models


def _train_moments(split: DataFrame, features: list[str]) -> linear.Moments:
    train = split.filter(F.col("split") == "train")
    shift_row = train.agg(*[F.avg(f).alias(f) for f in features], F.avg(LABEL).alias("_y")).first()
    shift = np.array([shift_row[f] for f in features], float)
    return linear.moments(train, features, LABEL, shift=shift, yshift=float(shift_row["_y"]))[None]


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation (1 when 0) of each weather feature over training rows."""
    train = model_rows(spark, data_dir).filter(F.col("split") == "train")
    one = train.agg(
        *[F.struct(F.lit(f).alias("feature"), F.avg(F.col(f).cast("double")).alias("mean"),
                   F.stddev_pop(F.col(f).cast("double")).alias("_sd")).alias(f) for f in WEATHER]
    )
    return one.select(F.inline(F.array(*[F.col(f) for f in WEATHER]))).select(
        "feature", "mean", F.when(F.col("_sd") > 0, F.col("_sd")).otherwise(F.lit(1.0)).alias("scale")
    )


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal components of the standardised training features with explained-variance ratios."""
    m = _train_moments(model_rows(spark, data_dir), WEATHER)
    vecs, vals = linear.principal_components(m)
    ratio = vals / vals.sum() if vals.sum() > 0 else vals
    rows = [
        (j + 1, f, float(vecs[i, j]), float(ratio[j])) for j in range(len(WEATHER)) for i, f in enumerate(WEATHER)
    ]
    return spark.createDataFrame(rows, "component int, feature string, loading double, explained_variance_ratio double")


def elastic_net(spark: SparkSession, data_dir: str, feature_set: str, alpha: float = 1.0, l1_ratio: float = 0.5,
                components: int | None = None) -> linear.LinearFit:
    return linear.fit_elastic_net(
        _train_moments(model_rows(spark, data_dir), FEATURE_SETS[feature_set]), FEATURE_SETS[feature_set],
        alpha, l1_ratio, components,
    )


def elastic_net_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the base elastic net on all principal components, with its intercept."""
    fit = elastic_net(spark, data_dir, "weather", **{k: v for k, v in BASE_ELASTIC_NET.items()})
    rows = [(j + 1, float(c), float(fit.intercept)) for j, c in enumerate(fit.coef)]
    return spark.createDataFrame(rows, "component int, coefficient double, intercept double")


def fit_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the base elastic net with and without weather, save both, and report metrics per split."""
    models = {}
    for fs in FEATURE_SETS:
        fit = elastic_net(spark, data_dir, fs, **BASE_ELASTIC_NET)
        pipe = fit.pipeline()
        pipe.write().overwrite().save(model_path(spark, data_dir, "elastic_net", "base", fs))
        models[fs] = pipe
    return _fit_report(spark, data_dir, models)


# ---------------------------------------------------------------- tree families


def fit_poisson_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a single Poisson-deviance tree without depth limit per feature set; report metrics."""
    return _fit_report(spark, data_dir, base_tree_models(spark, data_dir, "tree"))


def fit_poisson_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the base bagged Poisson forest (70 trees, depth 10, leaf 7) per feature set; report metrics."""
    return _fit_report(spark, data_dir, base_tree_models(spark, data_dir, "forest"))


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit base squared-error gradient boosting (100 rounds, rate 0.1, depth 3) per feature set."""
    return _fit_report(spark, data_dir, base_tree_models(spark, data_dir, "gradient_boosting"))


def fit_regularized_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit base second-order boosting (100 rounds, rate 0.3, depth 6, L2 1) per feature set."""
    return _fit_report(spark, data_dir, base_tree_models(spark, data_dir, "regularized_boosting"))


# ---------------------------------------------------------------- the final model


def fit_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the chosen forest on all split rows, save it, and report in-sample metrics."""
    model = final_model(spark, data_dir, refit=True)
    scored = score(model, model_rows(spark, data_dir))
    return regression_metrics(scored).select(
        F.col("rows").cast("bigint"), "rmse", "mae", "explained_variance", "r2"
    )


def _final_scored(spark: SparkSession, data_dir: str, split_name: str | None = None) -> DataFrame:
    rows = model_rows(spark, data_dir)
    if split_name:
        rows = rows.filter(F.col("split") == split_name)
    return score(final_model(spark, data_dir), rows)


def score_feature_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every split row with its keys, label and the final model's floored prediction; written."""
    scored = _final_scored(spark, data_dir).select(
        "stop_id", "date", "line", "service", "direction", "sequence", "split", "boardings", "predicted"
    )
    return save(scored, output or work_path(spark, data_dir, "tables", "scored_feature_table"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the final model's total split gain per feature, largest first."""
    imp = final_model(spark, data_dir).feature_importances()
    imp = imp.sort_values(["importance", "feature"], ascending=[False, True]).reset_index(drop=True)
    imp["rank"] = np.arange(1, len(imp) + 1, dtype=np.int32)
    return spark.createDataFrame(imp[["feature", "importance", "rank"]], "feature string, importance double, rank int")


def residual_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows counted per (actual, predicted) with the residual."""
    scored = _final_scored(spark, data_dir, "test")
    return scored.groupBy(F.col("boardings").alias("actual"), "predicted").agg(
        F.count(F.lit(1)).alias("rows")
    ).select("actual", "predicted", (F.col("actual") - F.col("predicted")).alias("residual"), "rows")


def daily_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean actual and predicted boardings per test day."""
    scored = _final_scored(spark, data_dir, "test")
    return scored.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("boardings").alias("actual_mean"),
        F.avg("predicted").alias("predicted_mean"),
    )


def extra_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max error, squared log error, median absolute error, deviances and percentage error on test rows."""
    return extra_metrics(_final_scored(spark, data_dir, "test"))


def tree_node_table(spark: SparkSession, data_dir: str, max_depth: int = 4, picks: int = 3) -> DataFrame:
    """Top levels of trees i * n // 3 (i = 0, 1, 2) of the final model, with heap-numbered nodes."""
    model = final_model(spark, data_dir)
    nodes = model.nodes.where(F.col("tree").isin([i * model.trees // picks for i in range(picks)]))
    split = F.col("feature") >= 0
    shown = nodes.select(
        "tree", "node", "left", "right", "depth", "n", "value", F.when(split, F.get(F.lit(model.features), "feature")).alias("feature"),
        F.when(split, F.col("threshold")).alias("threshold"),
    )
    level = shown.where("node = 0").withColumns({"node_id": F.lit(0).cast("long"), "row_share": F.lit(1.0), "root_n": F.greatest("n", F.lit(1.0))})
    levels = [level]
    for depth in range(1, max_depth + 1):
        sides = F.array(F.struct(F.col("left").alias("node"), F.lit(1).alias("side")), F.struct(F.col("right").alias("node"), F.lit(2).alias("side")))
        below = level.where("feature is not null").select("tree", "node_id", "root_n", F.inline(sides))
        level = shown.where(F.col("depth") == depth).join(below, ["tree", "node"])
        level = level.withColumns({"node_id": 2 * F.col("node_id") + F.col("side"), "row_share": F.col("n") / F.col("root_n")})
        levels.append(level)
    columns = ["tree", "node_id", "depth", "feature", "threshold", "row_share", "value"]
    out = levels[0].select(columns)
    for level in levels[1:]:
        out = out.unionByName(level.select(columns))
    return out


# ---------------------------------------------------------------- forecasts


def forecast(model, expanded: DataFrame) -> DataFrame:
    """Floor each route position's prediction, average per stop name and route, floor again."""
    scored = score(model, expanded)
    return scored.groupBy("request_id", "date", "stop_name", "line", "service", "direction").agg(
        F.floor(F.avg("predicted")).cast("bigint").alias("boardings")
    )


def forecast_boardings(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Forecast boardings for every request with weather, per stop name and route; written."""
    expanded = request_plans.expand_requests(spark, data_dir).dropna(subset=["tmax", "tmin", "prcp"])
    result = forecast(final_model(spark, data_dir), expanded)
    return save(result, output or work_path(spark, data_dir, "tables", "forecast_boardings"))


def forecast_boardings_without_weather(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One floored prediction per request and route position from the no-weather boosting model; written."""
    model = base_tree_models(spark, data_dir, "regularized_boosting")["no_weather"]
    expanded = request_plans.build_expanded(spark, data_dir, one_place=True)[2]
    scored = score(model, expanded).select(
        "request_id", "date", "stop_name", "stop_id", "line", "service", "direction", "sequence",
        F.col("predicted").alias("boardings"),
    )
    return save(scored, output or work_path(spark, data_dir, "tables", "forecast_boardings_without_weather"))


# ---------------------------------------------------------------- folds


def assign_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Contiguous date-block folds over the distinct training dates (earlier folds take the extra date).

    The window runs over distinct dates only, at most one row per calendar day.
    """
    dates = model_rows(spark, data_dir).filter(F.col("split") == "train").select("date").distinct()
    return dates.select("date", (F.ntile(k).over(Window.orderBy("date")) - 1).alias("fold"))


