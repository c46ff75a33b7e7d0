"""Per-series model selection and permutation feature importance."""

from collections.abc import Mapping

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GeneralizedLinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    get,
    inline,
    isnotnull,
    lead,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from loadloom.forecasting.day_ahead import (
    RIDGE_PENALTY,
    Forecaster,
    predict,
    split_examples,
    train,
    build_training_set,
)
from loadloom.forecasting.examples import (
    FEATURE_GROUPS,
    decode,
    encode,
    build_examples_and_cutoffs,
)
from loadloom.forecasting.fitting import EDGE_ROWS, can_fit_together, fit_estimators
from loadloom.functions.clock import WEEK_HOURS, floor_div
from loadloom.operators.hourly import HOUR, LOAD
from loadloom.operators.lookup import LookupTable
from loadloom.series import CODE_COL
from loadloom.session import materialize

# Cumulative percentages of the examples at which the training and validation sets end. The rest is the test set.
SPLIT_PERCENTS = (60, 80)
# MLlib's trees cache their examples, which takes over 1 GB at this size. Larger searches use `fit_estimators`.
MAX_CACHED_EXAMPLES = 4_000_000

# Features are permuted within a series, in time buckets of this many hours.
_SHUFFLE_HOURS = 52 * WEEK_HOURS
# Baseline forecasters that need no training, mapped to the columns that hold their forecasts.
_BASELINE_COLUMNS = {
    "same_hour_yesterday": "lag_24h",
    "same_hour_last_week": "lag_168h",
    "median_of_guesses": "typical",
}


def default_candidates() -> dict[str, Estimator]:
    return {
        "ridge_light": GeneralizedLinearRegression(regParam=RIDGE_PENALTY),
        "ridge_heavy": GeneralizedLinearRegression(regParam=0.4),
        "tree_depth_8": DecisionTreeRegressor(
            maxDepth=8, minInstancesPerNode=50, seed=0
        ),
        "forest_depth_6": RandomForestRegressor(
            numTrees=10, maxDepth=6, minInstancesPerNode=20, seed=0
        ),
    }


def search_models(
    hourly_df: DataFrame, folder: str, candidates: Mapping[str, Estimator] | None = None
) -> DataFrame:
    """Select each series' day-ahead forecaster by its MAE on a validation period that follows all training data.

    A series without validation data falls back to the best forecaster overall. ``test_mae`` comes from a
    later test period, so it is free of selection bias. The selected models are then refitted on all examples
    and saved by name in the new ``folder``, alongside the ``choices`` table, for ``load_selected_forecasters``.
    """
    examples_df, (train_end, validation_end) = build_examples_and_cutoffs(
        hourly_df, *SPLIT_PERCENTS
    )
    is_train = col(HOUR) <= train_end
    total_count, train_count = examples_df.agg(count("*"), count_if(is_train)).first()
    is_large = total_count > MAX_CACHED_EXAMPLES
    scored_df = encode(examples_df.filter(col(HOUR) > train_end))
    forecasts = {name: col(column) for name, column in _BASELINE_COLUMNS.items()}
    candidates = candidates or default_candidates()
    for name, model in _fit_candidates(
        candidates, examples_df.filter(is_train), train_count, is_large
    ).items():
        scored_df = model.transform(scored_df).withColumnRenamed("prediction", name)
        forecasts[name] = decode(col(name))

    def mae(forecast: Column, condition: Column) -> Column:
        return avg(when(condition, F.abs(forecast - col(LOAD))))

    is_validation = col(HOUR) <= validation_end
    scores = [
        struct(
            mae(forecast, is_validation).alias("validation_mae"),
            lit(name).alias("model"),
            mae(forecast, ~is_validation).alias("test_mae"),
        )
        for name, forecast in forecasts.items()
    ]
    series_scores_df = scored_df.groupBy(CODE_COL).agg(
        array(*scores).alias("scores"),
        count_if(is_validation).alias("validation_hours"),
        count_if(~is_validation).alias("test_hours"),
        mae(col("lag_24h"), ~is_validation).alias("baseline_test_mae"),
    )
    series_scores_df = materialize(
        hourly_df.select(CODE_COL).distinct().join(series_scores_df, CODE_COL, "left")
    )
    choices = _select_best_models(
        series_scores_df.fillna(0, ["validation_hours", "test_hours"])
    )
    selected_estimators = {
        name: candidates[name] for name in _selected_trained_models(choices)
    }
    for name, model in _fit_candidates(
        selected_estimators, examples_df, total_count, is_large
    ).items():
        PipelineModel([model]).save(f"{folder}/{name}")
    choices.write.parquet(f"{folder}/choices")
    return hourly_df.sparkSession.read.parquet(f"{folder}/choices")


def load_selected_forecasters(spark: SparkSession, folder: str) -> Forecaster:
    """Load the per-series models saved by ``search_models``. Unseen series use the ``median_of_guesses`` baseline."""
    choices = LookupTable(
        spark.read.parquet(f"{folder}/choices").select(CODE_COL, "model"), [CODE_COL]
    )
    models = {
        name: PipelineModel.load(f"{folder}/{name}")
        for name in _selected_trained_models(choices.table)
    }

    def forecast(df: DataFrame) -> DataFrame:
        df = encode(choices.join(df, "left"))
        forecasts = {name: col(column) for name, column in _BASELINE_COLUMNS.items()}
        for name, model in models.items():
            df, forecasts[name] = model.transform(df).withColumnRenamed(
                "prediction", name
            ), decode(col(name))
        model_cases = [
            when(col("model") == name, prediction)
            for name, prediction in forecasts.items()
        ]
        return df.withColumn("predicted", coalesce(*model_cases, "typical"))

    return forecast


def _fit_candidates(
    estimators: Mapping[str, Estimator],
    examples_df: DataFrame,
    size: int,
    is_large: bool,
) -> dict[str, Transformer]:
    """Fit each estimator on all of ``examples_df``, whose row count is ``size``."""
    joint_estimators = {
        name: estimator
        for name, estimator in estimators.items()
        if is_large and can_fit_together(estimator)
    }
    training_df, sample_df = build_training_set(examples_df), examples_df.sample(
        EDGE_ROWS / max(size, EDGE_ROWS), seed=0
    )
    models = fit_estimators(
        joint_estimators, training_df, build_training_set(sample_df)
    )
    if len(joint_estimators) < len(estimators):
        training_df = materialize(training_df)
    return {
        name: (
            models[name]
            if name in joint_estimators
            else estimators[name].fit(training_df)
        )
        for name in estimators
    }


def _selected_trained_models(choices: DataFrame) -> list[str]:
    return [
        row.model
        for row in choices.select("model").distinct().collect()
        if row.model not in _BASELINE_COLUMNS
    ]


def _select_best_models(series_scores_df: DataFrame) -> DataFrame:
    model_errors = series_scores_df.select(
        "validation_hours", inline("scores")
    ).groupBy("model")
    model_errors = model_errors.agg(
        F.sum(col("validation_mae") * col("validation_hours")).alias("error")
    )
    best_overall = (
        model_errors.agg(min_by("model", "error")).first()[0] or "median_of_guesses"
    )
    has_validation_data = col("validation_hours") > 0
    fallback_score = get(
        F.filter("scores", lambda score: score["model"] == best_overall), 0
    )
    selected_score = when(has_validation_data, array_min("scores")).otherwise(
        fallback_score
    )
    return series_scores_df.select(
        CODE_COL,
        coalesce(selected_score["model"], lit(best_overall)).alias("model"),
        when(has_validation_data, "series").otherwise("all_series").alias("chosen_on"),
        "validation_hours",
        selected_score["validation_mae"].alias("validation_mae"),
        "test_hours",
        selected_score["test_mae"].alias("test_mae"),
        "baseline_test_mae",
    )


def rank_feature_importance(hourly_df: DataFrame) -> DataFrame:
    """Rank the pooled model's features by permutation importance: the relative increase in test MAE.

    Each feature is permuted among the examples of the same series. All features except the hour itself are
    permuted within the same hour of day, so their values stay plausible.
    """
    train_df, test_df = split_examples(hourly_df)
    group_by_feature = {
        name: group for group, names in FEATURE_GROUPS.items() for name in names
    }
    non_hour_features = [name for name in group_by_feature if name != "hour"]
    permuted_df = test_df.withColumn(
        "donor",
        _permute_features(non_hour_features, "hour").withField(
            "hour", _permute_features(["hour"])["hour"]
        ),
    )
    permuted_df = permuted_df.withColumn(
        "hidden", explode(lit(["", *group_by_feature]))
    )
    permuted_cols = {
        name: when(col("hidden") == name, col("donor")[name]).otherwise(col(name))
        for name in group_by_feature
    }
    permuted_df = permuted_df.withColumns(permuted_cols)
    errors_df = predict(train(train_df), permuted_df).select(
        "hidden", F.abs(col("predicted") - col(LOAD)).alias("error")
    )

    def mae(permuted_feature: str) -> Column:
        return avg(when(col("hidden") == permuted_feature, col("error")))

    feature_scores = [
        struct(
            mae(name).alias("mae_without"),
            lit(name).alias("feature"),
            lit(group).alias("kind"),
        )
        for name, group in group_by_feature.items()
    ]
    summary_df = errors_df.agg(
        mae("").alias("mae"),
        sort_array(array(*feature_scores), asc=False).alias("outcomes"),
    )
    ranked_df = summary_df.filter(isnotnull("mae")).select(
        "mae", posexplode("outcomes").alias("index", "outcome")
    )
    return ranked_df.select(
        (col("index") + 1).alias("importance_rank"),
        "outcome.feature",
        "outcome.kind",
        "mae",
        "outcome.mae_without",
        (try_divide("outcome.mae_without", "mae") - 1).alias("importance"),
    )


def _permute_features(feature_names: list[str], *within: str) -> Column:
    """Return a struct of the given features from another example of the series, sampled without replacement."""
    time_bucket = floor_div(col(HOUR), _SHUFFLE_HOURS)
    permutation_window = Window.partitionBy(CODE_COL, time_bucket, *within).orderBy(
        xxhash64(HOUR), HOUR
    )
    return coalesce(
        lead(struct(*feature_names)).over(permutation_window),
        first(struct(*feature_names)).over(permutation_window),
    )
