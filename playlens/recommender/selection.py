"""Model selection by grid search and k-fold cross-validation.

Ratings are split by a hash of user and song, so duplicate pairs never leak across splits.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from playlens.operators.splits import BUCKETS, bucket
from playlens.recommender.evaluation import compute_holdout_error
from playlens.recommender.model import PAIR_KEY, FactorModel, Settings
from playlens.recommender.training import fit_recommender
from playlens.session import map_concurrently, get_cores_per_job
from playlens.storage.scratch import literal_table, workspace

PARAM_GRID = tuple(
    Settings(rank=rank, reg_param=reg) for rank in (5, 10) for reg in (0.01, 0.1)
)

_ERROR_METRICS_SCHEMA = "scored_rows bigint, baseline_rmse double, rmse double"


def tune(
    ratings: DataFrame,
    grid: Sequence[Settings] = PARAM_GRID,
    train_percent: int = 60,
    validation_percent: int = 20,
) -> tuple[DataFrame, FactorModel]:
    """Run a grid search and return each candidate's validation error along with the best model.

    Ties go to the earlier entry in ``grid``. Ratings outside the training and validation splits
    are not used, so they can serve as a final test set.
    """
    spark = ratings.sparkSession
    cores = get_cores_per_job(spark, len(grid))
    last_bucket = train_percent + validation_percent - 1
    with workspace(spark) as store:
        bucketed = store(ratings.withColumn("bucket", bucket(PAIR_KEY)))
        train = bucketed.filter(F.col("bucket") < train_percent)
        validation = bucketed.filter(
            F.col("bucket").between(train_percent, last_bucket)
        )
        trials = map_concurrently(
            spark,
            lambda settings: _fit_and_evaluate(train, validation, settings, cores),
            grid,
        )
    best_model, _ = min(trials, key=lambda trial: trial[1].rmse or 0)
    rows = [
        (model.settings.rank, model.settings.reg_param, *metrics, model is best_model)
        for model, metrics in trials
    ]
    schema = (
        f"factor_rank int, regularisation double, {_ERROR_METRICS_SCHEMA}, best boolean"
    )
    return literal_table(spark, rows, schema), best_model


def cross_validate(
    ratings: DataFrame, num_folds: int = 5, settings: Settings = Settings()
) -> DataFrame:
    """Return the holdout error on each ``fold`` for a model trained on the remaining folds."""
    spark = ratings.sparkSession
    cores = get_cores_per_job(spark, num_folds)

    def evaluate_fold(fold: int) -> tuple:
        is_held_out = F.col("fold") == fold
        model, metrics = _fit_and_evaluate(
            with_fold.filter(~is_held_out),
            with_fold.filter(is_held_out),
            settings,
            cores,
        )
        return fold, model.rating_count, total_rows - model.rating_count, *metrics

    with workspace(spark) as store:
        with_fold = store(
            ratings.withColumn("fold", F.floor(bucket(PAIR_KEY) * num_folds / BUCKETS))
        )
        total_rows = with_fold.count()
        rows = map_concurrently(spark, evaluate_fold, range(num_folds))
    return literal_table(
        spark,
        rows,
        f"fold int, train_rows bigint, test_rows bigint, {_ERROR_METRICS_SCHEMA}",
    )


def _fit_and_evaluate(
    train: DataFrame, test: DataFrame, settings: Settings, cores: int | None = None
) -> tuple[FactorModel, Row]:
    model = fit_recommender(train, settings, cores=cores)
    return model, compute_holdout_error(model, test).first()
