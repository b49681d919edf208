"""Champion/challenger retraining of a saved recommender with the latest ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators.deliveries import deduplicate_plays
from playlens.operators.ordering import with_row_number
from playlens.recommender.evaluation import compute_overall_error
from playlens.recommender.model import PAIR_KEY, FactorModel, filter_complete_ratings
from playlens.recommender.training import fit_recommender
from playlens.storage.scratch import literal_table

_RATING_COLUMNS = (*PAIR_KEY, "rating")
_COMPARISON_SCHEMA = (
    "model string, train_rows bigint, test_rows bigint, scored_rows bigint, "
    "baseline_rmse double, rmse double, overall_rmse double, chosen boolean"
)


def split_by_time(
    feed: DataFrame, test_percent: int = 20
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate a feed and split it by time into train and test; null times count as oldest."""
    ratings = deduplicate_plays(
        filter_complete_ratings(feed), *_RATING_COLUMNS, "played_at"
    )
    newest_first = [F.desc_nulls_last("played_at"), F.desc("play_id")]
    ranked = with_row_number(ratings, "age", newest_first)
    is_test = F.col("age") < ranked.count() * test_percent // 100
    return ranked.filter(~is_test).select(*_RATING_COLUMNS), ranked.filter(
        is_test
    ).select(*_RATING_COLUMNS)


def retrain(
    model_path: str, history: DataFrame, feed: DataFrame, stored: bool = False
) -> DataFrame:
    """Compare the saved ``current`` model with a ``retrained`` one on the feed's latest ratings.

    The new model uses the same settings and trains on the history plus the rest of the feed. It is
    marked ``chosen`` and overwrites the saved model unless that has a lower ``overall_rmse``. This
    metric covers every test rating, so a model gains nothing from lower user coverage. If
    ``stored`` is true, the history is read in place instead of being copied.
    """
    spark = history.sparkSession
    current = FactorModel.load(spark, model_path)
    train_df, test_df = split_by_time(feed)
    ratings = history.select(*_RATING_COLUMNS).union(train_df)
    retrained = fit_recommender(ratings, current.settings, stored=stored)
    old_metrics, new_metrics = (
        compute_overall_error(model, test_df).first() for model in (current, retrained)
    )
    rmses = (old_metrics.overall_rmse, new_metrics.overall_rmse)
    keep_current = None not in rmses and rmses[0] < rmses[1]
    if not keep_current:
        retrained.save_over(model_path)
    rows = [
        ("current", current.rating_count, *old_metrics, keep_current),
        ("retrained", retrained.rating_count, *new_metrics, not keep_current),
    ]
    return literal_table(spark, rows, _COMPARISON_SCHEMA)
