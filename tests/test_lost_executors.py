"""Test that jobs return the same results when all executor state is lost mid-run."""

import pytest

from playlens.plans import catalog, classification, images, plays, training
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [
        plays.active_rater_ranking,
        plays.user_totals_merge,
        training.holdout_predictions,
        catalog.catalog_files_load,
        images.catalog_image_search_approx,
        classification.article_type_classifier,
    ],
)
def test_executor_loss_around_each_write_does_not_change_results(
    spark, tiny_dir, losing_executors, query
):
    expected = query(spark, tiny_dir).toArrow()
    with losing_executors():
        actual_df = query(spark, tiny_dir)
    assert_same_rows(actual_df, expected)
