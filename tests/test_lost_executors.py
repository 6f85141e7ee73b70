"""Tests that executor loss does not change the output of jobs that write, rank or iterate."""

import pytest

from starsift.plans import increments, products, results, votes
from tests.losses import assert_survives_shuffle_loss

JOBS = [
    results.publish_all_results,
    increments.refresh_period_tables,
    products.product_families,
    votes.votes_by_length_decile,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_shuffle_file_loss_does_not_change_output(spark, sample_dir, job):
    assert_survives_shuffle_loss(spark, lambda: job(spark, sample_dir))
