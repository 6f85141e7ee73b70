"""Test that corpus jobs with a shuffle return the same rows after executor loss."""

import pytest

import corpus_pipeline
from starsift.llm import jobs
from tests.losses import assert_survives_shuffle_loss

JOBS = [
    jobs.language_model_scores,
    jobs.shard_assignments,
    jobs.texts_without_repeats,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_output_is_unchanged_after_shuffle_file_loss(spark, sample_dir, job):
    assert_survives_shuffle_loss(spark, lambda: job(spark, sample_dir))
