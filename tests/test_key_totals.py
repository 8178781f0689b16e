"""Tests for key summary statistics of published tables."""

from starmart.jobs.dimensions import publish_dimensions
from tests.test_scale import get_shuffled_columns


def test_published_keys_are_aggregated_before_shuffle(spark, shop_dir):
    shuffles = get_shuffled_columns(publish_dimensions(spark, shop_dir))
    assert shuffles and not any("Key" in columns for columns in shuffles)
