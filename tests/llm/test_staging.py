"""Tests for partition sizing in the stages of the corpus operators."""

import pytest

from starcast.llm.staging import LOADS_PER_TASK, group_in_tasks, total
from starcast.toolkit.sizing import get_shuffle_partitions


@pytest.mark.parametrize("full_tasks", [0, 1, 30])
def test_partition_count_scales_with_data_beyond_shuffle_partitions(spark, full_tasks):
    grouped = group_in_tasks(spark.range(100), ["id"], full_tasks * LOADS_PER_TASK)
    assert grouped.count().rdd.getNumPartitions() == max(
        get_shuffle_partitions(spark), full_tasks
    )


def test_total_of_empty_input_is_zero(spark):
    assert [total(spark.range(n), "id") for n in (0, 4)] == [0, 6]
