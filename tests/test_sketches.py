"""Test that the count-min sketch detects every frequent key with few false positives."""

import pytest
from pyspark.sql.functions import col, lit, nullif
from sparecast.operators.sketches import CountMinSketch
from tests.comparison import assert_rows_match
from tests.made_up import table
from tests.test_task_failures import failing_once


@pytest.mark.parametrize(("n_keys", "n_copies"), [(20_000, 17), (3_000_000, 100)])
def test_detects_frequent_keys_regardless_of_cardinality(spark, n_keys, n_copies):
    frequent_df = spark.range(10 * n_copies).select(
        nullif(-(col("id") % 10), lit(0)).alias("key")
    )
    input_df = frequent_df.union(spark.range(n_keys))
    sketch = CountMinSketch.of(failing_once(input_df), "key")
    assert set(sketch.cells.sum(axis=1)) == {n_keys + 10 * n_copies}
    assert_rows_match(input_df.filter(sketch.may_exceed(16)), frequent_df)
