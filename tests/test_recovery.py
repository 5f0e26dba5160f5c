"""Test that results are unchanged when Spark recomputes part of every shuffle, as it would after executor loss."""

import pytest
from pyspark.sql.functions import spark_partition_id

from starwright.operators.dedup import later_copies
from starwright.operators.joins import lookup_join
from starwright.operators.ordering import number_rows, running_total
from starwright.sources.layouts import cluster_by_range
from tests.helpers import collect_sorted_rows

OPERATIONS = {
    "salted_lookup": lambda df: lookup_join(
        df, df.select("key").distinct(), ["key"], "inner"
    ),
    "later_copies": lambda df: later_copies(df, ["key"], "id"),
    "number_rows": lambda df: number_rows(df, ["id"], "number", by=["key"]),
    "running_total": lambda df: running_total(df, ["id"], "key"),
    "clustered": lambda df: cluster_by_range(df, ["key"]).withColumn(
        "file", spark_partition_id()
    ),
}


def unregister_first_map_outputs(spark) -> int:
    """Unregister the first map output of every shuffle and return the number of outputs removed."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    shuffle_statuses = tracker.shuffleStatuses().values().iterator()
    num_removed = 0
    while shuffle_statuses.hasNext():
        status = shuffle_statuses.next()
        if num_available := status.numAvailableMapOutputs():
            status.removeMapOutput(0, shuffle_server_id)
            num_removed += num_available - status.numAvailableMapOutputs()
    return num_removed


@pytest.mark.parametrize("operation", OPERATIONS)
def test_recomputing_lost_map_outputs_returns_same_rows(spark, as_if_large, operation):
    df = (
        spark.range(6_000)
        .selectExpr("id", "IF(id % 3 = 0, 7, id % 500) AS key")
        .repartition(6, "id")
    )
    result_df = OPERATIONS[operation](df)
    expected = collect_sorted_rows(result_df)
    assert unregister_first_map_outputs(spark) > 0
    assert collect_sorted_rows(result_df) == expected
