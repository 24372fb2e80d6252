"""Tests that joins on low-cardinality keys return the same rows whether broadcast or salted."""

from pyspark.sql.functions import spark_partition_id
from hourcast.operators.joins import salted_join
from hourcast.settings import MAX_GROUP_ROWS
from tests.support import assert_same_rows, column


def test_salted_join_distributes_skewed_key_and_matches_left_join(spark):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, 50)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    skewed_df = session.range(0, 3000, numPartitions=20).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id, 7)) AS key"
    )
    lookup_df = (
        session.range(0, 3000, 2).selectExpr("id AS key", "-id AS value").hint("merge")
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"])
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert max(column(joined_df.groupBy(spark_partition_id()).count(), "count")) < 500
