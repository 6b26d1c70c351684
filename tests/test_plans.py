"""Physical plans of the batch jobs: no Python evaluation, filters and column selections
pushed into the Parquet scan, broadcast only where a size was checked."""

from __future__ import annotations

import pytest

from pulse.plans import flights, social
from tests.conftest import folder


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_box_filter_reaches_scan(spark, data_root):
    plan = plan_text(flights.flights_in_box(spark, folder(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude), " \
           "GreaterThanOrEqual(latitude,36.173357)" in plan


def test_nested_columns_pruned(spark, data_root):
    plan = plan_text(social.reposts_received(spark, folder(data_root, "sf0.001")))
    assert "ReadSchema: struct<retweeted_status:struct<user:struct<screen_name:string>>>" in plan


def test_large_dimension_falls_back_to_shuffle_join(spark, data_root):
    from pulse.operators import joins
    from pulse.operators.warehouse import count_by_dimension
    from pulse.sources.tables import read_table
    root = folder(data_root, "sf0.001")
    fact, dim = read_table(spark, root, "h_reserva"), read_table(spark, root, "d_tipo_habitacion")
    small = count_by_dimension(fact, dim, "id_tipo_habitacion", "desc_tipo_habitacion")
    try:
        # Switch off Spark's own size-based broadcast so only the checked hint counts.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
        d = joins.bounded_broadcast(dim.select("id_tipo_habitacion", "desc_tipo_habitacion"), 5)
        large = fact.select("id_tipo_habitacion").join(d, "id_tipo_habitacion") \
            .groupBy("desc_tipo_habitacion").count()
        plan = plan_text(large)
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        assert sorted(map(tuple, large.collect())) == sorted(map(tuple, small.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
