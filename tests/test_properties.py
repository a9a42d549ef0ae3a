"""Properties: results do not depend on partitioning, and profiles conserve tag weight."""

from __future__ import annotations

import pyspark.sql.functions as F
import pytest

from bidscope.operators import profiles as P
from bidscope.operators import reports as R
from bidscope.operators import tags as TG
from bidscope.plans import inputs
from tests.helpers import assert_same_bag, spark_bag


@pytest.mark.parametrize("parts", [1, 13])
def test_reports_and_tags_ignore_partitioning(spark, tables_odd, parts):
    log = inputs.log(spark, tables_odd)
    moved = log.repartition(parts, "appid")
    d, s = inputs.dict_tags(spark, tables_odd), inputs.stop(spark, tables_odd)
    assert_same_bag(spark_bag(R.kpi_by_region(moved)), spark_bag(R.kpi_by_region(log)), "region report")
    assert_same_bag(spark_bag(R.terminal_kpi_reports(moved)), spark_bag(R.terminal_kpi_reports(log)), "terminal")
    assert_same_bag(spark_bag(TG.event_tags(moved, d, s)), spark_bag(TG.event_tags(log, d, s)), "tags")


def test_profiles_ignore_partitioning_and_conserve_weight(spark, tables_mid):
    log = inputs.log(spark, tables_mid)
    d, s = inputs.dict_tags(spark, tables_mid), inputs.stop(spark, tables_mid)
    base = P.user_profiles(log, d, s)
    moved = P.user_profiles(log.repartition(5, "cityname"), d, s)
    assert_same_bag(spark_bag(moved), spark_bag(base), "profiles")
    rows = TG.identified_tag_rows(log, d, s).where(F.col("first_id").isNotNull())
    event_weight = rows.agg(F.sum("weight")).first()[0]
    profile_weight = base.agg(F.sum("weight")).first()[0]
    assert event_weight == profile_weight > 0
