"""The approximate distinct count against the exact count of every group."""

import pytest
from pyspark.sql import functions as F

from clicktrail.operators import traffic
from clicktrail.sources.tables import Tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimate_within_five_percent_or_two(spark, data_dir, scale):
    sessions = Tables(spark, str(data_dir / scale)).sessions()
    exact = sessions.groupBy(F.to_date("visit_date").alias("date"), "source").agg(
        F.countDistinct("visitor_id").alias("exact")
    )
    estimate = traffic.approx_unique_visitors_by_day(sessions)
    joined = exact.join(
        estimate, exact["date"].eqNullSafe(estimate["date"]) & exact["source"].eqNullSafe(estimate["source"]), "full"
    ).collect()
    assert joined and all(r["exact"] is not None and r["visitors_estimate"] is not None for r in joined)
    for r in joined:
        assert abs(r["visitors_estimate"] - r["exact"]) <= max(0.05 * r["exact"], 2)
        assert (r["visitors_estimate"] == 0) == (r["exact"] == 0)
