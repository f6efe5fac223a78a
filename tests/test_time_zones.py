"""Day arithmetic does not depend on the session time zone."""

import pytest

from matchlens.plans import insights


@pytest.mark.parametrize("job", [insights.late_deliveries, insights.validate_match_rows])
def test_same_result_in_any_session_time_zone(spark, small_dir, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(tuple(str(v) for v in r) for r in job(spark, small_dir).drop("updated_at").collect())
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        local = sorted(tuple(str(v) for v in r) for r in job(spark, small_dir).drop("updated_at").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == local
