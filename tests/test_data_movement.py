"""Jobs that compare rows many times over keep the rows that they move few."""

import pytest

from matchlens.operators import reports
from matchlens.plans import inputs, insights, league
from matchlens.streaming.versions import version_changes


def plan(job, spark, data_dir):
    return job(spark, data_dir)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [insights.match_preview_facts])
def test_rows_pass_few_shuffles(spark, small_dir, job):
    assert plan(job, spark, small_dir).count("Exchange hashpartitioning") <= 6


def test_names_are_counted_per_pair_before_they_are_split(spark, small_dir):
    text = plan(league.name_spelling_groups, spark, small_dir)
    counted = text.rindex("HashAggregate(keys=[team")
    assert text.index("Generate explode") < counted < text.rindex("Generate explode")


def test_feed_reconciliation_does_not_split_deliveries_into_fields(spark, small_dir):
    # Only the differences of feed lines become rows of their own.
    assert plan(insights.feed_reconciliation, spark, small_dir).count("Generate explode") == 1


def jobs_run(spark, job, data_dir):
    group = f"jobs of {job.__name__}"
    spark.sparkContext.setJobGroup(group, group)
    try:
        job(spark, data_dir)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_merged_table_is_written_where_versions_are_chosen(spark, small_dir):
    # One job chooses the current versions and one writes them; sorting the whole table would take two more.
    assert jobs_run(spark, league.upsert_current_matches, small_dir) == 2


def test_curated_matches_are_written_where_versions_are_chosen(spark, small_dir):
    # Three jobs prepare the alias list; sorting the whole table would take two more than these five.
    assert jobs_run(spark, league.curate_matches, small_dir) <= 5


def test_totals_shuffle_deliveries_and_stored_versions_once(spark, small_dir):
    deliveries = inputs.deliveries(spark, small_dir)
    text = version_changes(deliveries, deliveries)._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange") == 1


def test_reports_store_only_the_columns_they_use(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(reports, "new_work_path", lambda spark, purpose: f"{tmp_path}/{purpose}")
    league.write_result_reports(spark, small_dir)
    assert set(spark.read.parquet(f"{tmp_path}/report-rows").columns) == set(reports.REPORT_COLUMNS)


def test_round_trip_stores_compressed_csv(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(league, "new_work_path", lambda spark, purpose: f"{tmp_path}/{purpose}")
    league.match_csv_roundtrip(spark, small_dir)
    assert list(tmp_path.glob("match-csv/*.csv.snappy")) and not list(tmp_path.glob("match-csv/*.csv"))
