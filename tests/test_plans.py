"""Physical plans: pruning, pushdown, no Python on the hot path, skew-safe shapes."""

import pytest

from matchlens.operators.matches import write_curated_matches
from matchlens.plans import inputs, insights, league


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_version_is_limited_before_the_shuffle(spark, small_dir):
    text = plan_of(league.top_wins(spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "max_by" not in text


def test_team_query_reads_only_needed_columns(spark, small_dir):
    text = plan_of(league.top_wins(spark, small_dir))
    scan = [line for line in text.splitlines() if "match_results" in line][0]
    assert "stadium" not in scan and "home_coach" not in scan and "attendance" not in scan


def test_alias_list_is_broadcast(spark, small_dir):
    assert "BroadcastHashJoin" in plan_of(league.team_record(spark, small_dir))


def test_matches_move_once_whatever_the_alias_list_seems_to_take(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_of(league.team_matches_away(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert text.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in text


@pytest.mark.parametrize(
    "job",
    [league.team_record, league.league_overview, league.coach_record, league.team_season_splits,
     insights.head_to_head, insights.data_quality_summary],
)
def test_no_python_evaluation_in_core_jobs(spark, small_dir, job):
    text = plan_of(job(spark, small_dir))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_season_filter_prunes_stored_partitions(spark, small_dir):
    import tempfile

    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/curated"
    stored = write_curated_matches(inputs.deliveries(spark, small_dir), inputs.aliases(spark, small_dir), path)
    text = plan_of(stored.where("season = 2020").select("home_team"))
    assert "PartitionFilters: [isnotnull(season" in text and "= 2020" in text


def test_biggest_wins_spreads_each_competition(spark, small_dir):
    text = plan_of(insights.biggest_wins(spark, small_dir))
    assert "xxhash64" in text


def test_outcome_model_reads_the_deliveries_once(spark, small_dir):
    text = plan_of(insights.outcome_probability_model(spark, small_dir))
    assert "match_results" not in text and "Window" not in text
