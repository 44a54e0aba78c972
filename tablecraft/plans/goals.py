"""Goal-log jobs over a folder holding ``goal_events`` and ``match_schedule``.

``season_report`` is the whole job: it casts the text columns, writes the per-match,
running-points and streak tables, the three leaderboards and the minute histogram, and
returns one summary row per club-season.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators import events
from tablecraft.plans.stages import StageTables
from tablecraft.session import new_run_dir, read_table


def _goals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "goal_events")


def _results(spark: SparkSession, folder: str) -> DataFrame:
    return events.season_results(_goals(spark, folder), read_table(spark, folder, "match_schedule"))


def season_results_job(spark: SparkSession, folder: str) -> DataFrame:
    return _results(spark, folder)


def running_points_job(spark: SparkSession, folder: str) -> DataFrame:
    return events.running_points(_results(spark, folder))


def result_streaks_job(spark: SparkSession, folder: str) -> DataFrame:
    return events.streaks(_results(spark, folder))


def points_dropped_job(spark: SparkSession, folder: str) -> DataFrame:
    return events.points_dropped(_results(spark, folder))


def matches_not_won_job(spark: SparkSession, folder: str) -> DataFrame:
    return events.matches_not_won(_results(spark, folder))


def top_scorers_job(spark: SparkSession, folder: str) -> DataFrame:
    return events.top_scorers(_goals(spark, folder))


def top_assisters_job(spark: SparkSession, folder: str) -> DataFrame:
    return events.top_assisters(_goals(spark, folder))


def scorer_assist_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return events.scorer_assist_pairs(_goals(spark, folder))


def goals_by_round_job(spark: SparkSession, folder: str) -> DataFrame:
    return events.goals_by_round(_goals(spark, folder))


def goal_minute_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return events.goal_minute_histogram(_goals(spark, folder))


def opponents_never_scored_job(spark: SparkSession, folder: str) -> DataFrame:
    return events.opponents_never_scored(_goals(spark, folder))


def distinct_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return events.distinct_opponents(_goals(spark, folder))


def penalty_goals_job(spark: SparkSession, folder: str) -> DataFrame:
    return events.penalty_goals(_goals(spark, folder))


def added_time_goals_job(spark: SparkSession, folder: str) -> DataFrame:
    return events.added_time_goals(_goals(spark, folder))


def typed_goals(goals: DataFrame) -> DataFrame:
    """Round, minute and added minute as integers; text that is not a number is null."""
    return goals.withColumns({
        "round": F.col("round").cast("string").try_cast("int"),
        "minute_value": events.minute_value(F.col("minute")),
        "added_value": events.minute_value(F.col("added_minute")),
    })


def season_report(goals: DataFrame, schedule: DataFrame, stages: StageTables) -> DataFrame:
    """Writes every season table as a stage and returns the club-season summary."""
    goals = typed_goals(goals).persist(StorageLevel.MEMORY_AND_DISK)
    results = events.season_results(goals, schedule).persist(StorageLevel.MEMORY_AND_DISK)
    written = stages.write("season_results", lambda: results)
    stages.write("running_points", lambda: events.running_points(results))
    stages.write("result_streaks", lambda: events.streaks(results))
    stages.write("top_scorers", lambda: events.top_scorers(goals))
    stages.write("top_assisters", lambda: events.top_assisters(goals))
    stages.write("scorer_assist_pairs", lambda: events.scorer_assist_pairs(goals))
    stages.write("goal_minute_histogram", lambda: events.goal_minute_histogram(goals))
    summary = stages.write("season_report", lambda: events.season_summary(written, goals))
    goals.unpersist()
    results.unpersist()
    return summary


def run_season_report(spark: SparkSession, folder: str, stages: StageTables) -> DataFrame:
    return season_report(_goals(spark, folder), read_table(spark, folder, "match_schedule"), stages)


def season_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_season_report(spark, folder, StageTables(spark, new_run_dir(spark, "season_report")))


def goal_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    return events.goal_impact(_goals(spark, folder))


def match_log_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return events.log_conflicts(_results(spark, folder))


def schedule_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tests the schedule as first collected against the goal logs."""
    return events.schedule_coverage(_goals(spark, folder), read_table(spark, folder, "draft_schedule"))
