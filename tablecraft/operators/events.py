"""Analytics over goal logs: match results, running points, streaks and leaderboards.

A goal log has one row per goal of a followed club's season, scored for or against it.
Every computation is keyed by the club-season ``(competition, season, team)``, so
different clubs never meet in a window and the work spreads over as many tasks as there
are club-seasons. Windows only ever order the 34-odd matches of one club-season.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.functions.outcomes import DRAW, LOSS, WIN, outcome, outcome_points

CLUB_SEASON = ["competition", "season", "team"]
MATCH = CLUB_SEASON + ["round"]


def unique_goals(goals: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``event_id``; rows sharing an id are copies of one goal."""
    if columns is not None:
        goals = goals.select(*dict.fromkeys(["event_id", *columns]))
    return goals.dropDuplicates(["event_id"])


def is_for() -> Column:
    """A goal is for the club when the scoring team is the club, exactly."""
    return F.col("scoring_team") == F.col("team")


def goals_for_club(goals: DataFrame) -> DataFrame:
    """Unique goals scored by the followed club itself."""
    return unique_goals(goals).where(is_for())


def match_goals(goals: DataFrame) -> DataFrame:
    """Goals for and against per match, from unique goal rows."""
    g = unique_goals(goals, MATCH + ["scoring_team"])
    return g.groupBy(*MATCH).agg(
        F.count_if(is_for()).alias("goals_for"),
        F.count_if(~is_for()).alias("goals_against"),
    )


def season_results(goals: DataFrame, schedule: DataFrame) -> DataFrame:
    """One row per scheduled match, goalless ones included, with result and points."""
    counts = match_goals(goals)
    m = schedule.select(*MATCH, "match_date", "venue", "opponent").join(counts, MATCH, "left")
    gf = F.coalesce(F.col("goals_for"), F.lit(0)).cast("bigint")
    ga = F.coalesce(F.col("goals_against"), F.lit(0)).cast("bigint")
    m = m.select(*MATCH, "match_date", "venue", "opponent", gf.alias("goals_for"), ga.alias("goals_against"))
    m = m.withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
    m = m.withColumn("result", outcome(F.col("goal_diff")))
    return m.withColumn("points", outcome_points(F.col("result")).cast("int"))


def _by_round() -> Window:
    return Window.partitionBy(*CLUB_SEASON).orderBy("round")


def running_points(results: DataFrame) -> DataFrame:
    """Cumulative points after every round, ordered by round (never by date)."""
    w = _by_round().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return results.select(*MATCH, "points", F.sum("points").over(w).cast("bigint").alias("cumulative_points"))


def streaks(results: DataFrame, value: str = "result") -> DataFrame:
    """Maximal runs of equal consecutive ``value`` in round order (run-length encoding).

    The difference of two row numbers, over the club-season and over the club-season
    and value, is constant along a run: one window pass and one aggregate.
    """
    n_all = F.row_number().over(_by_round())
    n_val = F.row_number().over(Window.partitionBy(*CLUB_SEASON, value).orderBy("round"))
    runs = results.select(*CLUB_SEASON, "round", value, (n_all - n_val).alias("_run"))
    agg = runs.groupBy(*CLUB_SEASON, value, "_run").agg(
        F.count(F.lit(1)).cast("int").alias("length"),
        F.min("round").alias("first_round"),
        F.max("round").alias("last_round"),
    )
    numbered = agg.withColumn("streak_no", F.row_number().over(Window.partitionBy(*CLUB_SEASON).orderBy("first_round")).cast("int"))
    return numbered.select(*CLUB_SEASON, "streak_no", value, "length", "first_round", "last_round")


def points_dropped(results: DataFrame) -> DataFrame:
    """Over matches not won: how many, points taken, and points lost against a win."""
    not_won = F.col("result").isin(DRAW, LOSS)
    agg = results.groupBy(*CLUB_SEASON).agg(
        F.count_if(not_won).alias("matches_not_won"),
        F.sum(F.when(not_won, F.col("points")).otherwise(0)).cast("bigint").alias("points_taken"),
    )
    return agg.withColumn("points_lost", 3 * F.col("matches_not_won") - F.col("points_taken"))


def matches_not_won(results: DataFrame) -> DataFrame:
    """Draws and losses, numbered by opponent, venue and round within the club-season."""
    kept = results.where(F.col("result").isin(DRAW, LOSS))
    w = Window.partitionBy(*CLUB_SEASON).orderBy("opponent", "venue", "round")
    return kept.select(*MATCH, "venue", "opponent", "result", F.row_number().over(w).cast("int").alias("order_no"))


def leaderboard(rows: DataFrame, keys: list[str], count_name: str) -> DataFrame:
    """Counts per ``keys`` within the club-season, ranked with ties sharing a rank."""
    counts = rows.groupBy(*CLUB_SEASON, *keys).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.partitionBy(*CLUB_SEASON).orderBy(F.desc(count_name))
    return counts.withColumn("rank", F.rank().over(w).cast("int"))


def top_scorers(goals: DataFrame) -> DataFrame:
    return leaderboard(goals_for_club(goals), ["scorer"], "goals")


def top_assisters(goals: DataFrame) -> DataFrame:
    return leaderboard(goals_for_club(goals).where(F.col("assist").isNotNull()), ["assist"], "assists")


def scorer_assist_pairs(goals: DataFrame) -> DataFrame:
    return leaderboard(goals_for_club(goals).where(F.col("assist").isNotNull()), ["scorer", "assist"], "n")


def goals_by_round(goals: DataFrame) -> DataFrame:
    """Goals per round and scorer, with the club's total for the round."""
    n = goals_for_club(goals).groupBy(*MATCH, "scorer").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*MATCH)).cast("bigint")
    return n.withColumn("round_total", total)


def minute_value(text: Column) -> Column:
    """Integer minute from text: spaces trimmed, digits only, else null."""
    t = F.trim(text)
    return F.when(t.rlike(r"\A[0-9]+\z"), t.try_cast("int"))


def histogram_bins(edges: list[int]) -> list[tuple[int, int, int]]:
    """``(bin_no, lower, upper)`` for ascending edges, bins closed on the right."""
    return [(i + 1, edges[i], edges[i + 1]) for i in range(len(edges) - 1)]


def goal_minute_histogram(goals: DataFrame, width: int = 15, match_minutes: int = 90) -> DataFrame:
    """The club's goals per club-season in right-closed minute bins; the first bin
    includes minute 0. Every club-season of the log gets every bin, empty ones too."""
    bins = histogram_bins(list(range(0, match_minutes + 1, width)))
    bin_structs = F.array(*[F.struct(F.lit(n).alias("bin_no"), F.lit(lo).alias("lower"), F.lit(hi).alias("upper"))
                            for n, lo, hi in bins])
    m = minute_value(F.col("minute"))
    counted = (goals_for_club(goals).select(*CLUB_SEASON, m.alias("m"))
               .where(F.col("m").isNotNull() & (F.col("m") >= 0) & (F.col("m") <= match_minutes))
               .select(*CLUB_SEASON, F.greatest(F.lit(1), F.ceil(F.col("m") / F.lit(width))).cast("int").alias("bin_no"))
               .groupBy(*CLUB_SEASON, "bin_no").agg(F.count(F.lit(1)).alias("n")))
    # The spine: every club-season of the log with each bin of the fixed bin list.
    spine = goals.select(*CLUB_SEASON).distinct().select(*CLUB_SEASON, F.inline(bin_structs))
    out = spine.join(counted, CLUB_SEASON + ["bin_no"], "left")
    return out.select(*CLUB_SEASON, "bin_no", "lower", "upper", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def opponents_never_scored(goals: DataFrame) -> DataFrame:
    """Opponents of the log that never appear as a scoring team in the same club-season."""
    opp = goals.select(*CLUB_SEASON, "opponent").distinct()
    scorers = goals.select(*CLUB_SEASON, F.col("scoring_team").alias("opponent")).distinct()
    return opp.join(scorers, CLUB_SEASON + ["opponent"], "left_anti")


def distinct_opponents(goals: DataFrame) -> DataFrame:
    return goals.select(*CLUB_SEASON, "opponent").distinct()


GOAL_COLUMNS = ["event_id", "competition", "season", "team", "round", "scoring_team", "scorer", "minute"]


def penalty_goals(goals: DataFrame) -> DataFrame:
    """Goals from a penalty, for or against the club; null set piece is not a penalty."""
    return unique_goals(goals.where(F.col("set_piece") == "penalty"), GOAL_COLUMNS).select(*GOAL_COLUMNS)


def added_time_goals(goals: DataFrame) -> DataFrame:
    """Goals whose added minute (trimmed, digits only) is not zero."""
    added = minute_value(F.col("added_minute"))
    g = goals.select(*GOAL_COLUMNS, added.alias("added")).where(F.col("added").isNotNull() & (F.col("added") != 0))
    return g.dropDuplicates(["event_id"]).select(*GOAL_COLUMNS, F.col("added").cast("int"))


def season_summary(results: DataFrame, goals: DataFrame) -> DataFrame:
    """One row per club-season of the schedule: record, goals, points, longest win
    streak and the top scorer's goal count."""
    base = results.groupBy(*CLUB_SEASON).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("result") == WIN).alias("wins"),
        F.count_if(F.col("result") == DRAW).alias("draws"),
        F.count_if(F.col("result") == LOSS).alias("losses"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"),
        F.sum("points").cast("bigint").alias("points"),
    )
    wins = (streaks(results).where(F.col("result") == WIN).groupBy(*CLUB_SEASON)
            .agg(F.max("length").alias("longest_win_streak")))
    top = top_scorers(goals).groupBy(*CLUB_SEASON).agg(F.max("goals").alias("top_scorer_goals"))
    out = base.join(wins, CLUB_SEASON, "left").join(top, CLUB_SEASON, "left")
    return out.select(
        *CLUB_SEASON, "matches", "wins", "draws", "losses", "goals_for", "goals_against", "points",
        F.coalesce("longest_win_streak", F.lit(0)).cast("int").alias("longest_win_streak"),
        F.coalesce("top_scorer_goals", F.lit(0)).cast("bigint").alias("top_scorer_goals"),
    )


def log_conflicts(results: DataFrame) -> DataFrame:
    """Matches between two followed clubs whose goal logs disagree on the score.

    ``results`` has such a match twice, once per club. ``team_a`` is the club that sorts first.
    """
    match = ["competition", "season", "round"]

    def log(name: str, team: str, opponent: str, own: str, other: str) -> DataFrame:
        return results.select(*match, F.col("team").alias(team), F.col("opponent").alias(opponent),
                              F.col("goals_for").alias(f"log_{name}_goals_{own}"), F.col("goals_against").alias(f"log_{name}_goals_{other}"))

    a = log("a", "team_a", "team_b", "a", "b").where(F.col("team_a") < F.col("team_b"))
    b = log("b", "team_b", "team_a", "b", "a").where(F.col("team_a") < F.col("team_b"))
    differ = (F.col("log_a_goals_a") != F.col("log_b_goals_a")) | (F.col("log_a_goals_b") != F.col("log_b_goals_b"))
    columns = [*match, "team_a", "team_b", "log_a_goals_a", "log_a_goals_b", "log_b_goals_a", "log_b_goals_b"]
    return a.join(b, [*match, "team_a", "team_b"]).where(differ).select(*columns).distinct()


def schedule_coverage(goals: DataFrame, schedule: DataFrame) -> DataFrame:
    """Club-seasons whose schedule lacks rounds of the goal log or has rounds dated out of order.

    A round is misdated if one of its rows is dated later than some row of a higher round, so
    a postponed match is listed and not those it was moved past.
    """
    higher = Window.partitionBy(*CLUB_SEASON).orderBy("round").rangeBetween(1, Window.unboundedFollowing)
    late = F.coalesce(F.col("match_date") > F.min("match_date").over(higher), F.lit(False))
    planned = schedule.select(*MATCH, F.lit(True).alias("planned"), late.alias("late"))
    logged = goals.select(*MATCH).distinct().select(*MATCH, F.lit(False).alias("planned"), F.lit(False).alias("late"))
    rounds = planned.unionByName(logged).groupBy(*MATCH).agg(F.bool_or("planned").alias("planned"), F.bool_or("late").alias("late"))
    listed = lambda condition: F.sort_array(F.collect_list(F.when(condition, F.col("round").cast("int"))))
    out = rounds.groupBy(*CLUB_SEASON).agg(listed(~F.col("planned")).alias("missing_rounds"), listed(F.col("late")).alias("misdated_rounds"))
    return out.where((F.size("missing_rounds") > 0) | (F.size("misdated_rounds") > 0))


def goal_impact(goals: DataFrame) -> DataFrame:
    """Per scorer, how much the goals for the club mattered.

    ``first_goals`` opened the scoring, ``equalisers`` made the score level, ``lead_goals``
    were scored at a level score, and ``winning_goals`` are the last of those in matches that
    the club won. Goals fall in ``event_id`` order, whatever their minute says.
    """
    one = unique_goals(goals, MATCH + ["scoring_team", "scorer"]).withColumn("ours", F.coalesce(is_for(), F.lit(False)))
    match = Window.partitionBy(*MATCH)
    before = match.orderBy("event_id").rowsBetween(Window.unboundedPreceding, -1)
    lead = F.sum(F.when(F.col("ours"), 1).otherwise(-1))
    scored = one.withColumns({"earlier": F.count(F.lit(1)).over(before), "lead": F.coalesce(lead.over(before), F.lit(0)), "final": lead.over(match)})
    scored = scored.withColumn("winner", F.max(F.when(F.col("ours") & (F.col("lead") == 0) & (F.col("final") > 0), F.col("event_id"))).over(match))
    return scored.where("ours").groupBy(*CLUB_SEASON, "scorer").agg(
        F.count(F.lit(1)).alias("goals"), F.count_if(F.col("earlier") == 0).alias("first_goals"), F.count_if(F.col("lead") == -1).alias("equalisers"),
        F.count_if(F.col("lead") == 0).alias("lead_goals"), F.count_if(F.col("event_id") == F.col("winner")).alias("winning_goals"))
