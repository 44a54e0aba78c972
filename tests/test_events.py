"""Season analytics on a generated season: results by round, points and streaks.

Clubs, players and dates are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from tablecraft.operators import events

SEASON = "VVEVVEVDDVVVVVDVVVVVVVVVEVVVVVVVVV"
CLUB = "Club A"


def _season(spark):
    goals, schedule = [], []
    eid = 0
    for rnd, res in enumerate(SEASON, start=1):
        day = dt.date(2020, 8, 1) + dt.timedelta(days=7 * rnd)
        schedule.append((rnd, "L1", "2020/21", CLUB, rnd, day, "home" if rnd % 2 else "away", f"Opp {rnd % 17}"))
        scores = {"V": (2, 1), "E": (1, 1), "D": (0, 2)}[res]
        if rnd == 6:
            scores = (0, 0)  # a goalless draw has no goal rows
        for k in range(scores[0]):
            goals.append((eid, "L1", "2020/21", CLUB, rnd, CLUB, f"Player {k}", str(10 + k)))
            eid += 1
        for k in range(scores[1]):
            goals.append((eid, "L1", "2020/21", CLUB, rnd, f"Opp {rnd % 17}", "Someone", str(50 + k)))
            eid += 1
    goals.append(goals[0])  # a repeated row counts once
    g = spark.createDataFrame(goals, "event_id bigint, competition string, season string, team string, round int, "
                                     "scoring_team string, scorer string, minute string")
    s = spark.createDataFrame(schedule, "match_id bigint, competition string, season string, team string, round int, "
                                        "match_date date, venue string, opponent string")
    return g, s


def test_results_points_and_streaks(spark):
    g, s = _season(spark)
    res = events.season_results(g, s)
    by_round = {r["round"]: r["result"] for r in res.collect()}
    assert "".join(by_round[i] for i in range(1, 35)) == SEASON
    cum = [r["cumulative_points"] for r in events.running_points(res).orderBy("round").collect()]
    assert cum[:5] == [3, 6, 7, 10, 13] and cum[-1] == 87
    st = events.streaks(res).orderBy("streak_no").collect()
    assert [f"{r['result']}{r['length']}" for r in st] == "V2 E1 V2 E1 V1 D2 V5 D1 V9 E1 V9".split()
    assert sum(r["length"] for r in st) == 34
    pd_ = events.points_dropped(res).first()
    assert (pd_["matches_not_won"], pd_["points_taken"], pd_["points_lost"]) == (6, 3, 15)


def test_minute_histogram_is_right_closed_with_empty_bins(spark):
    rows = [(i, "L1", "S", CLUB, 1, CLUB, "P", m) for i, m in enumerate(["0", "15", "16", " 45", "90", "91", "NA", "45'", ""])]
    g = spark.createDataFrame(rows, "event_id bigint, competition string, season string, team string, round int, "
                                    "scoring_team string, scorer string, minute string")
    h = {r["bin_no"]: r["n"] for r in events.goal_minute_histogram(g).collect()}
    assert h == {1: 2, 2: 1, 3: 1, 4: 0, 5: 0, 6: 1}
