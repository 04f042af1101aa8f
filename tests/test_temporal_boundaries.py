"""Temporal joins on a hand-built timeline with edge cases at every bound.

Person p1 has cohort rows c1 (Jan 10 12:00) and c2 (Jan 20 12:00) and targets
t1..t7; expected results were worked out by hand from the join definitions.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cadence.operators.streams import STREAM_COLUMNS, number_occurrences
from cadence.operators.temporal import temporal_join

T = dt.datetime
ROW = ("activity_id string, anonymous_customer_id string, customer string, activity string, ts timestamp_ntz, "
       "revenue_impact decimal(18,2), link string, feature_json string")

TARGETS = [("t1", T(2024, 1, 1, 12), 1), ("t2", T(2024, 1, 8, 12), 2), ("t3", T(2024, 1, 10, 12), 4),
           ("t4", T(2024, 1, 11, 1), None), ("t5", T(2024, 1, 13, 12), 8), ("t6", T(2024, 1, 20, 12), 16),
           ("t7", T(2024, 1, 25, 12), 32)]


def stream(spark, rows):
    df = spark.createDataFrame(rows, ROW)
    return number_occurrences(df).select(*STREAM_COLUMNS)


@pytest.fixture(scope="module")
def streams(spark):
    cohort = stream(spark, [("c1", None, "p1", "signed_up", T(2024, 1, 10, 12), None, None, None),
                            ("c2", None, "p1", "signed_up", T(2024, 1, 20, 12), None, None, None),
                            ("c3", None, "p2", "signed_up", T(2024, 1, 5), None, None, None),
                            ("c4", None, None, "signed_up", T(2024, 1, 5), None, None, None)])
    targets = stream(spark, [(i, None, "p1", "purchased", ts, None if rev is None else Decimal(rev), None, None)
                             for i, ts, rev in TARGETS]
                     + [("n1", None, None, "purchased", T(2024, 1, 6), Decimal(5), None, None)])
    return cohort, targets


PICKS = {
    "first_ever": ({"c1": "t1", "c2": "t1"}, {"c1": "t1", "c2": "t1"}),
    "last_ever": ({"c1": "t7", "c2": "t7"}, {"c1": "t7", "c2": "t7"}),
    "first_before": ({"c1": "t1", "c2": "t1"}, {"c1": None, "c2": None}),
    "last_before": ({"c1": "t2", "c2": "t5"}, {"c1": "t2", "c2": None}),
    "first_after": ({"c1": "t4", "c2": "t7"}, {"c1": "t4", "c2": None}),
    "last_after": ({"c1": "t7", "c2": "t7"}, {"c1": "t5", "c2": None}),
    "first_in_between": ({"c1": "t4", "c2": "t7"}, {"c1": "t4", "c2": "t7"}),
    "last_in_between": ({"c1": "t5", "c2": "t7"}, {"c1": "t5", "c2": "t7"}),
}
AGGS = {
    "aggregate_all_ever": ({"c1": (7, 63), "c2": (7, 63)}, {"c1": (7, 63), "c2": (7, 63)}),
    "aggregate_before": ({"c1": (2, 3), "c2": (5, 15)}, {"c1": (1, 2), "c2": (0, 0)}),
    "aggregate_after": ({"c1": (4, 56), "c2": (1, 32)}, {"c1": (2, 8), "c2": (0, 0)}),
    "aggregate_in_between": ({"c1": (2, 8), "c2": (1, 32)}, {"c1": (2, 8), "c2": (1, 32)}),
}


@pytest.mark.parametrize("window", [None, "3 days"])
@pytest.mark.parametrize("join_type", sorted(PICKS))
def test_picks(streams, join_type, window):
    cohort, targets = streams
    rows = {r["activity_id"]: r for r in temporal_join(cohort, targets, join_type, window).collect()}
    want = PICKS[join_type][0 if window is None else 1]
    assert len(rows) == 4
    for cid, tid in want.items():
        assert rows[cid]["target_activity_id"] == tid, (cid, rows[cid])
        assert rows[cid]["target_occurred"] == (0 if tid is None else 1)
    for cid in ("c3", "c4"):
        assert rows[cid]["target_occurred"] == 0 and rows[cid]["target_activity_id"] is None


@pytest.mark.parametrize("window", [None, "3 days"])
@pytest.mark.parametrize("join_type", sorted(AGGS))
def test_aggregates(streams, join_type, window):
    cohort, targets = streams
    rows = {r["activity_id"]: r for r in temporal_join(cohort, targets, join_type, window).collect()}
    for cid, (n, rev) in AGGS[join_type][0 if window is None else 1].items():
        assert (rows[cid]["target_count"], float(rows[cid]["total_target_revenue"])) == (n, rev), cid
        assert rows[cid]["target_occurred"] == (1 if n else 0)
    assert rows["c4"]["target_count"] == 0 and float(rows["c4"]["total_target_revenue"]) == 0


def test_day_differences(streams):
    cohort, targets = streams
    r = {x["activity_id"]: x for x in temporal_join(cohort, targets, "first_before").collect()}
    assert (r["c1"]["days_since_target"], r["c2"]["days_since_target"]) == (9, 19)
    r = {x["activity_id"]: x for x in temporal_join(cohort, targets, "first_after").collect()}
    assert r["c1"]["days_to_target"] == 1
    r = {x["activity_id"]: x for x in temporal_join(cohort, targets, "first_in_between").collect()}
    assert (r["c1"]["days_since_cohort_start"], r["c1"]["days_to_cohort_end"]) == (1, 9)
    assert r["c2"]["days_to_cohort_end"] is None and r["c2"]["next_cohort_ts"] is None


def test_first_filter_opens_the_interval(streams):
    cohort, targets = streams
    rows = {r["activity_id"]: r for r in
            temporal_join(cohort, targets, "aggregate_in_between", cohort_filter="first").collect()}
    assert set(rows) == {"c1", "c3"}
    assert (rows["c1"]["target_count"], float(rows["c1"]["total_target_revenue"])) == (4, 56)


def test_ties_break_by_activity_id(spark):
    cohort = stream(spark, [("c", None, "p", "a", T(2024, 1, 1), None, None, None)])
    targets = stream(spark, [("b2", None, "p", "b", T(2024, 1, 2), None, None, None),
                             ("b1", None, "p", "b", T(2024, 1, 2), None, None, None)])
    assert temporal_join(cohort, targets, "first_after").first()["target_activity_id"] == "b1"
    assert temporal_join(cohort, targets, "last_after").first()["target_activity_id"] == "b2"


def test_unknown_join_type_raises(streams):
    with pytest.raises(ValueError):
        temporal_join(*streams, "sideways")


def test_max_occurrence_is_last_match(streams):
    cohort, targets = streams
    r = {x["activity_id"]: x for x in temporal_join(cohort, targets, "aggregate_before").collect()}
    assert r["c2"]["max_target_occurrence"] == 5 and r["c2"]["last_target_timestamp"] == T(2024, 1, 13, 12)
    assert r["c2"]["first_target_timestamp"] == T(2024, 1, 1, 12)


@pytest.mark.parametrize("join_type", ["aggregate_before", "aggregate_in_between"])
def test_aggregates_follow_the_number_of_targets(streams, join_type, capsys):
    temporal_join(*streams, join_type, "30 days", person=F.col("customer")).explain()
    assert "unboundedfollowing" not in capsys.readouterr().out.lower()  # such a frame costs the square of a person's targets
