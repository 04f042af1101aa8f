"""Identity summaries, windows and attribution on a hand-built device history.

Device d1 identifies as A at 10:00, as B at 12:00 and as A again at 14:00.
"""

import datetime as dt

from cadence.operators import identity as idt

D = dt.datetime(2024, 3, 1)


def at(h, m=0, s=0):
    return D.replace(hour=h, minute=m, second=s)


def events(spark):
    return idt.identity_events([spark.createDataFrame(
        [("identify", "d1", "A", "e1", at(10)), ("identify", "d1", "B", "e2", at(12)),
         ("identify", "d1", "A", "e3", at(14))],
        "activity string, anonymous_customer_id string, customer string, activity_id string, ts timestamp_ntz")])


def test_sequence_numbers_each_pair(spark):
    seq = {r["activity_id"]: r["identity_sequence"] for r in events(spark).collect()}
    assert seq == {"e1": 1, "e2": 1, "e3": 2}


def test_change_summary(spark):
    r = idt.change_summary(events(spark)).first()
    assert (r["customer_count"], r["customers"], r["total_identity_events"], r["last_identity_event"]) == \
        (2, "A, B", 3, at(14))


def test_windows_keep_first_sightings(spark):
    w = {r["customer"]: (r["window_start"], r["window_end"]) for r in idt.time_windows(events(spark)).collect()}
    assert w == {"A": (dt.datetime(1970, 1, 1), at(11, 30)), "B": (at(11, 30), dt.datetime(2200, 1, 1))}


def test_attribution_bounds(spark):
    rows = spark.createDataFrame(
        [("r1", "d1", None, at(9)), ("r2", "d1", None, at(11, 30)), ("r3", "d1", None, at(11, 30, 1)),
         ("r4", "d1", None, at(15)), ("r5", "d1", "C", at(15)), ("r6", "d2", None, at(15)),
         ("r7", None, None, at(15))],
        "activity_id string, anonymous_customer_id string, customer string, ts timestamp_ntz")
    got = {r["activity_id"]: r["customer"] for r in idt.attribute(rows, idt.time_windows(events(spark))).collect()}
    assert got == {"r1": "A", "r2": "A", "r3": "B", "r4": "B", "r5": "C", "r6": None, "r7": None}
