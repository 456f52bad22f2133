"""Order-dependent operators against brute-force Python versions, with one hot key."""

import datetime as dt
import random

from vitalake.operators.paging import global_positions, reading_gaps


def _readings(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    # One patient holds about a third of all rows; several times repeat exactly.
    for i in range(600):
        ehr = "hot" if i % 3 == 0 else f"p{rnd.randrange(40)}"
        t = base + dt.timedelta(hours=rnd.randrange(5000)) if i % 17 else None
        rows.append((f"id{i:04d}", ehr, t))
    rows.append(("id9998", "hot", base))
    rows.append(("id9999", "hot", base))
    return rows, spark.createDataFrame(rows, "row_id string, ehr_id string, event_time timestamp")


def test_global_positions_match_sorted_order(spark):
    rows, df = _readings(spark)
    got = {r.row_id: r.position for r in global_positions(df, "event_time", "row_id").collect()}
    never = dt.datetime.max
    ordered = sorted(rows, key=lambda r: (r[2] is None, r[2] or never, r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(ordered)}


def test_reading_gaps_match_brute_force(spark):
    rows, df = _readings(spark)
    got = {r.ehr_id: r for r in reading_gaps(df).collect()}
    by = {}
    for _, ehr, t in rows:
        if t is not None:
            by.setdefault(ehr, []).append(t)
    assert set(got) == set(by)
    for ehr, times in by.items():
        times.sort()
        gaps = [(b - a).total_seconds() / 86400 for a, b in zip(times, times[1:])]
        r = got[ehr]
        assert r.readings == len(times)
        assert r.first_time == times[0] and r.last_time == times[-1]
        assert abs(r.max_gap_days - (max(gaps) if gaps else 0.0)) < 1e-9
