"""The as-of join and the changelog fold against a brute-force reading of random logs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyroute.operators.asof import asof_lookup
from keyroute.operators.changelog import fold_latest, with_effective_time

T0 = dt.datetime(2026, 3, 2)
CHANGE = "key int, value struct<v:int>, partition int, offset bigint, timestamp timestamp"
STREAM = "key int, id int, timestamp timestamp"

changes_st = st.lists(st.tuples(st.integers(1, 3), st.one_of(st.none(), st.integers(0, 9)),
                                st.integers(0, 1), st.integers(0, 12)), max_size=14)
stream_st = st.lists(st.tuples(st.integers(1, 4), st.integers(0, 14)), max_size=12)


def _changes(raw):
    """Random changes with per-partition increasing offsets (timestamps may run backwards)."""
    out, next_off = [], {0: 0, 1: 0}
    for key, v, part, minute in raw:
        out.append((key, None if v is None else (v,), part, next_off[part], T0 + dt.timedelta(minutes=minute)))
        next_off[part] += 1
    return out


def _effective(changes):
    eff = {}
    for key, v, part, off, ts in sorted(changes, key=lambda c: (c[0], c[2], c[3])):
        prev = eff.get((key, part, "hw"))
        hw = ts if prev is None else max(prev, ts)
        eff[(key, part, "hw")] = hw
        eff[(key, part, off)] = hw
    return [(key, v, part, off, ts, eff[(key, part, off)]) for key, v, part, off, ts in changes]


def _expected_match(changes_eff, key, ts):
    cands = [c for c in changes_eff if c[0] == key and c[5] <= ts]
    if not cands:
        return None
    best = max(cands, key=lambda c: (c[5], c[2], c[3]))
    return (best[2], best[3], best[1] is None)


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(changes_st, stream_st, st.booleans())
def test_asof_matches_brute_force(spark, raw_changes, raw_stream, shared):
    changes = _changes(raw_changes)
    stream = [(k, i, T0 + dt.timedelta(minutes=m)) for i, (k, m) in enumerate(raw_stream)]
    c = with_effective_time(spark.createDataFrame(changes, CHANGE))
    s = spark.createDataFrame(stream, STREAM)
    cuts = [[int((T0 + dt.timedelta(minutes=m)).timestamp()) * 10**6 for m in own] for own in ([2, 5, 5, 9], [3])]
    cuts = spark.createDataFrame([(1, cuts[0]), (2, cuts[1])], "key int, cuts array<bigint>") if shared else None
    got = {r["id"]: (None if r["match"] is None else (r["match"]["partition"], r["match"]["offset"],
                                                      r["match"]["deleted"]))
           for r in asof_lookup(s, c, cuts=cuts).collect()}
    ce = _effective(changes)
    assert got == {i: _expected_match(ce, k, ts) for k, i, ts in stream}


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(changes_st)
def test_fold_matches_brute_force(spark, raw_changes):
    changes = _changes(raw_changes)
    got = {r["key"]: (r["partition"], r["offset"], r["value"] is None)
           for r in fold_latest(spark.createDataFrame(changes, CHANGE)).collect()}
    ce = _effective(changes)
    want = {}
    for key in {c[0] for c in ce}:
        best = max((c for c in ce if c[0] == key), key=lambda c: (c[5], c[2], c[3]))
        want[key] = (best[2], best[3], best[1] is None)
    assert got == want
