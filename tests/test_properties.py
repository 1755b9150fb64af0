"""Operators against brute-force Python versions on generated rows."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from zonecast.operators import cleaning, splits
from zonecast.operators.features import build_features

T0 = datetime(2025, 4, 1)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

trip = st.tuples(
    st.integers(0, 72 * 60),
    st.one_of(st.none(), st.floats(-5, 300, allow_nan=False)),
    st.one_of(st.none(), st.integers(1, 4)),
    st.one_of(st.none(), st.just(math.nan), st.floats(-1, 5, allow_nan=False)),
)


def brute_clean(rows):
    kept = []
    for start, minutes, zone, distance in rows:
        if minutes is None or zone is None:
            continue
        end = T0 + timedelta(minutes=start) + timedelta(microseconds=round(minutes * 60e6))
        duration = (end - (T0 + timedelta(minutes=start))).total_seconds() / 60.0
        if not (0 < duration < 240):
            continue
        if distance is None or math.isnan(distance) or not distance > 0:
            continue
        kept.append((zone, (T0 + timedelta(minutes=start)).replace(minute=0)))
    return sorted(kept)


@SLOW
@given(st.lists(trip, max_size=40))
def test_cleaning_matches_brute_force(spark, rows):
    data = [
        (
            1,
            T0 + timedelta(minutes=s),
            None if m is None else T0 + timedelta(minutes=s) + timedelta(microseconds=round(m * 60e6)),
            z,
            d,
        )
        for s, m, z, d in rows
    ]
    df = spark.createDataFrame(
        data,
        "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID int, trip_distance double",
    )
    got = sorted((r["zone_id"], r["datetime_hour"]) for r in cleaning.clean_trips(df).collect())
    assert got == brute_clean(rows)


@SLOW
@given(st.sets(st.tuples(st.integers(1, 6), st.integers(0, 60)), max_size=60))
def test_fraction_split_matches_sorted_positions(spark, keys):
    rows = [(z, T0 + timedelta(hours=h), 1) for z, h in keys]
    df = spark.createDataFrame(rows, "zone_id int, datetime_hour timestamp_ntz, pickups bigint")
    got = {(r["zone_id"], r["datetime_hour"]): r["side"] for r in splits.fraction_split(df).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    cut = math.floor(0.75 * len(rows))
    want = {(z, t): ("train" if i < cut else "test") for i, (z, t, _) in enumerate(ordered)}
    assert got == want


@SLOW
@given(st.lists(st.integers(1, 9), min_size=1, max_size=40))
def test_trailing_means_match_brute_force(spark, counts):
    rows = [(1, T0 + timedelta(hours=3 * i), c) for i, c in enumerate(counts)]
    df = spark.createDataFrame(rows, "zone_id int, datetime_hour timestamp_ntz, pickups bigint")
    got = [r["roll_mean_3"] for r in build_features(df, drop_warmup=False).orderBy("datetime_hour").collect()]
    want = [None if i < 3 else sum(counts[i - 3 : i]) / 3 for i in range(len(counts))]
    assert all((g is None and w is None) or abs(g - w) < 1e-9 for g, w in zip(got, want))
