"""Taxi jobs against their DuckDB SQL, plus invariants."""

import pytest

from spindle.plans import taxi
from tests.helpers import assert_same_rows, duck

CASES = [
    (taxi.trip_fare_stats, taxi.TRIP_FARE_STATS_SQL),
    (taxi.most_expensive_route, taxi.MOST_EXPENSIVE_ROUTE_SQL),
    (taxi.busiest_zone_traffic, taxi.BUSIEST_ZONE_TRAFFIC_SQL),
    (taxi.top_pickup_areas, taxi.TOP_PICKUP_AREAS_SQL),
    (taxi.longest_trips, taxi.LONGEST_TRIPS_SQL),
    (taxi.route_hour_counts, taxi.ROUTE_HOUR_COUNTS_SQL),
    (taxi.busiest_route_per_hour, taxi.BUSIEST_ROUTE_PER_HOUR_SQL),
    (taxi.busiest_hours, taxi.BUSIEST_HOURS_SQL),
    (taxi.tip_correlations, taxi.TIP_CORRELATIONS_SQL),
    (taxi.trip_dedup_quarantine, taxi.TRIP_DEDUP_QUARANTINE_SQL),
    (taxi.fare_iqr_filter, taxi.FARE_IQR_FILTER_SQL),
    (taxi.zone_pair_counts, taxi.ZONE_PAIR_COUNTS_SQL),
    (taxi.borough_payment_crosstab, taxi.BOROUGH_PAYMENT_CROSSTAB_SQL),
    (taxi.fare_share_by_payment, taxi.FARE_SHARE_BY_PAYMENT_SQL),
    (taxi.daily_fleet_fares, taxi.DAILY_FLEET_FARES_SQL),
    (taxi.load_trip_fleets, taxi.LOAD_TRIP_FLEETS_SQL),
    (taxi.hourly_demand, taxi.HOURLY_DEMAND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, dataset, job, sql):
    base = request.getfixturevalue(dataset)
    actual = job(spark, base).toPandas()
    expected = duck(base, sql)
    assert_same_rows(actual, expected)


def test_approx_counts_within_tolerance(spark, sf01):
    approx = taxi.approx_distinct_routes(spark, sf01).toPandas()
    exact = duck(sf01, taxi.APPROX_EXACT_COUNTS_SQL)
    m = approx.merge(exact, on=["fleet", "pu_location_id"], suffixes=("", "_x"))
    assert len(m) == len(exact) == len(approx)
    assert (m.trips == m.trips_x).all()
    for c in ["dropoff_zones", "pickup_days"]:
        assert ((m[c] - m[c + "_x"]).abs() <= (0.05 * m[c + "_x"]).clip(lower=1)).all()


def test_approx_quantiles_are_fares_of_the_zone_near_the_exact_rank(spark, sf01):
    import math

    approx = taxi.approx_fare_quantiles(spark, sf01).toPandas().set_index("pu_location_id")
    fares = duck(sf01, "SELECT PULocationID AS z, fare_amount AS f FROM yellow_trips WHERE fare_amount IS NOT NULL")
    for z, g in fares.groupby("z"):
        s = sorted(g.f)
        n = len(s)
        assert approx.loc[z, "n"] == n
        for p, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            v = approx.loc[z, col]
            target = max(math.ceil(p * n), 1)
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks, (z, col, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_regression_matches_numpy(spark, sf01):
    import numpy as np

    fit = taxi.fare_distance_regression(spark, sf01).toPandas().set_index("term")
    d = duck(sf01, "SELECT fare_amount, trip_distance, epoch_us(tpep_dropoff_datetime - tpep_pickup_datetime)/6e7 AS m FROM yellow_trips")
    d = d.dropna()
    X = np.column_stack([np.ones(len(d)), d.trip_distance, d.m])
    beta = np.linalg.lstsq(X, d.fare_amount, rcond=None)[0]
    assert np.allclose(fit.loc[["intercept", "trip_distance", "duration_minutes"], "coef"], beta, rtol=1e-6, atol=1e-8)
    assert int(fit["n"].iloc[0]) == len(d)


def test_report_has_every_section(spark, sf01):
    sections = {r[0] for r in taxi.taxi_trip_report(spark, sf01).select("section").distinct().collect()}
    assert len(sections) == 8


def test_results_do_not_depend_on_partitioning(spark, sf01):
    a = taxi.busiest_hours(spark, sf01).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = taxi.busiest_hours(spark, sf01).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(a, b)
