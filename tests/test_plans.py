"""Plan properties: pruned scans, no row-at-a-time Python, no Cartesian products."""

import re

import pytest

from spindle.plans import artists, markets, plays, rail, taxi

JOBS = [
    taxi.most_expensive_route, taxi.busiest_zone_traffic, taxi.top_pickup_areas, taxi.longest_trips,
    taxi.route_hour_counts, taxi.busiest_hours, taxi.zone_pair_counts, taxi.daily_fleet_fares,
    markets.daily_ticker_sentiment, markets.sentiment_price_features, markets.return_correlation_matrix,
    artists.nearest_listener_artists, rail.rail_age_station_distribution, plays.player_interaction_pairs,
    plays.team_interaction_matrix,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_rows_or_cartesian_products(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_trip_scans_read_only_needed_columns(spark, sf001):
    plan = taxi.most_expensive_route(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    trip_scans = [s for s in schemas if "PULocationID" in s]
    assert trip_scans and all(set(x.split(":")[0] for x in s.split(",")) == {"PULocationID", "DOLocationID", "fare_amount"}
                              for s in trip_scans)


def test_zone_lookup_joins_after_aggregation(spark, sf001):
    # the optimised plan prints parents first: the join appears above an aggregate of trip ids
    text = taxi.busiest_zone_traffic(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.find("Join")
    assert join_at >= 0 and "Aggregate" in text[join_at:]
