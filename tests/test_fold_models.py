"""Models of images and scenes over made-up pixels, player clusters and demand forecasts."""

import datetime as dt

import numpy as np
import pytest
from spindle.plans import plays, taxi
from tests.helpers import cut_tree, duck, linkage


@pytest.fixture(scope="module")
def scene(spark):
    draw = np.random.default_rng(6)
    lines = []
    for line in range(12):
        labels = draw.integers(0, 3, 20)
        spectra = draw.normal(size=(20, 4)) * 0.6 + np.eye(3, 4)[labels] * 3
        lines.append((line, [s.tolist() for s in spectra], labels.tolist()))
    lines[3][1][4], lines[5][2][7], lines[6][1][2] = None, None, [1.0, None, 2.0, 3.0]
    return spark.createDataFrame(lines, "line long, spectra array<array<float>>, labels array<int>").repartition(3)


@pytest.mark.parametrize("width", [2048, 256])
def test_player_clusters_are_as_tight_as_wards(spark, sf01, width, monkeypatch):
    sizes, cluster = [], plays.profile_clusters
    monkeypatch.setattr(plays, "PROFILE_WIDTH", width, raising=False)
    monkeypatch.setattr(plays, "profile_clusters", lambda rows, k: sizes.append(rows.first()["features"].size) or cluster(rows, k))
    found = plays.player_team_recovery(spark, sf01).toPandas().set_index("player").sort_index()
    roles = duck(sf01, """
        WITH r AS (SELECT game_id, eventnum, unnest([player1_name, player2_name, player3_name]) AS p, unnest([1, 2, 3]) AS i FROM game_plays)
        SELECT a.p AS a, b.p AS b, count(*) AS n FROM r a JOIN r b USING (game_id, eventnum) WHERE a.i <> b.i AND a.p <> b.p GROUP BY ALL""")
    profile = roles.pivot(index="a", columns="b", values="n").fillna(0)
    assert profile.index.tolist() == found.index.tolist() and (profile.sum(axis=1) == found.total).all()

    def spread(labels):
        return sum(((profile[labels == c] - profile[labels == c].mean()) ** 2).to_numpy().sum() for c in np.unique(labels))

    assert sizes[0] <= width and found.cluster.nunique() == 30
    assert spread(found.cluster.to_numpy()) <= 1.1 * spread(cut_tree(linkage(profile.to_numpy()), len(profile), 30))
    teams = found[found.team.notna()].groupby("cluster").team.agg(lambda t: t.value_counts().sort_index().idxmax())
    assert all(r.matches == (r.team == r.cluster_team) and teams[r.cluster] == r.cluster_team for r in found.itertuples())


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_forecast_uses_the_past_and_beats_last_week(spark, request, dataset):
    base = request.getfixturevalue(dataset)
    found = taxi.zone_demand_forecast(spark, base).toPandas()
    zones = duck(base, "SELECT DISTINCT LocationID FROM taxi_zones")
    assert len(found) == len(zones) * 7 * 24 and found.forecast.min() >= 0 and found.notna().all().all()
    assert ((found.trips - found.forecast) ** 2).sum() <= ((found.trips - found.last_week) ** 2).sum()
    real = duck(base, """
        WITH t AS (SELECT DISTINCT *, tpep_pickup_datetime AS pickup FROM yellow_trips), g AS (SELECT DISTINCT *, lpep_pickup_datetime AS pickup FROM green_trips),
        u AS (SELECT PULocationID, pickup FROM t UNION ALL SELECT PULocationID, pickup FROM g)
        SELECT count(*) FILTER (pickup >= '2023-03-25' AND pickup < '2023-04-01') AS trips, count(*) FILTER (pickup >= '2023-03-18' AND pickup < '2023-03-25') AS last_week
        FROM u WHERE PULocationID IN (SELECT LocationID FROM taxi_zones)""")
    assert [found.trips.sum(), found.last_week.sum()] == real.iloc[0].tolist()
    assert set(found.day) == {dt.date(2023, 3, 25) + dt.timedelta(days=i) for i in range(7)}
