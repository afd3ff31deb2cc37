"""Artists, rail, lyrics and play-by-play jobs against DuckDB SQL and brute force."""

import itertools

import numpy as np
import pytest

from spindle.operators import graph
from spindle.plans import artists as ar
from spindle.plans import plays as pl
from spindle.plans import rail as rl
from tests.helpers import assert_same_rows, duck


def test_paired_tests_match_sql_and_p_values(spark, sf01):
    from spindle.functions import distributions as D

    got = rl.rail_age_paired_tests(spark, sf01).toPandas()
    exp = duck(sf01, rl.RAIL_AGE_PAIRED_TESTS_SQL)
    assert_same_rows(got.drop(columns=["p_value"]), exp, digits=8)
    ok = got.t_stat.notna()
    assert np.allclose(got.p_value[ok], D.t_two_sided_p(got.t_stat[ok], got.df[ok]), rtol=1e-9)


def _brute_cliques(edges):
    nodes = sorted({n for e in edges for n in e})
    adj = {n: set() for n in nodes}
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    cliques = []
    for r in range(len(nodes), 1, -1):
        for combo in itertools.combinations(nodes, r):
            if all(b in adj[a] for a, b in itertools.combinations(combo, 2)):
                if not any(set(combo) < set(c) for c in cliques):
                    cliques.append(combo)
    return sorted(list(c) for c in cliques)


def test_maximal_cliques_small_graph(spark):
    edges = [("A", "B"), ("B", "C"), ("A", "C"), ("C", "D"), ("D", "E"), ("E", "F"), ("D", "F"), ("C", "E"), ("G", "H")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = sorted(list(r.members) for r in graph.maximal_cliques(df).collect())
    assert got == _brute_cliques(edges)


def test_player_cliques_match_brute_force(spark, sf01):
    pairs = pl.player_interaction_pairs(spark, sf01).toPandas()
    edges = list(zip(pairs.player_a, pairs.player_b))
    got = sorted(list(r.members) for r in pl.player_maximal_cliques(spark, sf01).collect())
    if len(edges) <= 60:
        assert got == _brute_cliques(edges)
    for c in got:
        assert all((a, b) in set(edges) for a, b in itertools.combinations(c, 2))


def test_recommender_laws(spark, sf01):
    recs = ar.artist_tag_recommender(spark, sf01).toPandas()
    assert (recs.mbid != recs.rec_mbid).all()
    assert recs.groupby("mbid")["rank"].max().max() <= 5


def test_team_groups(spark, sf01):
    g = pl.team_conference_clusters(spark, sf01).toPandas()
    assert set(g.group) == {0, 1}


@pytest.mark.parametrize("job", [ar.nearest_listener_artists, pl.player_interaction_pairs, rl.rail_age_station_distribution])
def test_results_do_not_depend_on_partitioning(spark, sf01, job):
    a = job(spark, sf01).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = job(spark, sf01).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(a, b)
