"""Jobs whose output is not fixed exactly: laws and independent checks."""

import numpy as np
from spindle.plans import rail, taxi


def test_growth_site_is_best_rectangle_by_brute_force(spark, sf01):
    got = rail.rail_growth_best_site(spark, sf01).first()
    r = rail.rail_coordinate_repair(spark, sf01).toPandas().dropna(subset=["latitude", "longitude"])
    st = r.groupby("station_number").agg(lat=("latitude", "min"), lon=("longitude", "min"))
    p22 = r[r.transaction_year == 2022].groupby("station_number").passage_cnt.sum()
    p21 = r[r.transaction_year == 2021].groupby("station_number").passage_cnt.sum()
    st["vote"] = np.sign(p22.reindex(st.index, fill_value=0) - p21.reindex(st.index, fill_value=0))
    g = 12
    def idx(x, lo, hi):
        return np.minimum(np.floor((x - lo) / ((hi - lo) / g)).astype(int), g - 1) if hi > lo else np.zeros(len(x), int)
    grid = np.zeros((g, g))
    np.add.at(grid, (idx(st.lat.to_numpy(), st.lat.min(), st.lat.max()), idx(st.lon.to_numpy(), st.lon.min(), st.lon.max())),
              st.vote.to_numpy())
    best = max(grid[t:b + 1, l:rr + 1].sum() for t in range(g) for b in range(t, g) for l in range(g) for rr in range(l, g))
    assert got["max"] == max(best, 0)
    if got["max"] > 0:
        assert grid[got.top_row:got.bottom_row + 1, got.left_col:got.right_col + 1].sum() == got["max"]


def test_demand_models(spark, sf01):
    out = taxi.hourly_demand_regression(spark, sf01).toPandas().set_index("model")
    assert list(out.index) == ["raw", "standardised", "pruned"]
    assert abs(out.loc["raw", "test_rmse"] - out.loc["standardised", "test_rmse"]) < 1e-6


def test_rental_models(spark, sf01):
    out = taxi.bike_rental_regression(spark, sf01).toPandas().set_index("model")
    assert abs(out.loc["raw", "test_rmse"] - out.loc["standardised", "test_rmse"]) < 1e-6
    assert out.loc["raw", "test_r2"] > 0 and out.loc["pruned", "features"] <= out.loc["raw", "features"]


# made-up names and complaints for the test
LEXICON = [("Oslo", None, "GPE"), ("Oslo Trust Bank", None, "ORG"), ("Ann Lee", None, "PERSON"), ("mice", "mouse", None)]
