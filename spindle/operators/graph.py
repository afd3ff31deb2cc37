"""Graph operators on edge tables.

``maximal_cliques`` runs one Bron-Kerbosch search per vertex: vertex v owns
the cliques whose earliest member (by degree, then name) is v, so every
maximal clique is reported exactly once, and each task only sees v's
neighbourhood.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every non-loop edge, once each."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    return e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def _bron_kerbosch(adj: dict, r: list, p: set, x: set, out: list) -> None:
    if not p and not x:
        if len(r) >= 2:
            out.append(sorted(r))
        return
    pivot = max(p | x, key=lambda u: len(adj.get(u, set()) & p))
    for v in list(p - adj.get(pivot, set())):
        nv = adj.get(v, set())
        _bron_kerbosch(adj, r + [v], p & nv, x & nv, out)
        p = p - {v}
        x = x | {v}


def maximal_cliques(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """All maximal cliques of two or more vertices, as (members sorted, size)."""
    e = undirected(edges, src, dst)
    deg = e.groupBy("a").agg(F.count(F.lit(1)).alias("d"))
    keyed = e.join(deg, "a").withColumnRenamed("d", "da").join(
        deg.select(F.col("a").alias("b"), F.col("d").alias("db")), "b"
    )
    nbrs = e.groupBy("a").agg(F.collect_list("b").alias("nb"))
    # for each vertex v and neighbour u: u's neighbours, so v's task can see edges inside N(v)
    rows = keyed.join(nbrs.select(F.col("a").alias("b"), F.col("nb").alias("nb_u")), "b").select(
        F.col("a").alias("v"), F.col("da").alias("dv"), F.col("b").alias("u"), F.col("db").alias("du"), "nb_u"
    )

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        v = pdf.v.iloc[0]
        kv = (int(pdf.dv.iloc[0]), v)
        nv = set(pdf.u)
        adj = {u: set(nb) & nv for u, nb in zip(pdf.u, pdf.nb_u)}
        later = {u for u, d in zip(pdf.u, pdf.du) if (int(d), u) > kv}
        earlier = nv - later
        out: list = []
        _bron_kerbosch(adj, [v], later, earlier, out)
        return pd.DataFrame({
            "members": pd.Series(out, dtype=object),
            "size": pd.Series([len(c) for c in out], dtype="int32"),
        })

    return rows.groupBy("v").applyInPandas(search, "members array<string>, size int")
