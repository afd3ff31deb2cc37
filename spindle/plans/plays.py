"""Basketball play-by-play: role counts, wins, player and team interaction
graphs, maximal cliques and a two-way team clustering.

A play names up to three player roles. Pair counts are built by exploding
each play into its role pairs and grouping, so the work is linear in plays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.operators.features import sparse_vector, value_codes
from spindle.operators.graph import maximal_cliques
from spindle.operators.hierarchy import cut_tree, merge_tree
from spindle.operators.models import kmeans_best
from spindle.operators.ranking import top_k
from spindle.session import checkpointed
from spindle.sources.tables import read_table

MIN_PAIR_PLAYS = 5
STRONG_TEAM_TOTAL = 500
#: Numbers in a player's profile at most; cluster centres of this size reach the driver in every pass.
PROFILE_WIDTH = 2048


def plays(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "game_plays")


def player_role_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assists, blocks and rebounds per player in regular-season games."""
    p = plays(spark, base_dir).where(F.col("game_type") == "regular")
    roles = p.select(F.explode(F.array(
        F.struct(F.when(F.col("event_kind") == "shot_made", F.col("player2_name")).alias("player"), F.lit("a").alias("r")),
        F.struct(F.when(F.col("event_kind") == "shot_missed", F.col("player3_name")).alias("player"), F.lit("b").alias("r")),
        F.struct(F.when(F.col("event_kind") == "rebound", F.col("player1_name")).alias("player"), F.lit("r").alias("r")),
    )).alias("s")).select("s.*").where(F.col("player").isNotNull())
    return roles.groupBy("player").agg(
        F.count_if(F.col("r") == "a").alias("assists"),
        F.count_if(F.col("r") == "b").alias("blocks"),
        F.count_if(F.col("r") == "r").alias("rebounds"),
    )


def team_win_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct games won per team and game type, from end-of-game rows."""
    p = plays(spark, base_dir).where((F.col("event_kind") == "end_game") & F.col("winning_team").isNotNull())
    return p.groupBy("game_type", F.col("winning_team").alias("team")).agg(F.countDistinct("game_id").alias("wins"))


def player_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unordered (player 1, player 2) and (player 1, player 3) pairs per play, once per play."""
    p = plays(spark, base_dir)

    def pair(other: str):
        a, b = F.col("player1_name"), F.col(other)
        ok = a.isNotNull() & b.isNotNull() & (a != b)
        return F.when(ok, F.struct(F.least(a, b).alias("player_a"), F.greatest(a, b).alias("player_b")))

    pairs = p.select(
        "game_id", "eventnum",
        F.explode(F.array_distinct(F.array_compact(F.array(pair("player2_name"), pair("player3_name"))))).alias("s"),
    )
    return pairs.select("game_id", "eventnum", "s.*")


def player_interaction_pairs(spark: SparkSession, base_dir: str, min_plays: int = MIN_PAIR_PLAYS) -> DataFrame:
    """Player pairs linked by at least ``min_plays`` plays."""
    return (
        player_pairs(spark, base_dir).groupBy("player_a", "player_b").agg(F.count(F.lit(1)).alias("plays"))
        .where(F.col("plays") >= min_plays)
    )


def team_interaction_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """M + transpose(M) of team codes over role pairs (1,2), (1,3), (2,3) of each play."""
    p = plays(spark, base_dir)

    def team(i: int):
        return F.when(F.col(f"player{i}_name").isNotNull(), F.col(f"player{i}_team"))

    cells = []
    for x, y in [(1, 2), (1, 3), (2, 3)]:
        ok = team(x).isNotNull() & team(y).isNotNull()
        cells.append(F.when(ok, F.struct(team(x).alias("team_a"), team(y).alias("team_b"))))
        cells.append(F.when(ok, F.struct(team(y).alias("team_a"), team(x).alias("team_b"))))
    e = p.select(F.explode(F.array_compact(F.array(*cells))).alias("s")).select("s.*")
    return e.groupBy("team_a", "team_b").agg(F.count(F.lit(1)).alias("value"))


def strong_team_subgraph(spark: SparkSession, base_dir: str, threshold: int = STRONG_TEAM_TOTAL) -> DataFrame:
    """Cells between teams whose row total is strictly above the threshold."""
    m = team_interaction_matrix(spark, base_dir)
    strong = m.groupBy("team_a").agg(F.sum("value").alias("t")).where(F.col("t") > threshold).select("team_a")
    kept = m.join(strong, "team_a", "left_semi")
    return kept.join(strong.withColumnRenamed("team_a", "team_b"), "team_b", "left_semi").select("team_a", "team_b", "value")


def player_maximal_cliques(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximal cliques (two or more players) of the strong player-pair graph."""
    edges = player_interaction_pairs(spark, base_dir).select(F.col("player_a").alias("src"), F.col("player_b").alias("dst"))
    return maximal_cliques(edges)


def profile_clusters(profiles: DataFrame, k: int, seeds: Sequence[int] = range(1, 9)) -> DataFrame:
    """``profiles`` (``player``, ``total``, ``features``) with a ``cluster`` of similar ones.

    The best of several k-means runs. A run can leave clusters empty, for example if
    profiles are equal; players with companions then get a cluster of their own, so
    there are ``k`` clusters or one per player.
    """
    model, _ = kmeans_best(profiles, "features", k, seeds)
    found = checkpointed(model.transform(profiles).drop("features"))
    missing = min(k, found.count()) - found.select("cluster").distinct().count()
    if missing == 0:
        return found
    spare = found.withColumn("place", F.row_number().over(Window.partitionBy("cluster").orderBy(F.desc("total"), "player"))).where("place > 1")
    alone = top_k(spare, [], [F.desc("total"), F.col("player")], missing, "extra").select("player", "extra")
    return found.join(alone, "player", "left").withColumn("cluster", F.coalesce(F.col("extra") + k, "cluster")).drop("extra")


def player_team_recovery(spark: SparkSession, base_dir: str, k: int = 30) -> DataFrame:
    """Players clustered by whom they interact with, and whether a cluster's main team is theirs.

    With more than ``PROFILE_WIDTH`` players, several share a place in the profiles, each
    with a sign of its own. That keeps the distances between profiles but for a few percent.
    """
    p = plays(spark, base_dir)
    roles = [(F.col(f"player{i}_name").alias("player"), F.col(f"player{i}_team").alias("team")) for i in (1, 2, 3)]

    def main_team(rows: DataFrame, key: str) -> DataFrame:
        counts = rows.where("team IS NOT NULL").groupBy(key, "team").agg(F.count("*").alias("n"))
        return counts.groupBy(key).agg(F.min(F.struct((-F.col("n")).alias("n"), "team"))["team"].alias("team"))

    meetings = []
    for x, y in ((1, 2), (1, 3), (2, 3)):
        a, b = F.col(f"player{x}_name"), F.col(f"player{y}_name")
        meetings += [F.when(a != b, F.struct(m.alias("player"), n.alias("other"))) for m, n in ((a, b), (b, a))]
    met = p.select(F.explode(F.array_compact(F.array(*meetings))).alias("m")).groupBy("m.player", "m.other").agg(F.count("*").alias("n"))
    met = checkpointed(met)
    codes = checkpointed(value_codes(met, ["player"]).select(F.col("value").alias("other"), "code"))
    width = codes.count()
    if width == 0:
        return spark.createDataFrame([], "player string, total long, team string, cluster int, cluster_team string, matches boolean")
    cells = met.join(codes, "other").select("player", "n", "code", F.col("n").cast("double").alias("value"))
    if width > PROFILE_WIDTH:
        mixed = F.xxhash64("code")
        signed = F.when(mixed < 0, -F.col("value")).otherwise(F.col("value"))
        cells = cells.select("player", "n", F.pmod(mixed, F.lit(PROFILE_WIDTH)).cast("int").alias("code"), signed.alias("value"))
        cells = cells.groupBy("player", "code").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
    profile = F.sort_array(F.collect_list(F.struct("code", "value")))
    profiles = cells.groupBy("player").agg(F.sum("n").alias("total"), profile.alias("cells"))
    sparse = sparse_vector(min(width, PROFILE_WIDTH))(F.col("cells.code"), F.col("cells.value"))
    clusters = profile_clusters(profiles.select("player", "total", sparse.alias("features")).coalesce(8), k)
    seen = p.select(F.explode(F.array(*[F.struct(*r) for r in roles])).alias("r")).select("r.*").where("player IS NOT NULL")
    players = checkpointed(clusters.join(main_team(seen, "player"), "player", "left"))
    named = players.join(main_team(players, "cluster").withColumnRenamed("team", "cluster_team"), "cluster", "left")
    matches = F.coalesce(F.col("team") == F.col("cluster_team"), F.lit(False)).alias("matches")
    return named.select("player", "total", "team", F.col("cluster").cast("int"), "cluster_team", matches)


def team_conference_clusters(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """Two groups of teams by Ward clustering of their interaction-matrix rows."""
    matrix = checkpointed(team_interaction_matrix(spark, base_dir))
    codes = checkpointed(value_codes(matrix, ["team_a"]).select(F.col("value").alias("team"), F.col("code").cast("long").alias("id")))
    cells = matrix.join(codes.select(F.col("team").alias("team_b"), "id"), "team_b").groupBy("team_a").agg(
        F.sort_array(F.collect_list(F.struct("id", F.col("value").cast("double").alias("value")))).alias("cells")
    )
    dense = vector_to_array(sparse_vector(codes.count())(F.col("cells.id"), F.col("cells.value")))
    rows = cells.join(codes.withColumnRenamed("team", "team_a"), "team_a").select("id", dense.alias("x"))
    found = cut_tree(checkpointed(merge_tree(rows, "id", "x", "ward")), codes, k)
    # k rows at most.
    numbers = found.select("cluster").distinct().select("cluster", (F.row_number().over(Window.orderBy("cluster")) - 1).alias("group"))
    return found.join(numbers, "cluster").join(codes, "id").select("team", "group")


# ---------------------------------------------------------------- expected results in DuckDB SQL

PLAYER_ROLE_COUNTS_SQL = """
WITH r AS (
  SELECT player2_name AS player, 'a' AS r FROM game_plays WHERE game_type = 'regular' AND event_kind = 'shot_made'
  UNION ALL SELECT player3_name, 'b' FROM game_plays WHERE game_type = 'regular' AND event_kind = 'shot_missed'
  UNION ALL SELECT player1_name, 'r' FROM game_plays WHERE game_type = 'regular' AND event_kind = 'rebound')
SELECT player, COUNT(*) FILTER (WHERE r = 'a') AS assists, COUNT(*) FILTER (WHERE r = 'b') AS blocks,
       COUNT(*) FILTER (WHERE r = 'r') AS rebounds
FROM r WHERE player IS NOT NULL GROUP BY player
"""

TEAM_WIN_COUNTS_SQL = """
SELECT game_type, winning_team AS team, COUNT(DISTINCT game_id) AS wins FROM game_plays
WHERE event_kind = 'end_game' AND winning_team IS NOT NULL GROUP BY 1, 2
"""

PLAYER_INTERACTION_PAIRS_SQL = """
WITH p AS (
  SELECT game_id, eventnum, least(player1_name, player2_name) AS a, greatest(player1_name, player2_name) AS b FROM game_plays
  WHERE player1_name IS NOT NULL AND player2_name IS NOT NULL AND player1_name <> player2_name
  UNION
  SELECT game_id, eventnum, least(player1_name, player3_name), greatest(player1_name, player3_name) FROM game_plays
  WHERE player1_name IS NOT NULL AND player3_name IS NOT NULL AND player1_name <> player3_name)
SELECT a AS player_a, b AS player_b, COUNT(*) AS plays FROM p GROUP BY 1, 2 HAVING COUNT(*) >= 5
"""

_TEAM_PAIRS = " UNION ALL ".join(
    f"SELECT player{x}_team AS x, player{y}_team AS y FROM game_plays WHERE player{x}_name IS NOT NULL "
    f"AND player{y}_name IS NOT NULL AND player{x}_team IS NOT NULL AND player{y}_team IS NOT NULL"
    for x, y in [(1, 2), (1, 3), (2, 3)]
)

TEAM_INTERACTION_MATRIX_SQL = f"""
WITH p AS ({_TEAM_PAIRS}), c AS (SELECT x AS team_a, y AS team_b FROM p UNION ALL SELECT y, x FROM p)
SELECT team_a, team_b, COUNT(*) AS value FROM c GROUP BY 1, 2
"""

STRONG_TEAM_SUBGRAPH_SQL = f"""
WITH m AS ({TEAM_INTERACTION_MATRIX_SQL}),
s AS (SELECT team_a FROM m GROUP BY team_a HAVING SUM(value) > 500)
SELECT team_a, team_b, value FROM m WHERE team_a IN (SELECT team_a FROM s) AND team_b IN (SELECT team_a FROM s)
"""
