"""Learn player preferences from play counts alone, using implicit-feedback matrix factorization (Hu et al., 2008)."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from pickwise.concurrency import run_concurrently
from pickwise.operators.joins import join_lookup
from pickwise.operators.ordered import with_position
from pickwise.operators.relational import top_n_per_group
from pickwise.rules import RECOMMENDATIONS
from pickwise.sources import files
from pickwise.sources.scratch import materialize

# Champions are scored in batches of this size to bound memory use per task.
CHAMPIONS_PER_BATCH = 2_000

_SHORTLIST_SCHEMA = "player_id string, champion string, score double"
_PLAYERS_PER_BLOCK = 10_000
# Once there is one block per core, blocks grow toward this size before more are added.
_MAX_PLAYERS_PER_BLOCK = 1_000_000


@dataclass(frozen=True)
class LatentFactorModel:
    """Player and champion factors, scored by dot product. `pool` lists a player's champions in the training data."""

    players: DataFrame
    champions: DataFrame

    @classmethod
    def train(
        cls,
        history: DataFrame,
        folder: str,
        rank: int = 10,
        regularization: float = 0.3,
        max_iter: int = 5,
    ) -> Self:
        """Fit and save the model. Ids are assigned in name order, so training is deterministic."""
        spark = history.sparkSession
        play_count_map = expr(
            "map_from_entries(collect_list(struct(champion, count))) AS plays"
        )
        plays = (
            history.groupBy("player_id", "champion")
            .count()
            .groupBy("player_id")
            .agg(play_count_map)
        )
        plays = materialize(plays, "plays")
        champion_names = plays.selectExpr(
            "explode(map_keys(plays)) AS champion"
        ).distinct()
        players, champions = run_concurrently(
            spark,
            lambda: with_position(plays, ["player_id"]).withColumnRenamed(
                "position", "user"
            ),
            lambda: with_position(champion_names, ["champion"]).withColumnRenamed(
                "position", "item"
            ),
        )
        als = ALS(
            rank=rank,
            maxIter=max_iter,
            regParam=regularization,
            implicitPrefs=True,
            seed=0,
        )
        user_factors, item_factors = _factorize(als, players, champions)
        player_factors = players.join(user_factors.toDF("user", "vector"), "user")
        player_factors = player_factors.selectExpr(
            "player_id", "map_keys(plays) AS pool", "vector"
        )
        champion_factors = champions.join(item_factors.toDF("item", "vector"), "item")
        run_concurrently(
            spark,
            lambda: files.write_parquet(player_factors, f"{folder}/players"),
            lambda: files.write_parquet(champion_factors, f"{folder}/champions"),
        )
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved model from `folder`."""
        player_reader = spark.read.schema(
            "player_id string, pool array<string>, vector array<float>"
        )
        champion_reader = spark.read.schema(
            "item bigint, champion string, vector array<float>"
        )
        return cls(
            player_reader.parquet(f"{folder}/players"),
            champion_reader.parquet(f"{folder}/champions"),
        )

    def recommend(
        self, count: int = RECOMMENDATIONS, batch_size: int = CHAMPIONS_PER_BATCH
    ) -> DataFrame:
        """Return each player's `count` highest-scoring champions outside their pool.

        Each player block is cogrouped with each champion batch and scored by matrix multiplication in one task, so
        only the top candidates are emitted as rows.
        """
        num_blocks = self.players.count() // _PLAYERS_PER_BLOCK + 1
        num_batches = self.champions.count() // batch_size + 1
        players = self.players.selectExpr(
            f"pmod(xxhash64(player_id), {num_blocks}) AS block",
            f"explode(sequence(0L, {num_batches - 1})) AS batch",
            "*",
        )
        champions = self.champions.selectExpr(
            f"explode(sequence(0L, {num_blocks - 1})) AS block",
            f"item DIV {batch_size} AS batch",
            "*",
        )
        cogrouped = players.groupBy("block", "batch").cogroup(
            champions.groupBy("block", "batch")
        )
        candidates = cogrouped.applyInPandas(
            lambda block, batch: _top_unplayed_champions(
                block, batch.sort_values("item"), count
            ),
            _SHORTLIST_SCHEMA,
        )
        recommendations = top_n_per_group(
            candidates, ["player_id"], [desc("score"), "champion"], count
        )
        return recommendations.select("player_id", "rank", "champion", "score")


def _factorize(
    als: ALS, players: DataFrame, champions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the player and champion factors as (id, vector) DataFrames."""
    player_count = players.count()
    if player_count == 0:
        empty_factors = players.selectExpr("user", "array(0F)")
        return empty_factors, empty_factors
    num_cores = players.sparkSession.sparkContext.defaultParallelism
    num_blocks = min(
        player_count // _PLAYERS_PER_BLOCK + 2,
        num_cores + player_count // _MAX_PLAYERS_PER_BLOCK,
    )
    ratings = players.selectExpr("user", "explode(plays) AS (champion, rating)")
    als = als.setNumUserBlocks(num_blocks).setNumItemBlocks(
        min(num_blocks, champions.count())
    )
    model = als.fit(join_lookup(ratings, champions, ["champion"]))
    return model.userFactors, model.itemFactors


def _top_unplayed_champions(
    players: pd.DataFrame, champions: pd.DataFrame, count: int
) -> pd.DataFrame:
    if players.empty or champions.empty:
        return pd.DataFrame()
    champion_names = pd.Index(champions["champion"])
    scores = (
        np.stack(players["vector"]).astype(float)
        @ np.stack(champions["vector"]).astype(float).T
    )
    played_rows = np.repeat(np.arange(len(players)), players["pool"].map(len))
    played_cols = champion_names.get_indexer(np.concatenate(players["pool"].to_list()))
    scores[played_rows[played_cols >= 0], played_cols[played_cols >= 0]] = -np.inf
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :count]
    candidates = pd.DataFrame(
        {
            "player_id": np.repeat(
                players["player_id"].to_numpy(), top_indices.shape[1]
            ),
            "champion": champion_names[top_indices.ravel()],
            "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
        }
    )
    return candidates[np.isfinite(candidates["score"])]
