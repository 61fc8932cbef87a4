"""Approximate nearest neighbours with a small-world graph for each shard.

Equal vectors are indexed once, with as many of their ids as a search can
return.  Distinct vectors are spread over shards of bounded size.  A shard's
graph has layers: every vector is in the lowest, and each higher one holds a
random share of the one below.  Neighbours are kept in flat arrays.  A search
walks down from the top layer and then spreads out on the lowest, and the
results of all shards are merged.
"""

from __future__ import annotations

from heapq import heappop, heappush, heapreplace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialise
from .frames import read_table

NEAREST = 5
QUERY_EVERY = 50
SHARD_VECTORS = 4096
#: Neighbours of a vector on the lowest layer; half as many on the others.
LINKS = 24
#: Vectors that a search keeps in view on the lowest layer.
BREADTH = 96
#: One vector in so many is also in the next higher layer.
THINNING = 16


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """The rows in double precision and with length one."""
    vectors = np.asarray(vectors, dtype=np.float64)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


class SmallWorld:
    """A layered neighbour graph over the unit vectors of one shard."""

    def __init__(self, units: np.ndarray, links: int = LINKS) -> None:
        self.units = units
        order = np.random.default_rng(len(units)).permutation(len(units))
        self.layers: list[np.ndarray] = []
        size = len(units)
        while True:
            members = order[:size]
            self.layers.append(self._link(members, links if not self.layers else links // 2))
            if size <= THINNING:
                break
            size = -(-size // THINNING)
        self.entry = int(order[0])

    def _link(self, members: np.ndarray, links: int) -> np.ndarray:
        """Flat neighbour array of a layer, -1 where there is none.

        Of a vector's nearest candidates, one is skipped if it is nearer to a
        chosen neighbour than to the vector, so links also lead out of clusters.
        Links go both ways while there is room.
        """
        table = np.full((len(self.units), 2 * links), -1, dtype=np.int32)
        used = np.zeros(len(self.units), dtype=np.int32)
        own = self.units[members]
        wide = min(len(members) - 1, 3 * links)
        for at in range(0, len(members) if wide > 0 else 0, 512):
            near = own[at:at + 512] @ own.T
            near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
            found = np.argpartition(-near, wide - 1, axis=1)[:, :wide]
            closeness = np.take_along_axis(near, found, axis=1)
            rank = np.argsort(-closeness, axis=1, kind="stable")
            found = np.take_along_axis(found, rank, axis=1)
            closeness = np.take_along_axis(closeness, rank, axis=1)
            for row, node in enumerate(members[at:at + 512]):
                among = own[found[row]] @ own[found[row]].T
                chosen: list[int] = []
                for i in range(wide):
                    if len(chosen) == links:
                        break
                    if not chosen or among[i, chosen].max() < closeness[row, i]:
                        chosen.append(i)
                rest = [i for i in range(wide) if i not in set(chosen)]
                chosen += rest[:max(0, links // 2 - len(chosen))]
                for other in members[found[row, chosen]]:
                    for a, b in ((node, other), (other, node)):
                        if used[a] < 2 * links and b not in table[a, :used[a]]:
                            table[a, used[a]] = b
                            used[a] += 1
        return table

    def search(self, query: np.ndarray, count: int, breadth: int = BREADTH) -> np.ndarray:
        """Numbers of the ``count`` nearest vectors found, nearest first."""
        best, near = self.entry, float(self.units[self.entry] @ query)
        for table in reversed(self.layers[1:]):
            while True:
                others = table[best][table[best] >= 0]
                if not len(others):
                    break
                scores = self.units[others] @ query
                top = int(scores.argmax())
                if scores[top] <= near:
                    break
                best, near = int(others[top]), float(scores[top])
        seen = np.zeros(len(self.units), dtype=bool)
        seen[best] = True
        todo, found = [(-near, best)], [(near, best)]
        table = self.layers[0]
        while todo:
            far, at = heappop(todo)
            if len(found) >= breadth and -far < found[0][0]:
                break
            others = table[at]
            others = others[(others >= 0) & ~seen[others]]
            seen[others] = True
            for score, other in zip((self.units[others] @ query).tolist(), others.tolist()):
                if len(found) < breadth:
                    heappush(found, (score, other))
                elif score > found[0][0]:
                    heapreplace(found, (score, other))
                else:
                    continue
                heappush(todo, (-score, other))
        return np.array([n for _, n in sorted(found, reverse=True)[:count]], dtype=np.int64)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector) without vectors that are null, zero or hold a null or non-finite number."""
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.where("""vec_id is not null and vector is not null
        and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))
        and exists(vector, x -> x != 0)""")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = NEAREST,
                    id_col: str = "vec_id", vector_col: str = "embedding",
                    shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest vectors found for each query.

    ``queries`` (vec_id, vector) are never their own neighbours.  Nearness is the
    cosine in double precision; ties go to the smaller id.  Repeated rows count
    once, and of several vectors with one id the nearest.  Vectors of another length than the query's
    are no candidates.  Fewer vectors than ``count`` give fewer rows.
    """
    rows = usable_vectors(vectors, id_col, vector_col).distinct()
    turn = F.row_number().over(Window.partitionBy("key", "vector").orderBy("vec_id"))
    firsts = (rows.withColumn("key", F.xxhash64("vector")).withColumn("turn", turn)
              .where(F.col("turn") <= count + 1)
              .groupBy("key", "vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    firsts = materialise(firsts.withColumn("width", F.size("vector")), "distinct-vectors")
    shards = max(1, -(-firsts.count() // shard_vectors))
    spread = firsts.withColumn("shard", F.pmod(F.col("key"), F.lit(shards)))
    asked = queries.distinct().withColumn("width", F.size("vector")).withColumn(
        "shard", F.expr(f"explode(sequence(0L, {shards - 1}L))"))

    def search(_: tuple, index: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(index) and len(wanted):
            index = index.sort_values("key")
            units = unit_rows(np.stack(index["vector"]))
            ids = index["ids"].tolist()
            graph = SmallWorld(units)
            for query, unit in zip(wanted["vec_id"], unit_rows(np.stack(wanted["vector"]))):
                hits = graph.search(unit, count + 1)
                near: dict[int, float] = {}
                for far, i in sorted((-float(s), int(i)) for s, n in zip(units[hits] @ unit, hits)
                                     for i in ids[n] if i != query):
                    near.setdefault(i, -far)
                found += [(query, i, score) for i, score in list(near.items())[:count]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    hits = spread.groupBy("shard", "width").cogroup(asked.groupBy("shard", "width")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    hits = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")


def neighbours_of_every_fiftieth(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    vectors = read_table(spark, tables, "embeddings")
    queries = usable_vectors(vectors, "vec_id", "embedding").where(F.col("vec_id") % QUERY_EVERY == 0)
    return nearest_vectors(vectors, queries)
