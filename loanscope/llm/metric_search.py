"""Exact top-k search by inner product with M-trees.

The vectors are dealt evenly over many M-trees: pages of up to ``PAGE`` entries
around a centre, with a covering radius and every entry's distance to the centre
above it. A search opens the most promising page first and stops when no page
left can improve the result. For a query q and a vector x below centre c,
q·x <= q·c + |q| |x - c|, so stored distances rule out pages and vectors before
their own product with the query is computed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAGE = 256
TREE_VECTORS = 4096
QUERY_BLOCK = 4096
# Searches are short on data and long on work, so each gets a task up to this number.
MAX_TASKS = 20_000


class Page:
    """A node: a leaf holds vectors, an inner page other pages, each with its distance to ``centre``."""

    __slots__ = ("centre", "radius", "distances", "pages", "centres", "radii", "ids", "vectors")

    def __init__(self, centre: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 random: np.random.Generator):
        away = np.sqrt(((vectors - centre) ** 2).sum(axis=1))
        self.centre, self.radius, self.pages = centre, float(away.max()), []
        if len(ids) <= PAGE:
            self.ids, self.vectors, self.distances = ids, vectors, away
            return
        parts = min(PAGE, 2 * -(-len(ids) // PAGE))
        if self.radius:
            centres = vectors[random.choice(len(ids), parts, replace=False)]
            nearest = ((vectors ** 2).sum(axis=1)[:, None] - 2 * (vectors @ centres.T)
                       + (centres ** 2).sum(axis=1)).argmin(axis=1)
        else:  # equal vectors
            nearest = np.zeros(len(ids), int)
        if (nearest == nearest[0]).all():  # no centre parts them: by position
            nearest = np.arange(len(ids)) * parts // len(ids)
        for i in np.unique(nearest):
            own = vectors[nearest == i]
            self.pages.append(Page(own[0], ids[nearest == i], own, random))
        self.centres = np.stack([p.centre for p in self.pages])
        self.radii = np.array([p.radius for p in self.pages])
        self.distances = np.sqrt(((self.centres - centre) ** 2).sum(axis=1))


def search(root: Page, query: np.ndarray, own_id: int, k: int) -> list[tuple[int, int]]:
    """The ``k`` best (score, -id) of a tree for one query; ties go to the smaller id."""
    norm, order, best = float(np.sqrt((query ** 2).sum())) * (1 + 1e-9), count(), []
    product = float(query @ root.centre)
    todo = [(-(product + norm * root.radius), next(order), product, root)]
    while todo:
        bound, _, product, page = heapq.heappop(todo)
        least = best[0][0] if len(best) == k else -np.inf
        if -bound + 1 < least:
            break
        # What the parent's product and the stored distances allow at most.
        most = product + norm * page.distances + 1
        if page.pages:
            near = np.flatnonzero(most + norm * page.radii >= least)
            products = page.centres[near] @ query
            bounds = products + norm * page.radii[near]
            for i, product, bound in zip(near.tolist(), products.tolist(), bounds.tolist()):
                if bound + 1 >= least:
                    heapq.heappush(todo, (-bound, next(order), product, page.pages[i]))
            continue
        near = np.flatnonzero(most >= least)
        scores = (page.vectors if len(near) == len(most) else page.vectors[near]) @ query
        good = scores >= least
        for score, vec_id in zip(scores[good].tolist(), page.ids[near][good].tolist()):
            if vec_id != own_id:
                entry = (score, -vec_id)
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
    return best


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Both tables hold ``vec_id`` and ``vector``, an array of whole numbers of one
    length; other columns are ignored. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller id, and a vector with the
    query's own id is no candidate. Rows with a null id or vector take no part.
    Queries meet the trees in blocks, so neither side has to fit anywhere whole.
    """
    vectors = vectors.select("vec_id", "vector").dropna()
    queries = queries.select("vec_id", "vector").dropna()
    trees = max(1, round(vectors.count() / TREE_VECTORS))
    blocks = max(1, round(queries.count() / QUERY_BLOCK))

    # Keys of one type on both sides: equal numbers of other types go to other tasks.
    def one_of(n: int) -> F.Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(side: DataFrame, tree: F.Column, block: F.Column) -> DataFrame:
        return side.select("*", tree.alias("tree")).select("*", block.alias("block"))

    left = dealt(vectors, one_of(trees), every(blocks))
    right = dealt(queries, every(trees), one_of(blocks))

    def answer(key: tuple, stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(stored) and len(asked):
            stored = stored.sort_values("vec_id")
            data, asks = np.stack(stored["vector"].to_list()), np.stack(asked["vector"].to_list())
            # Products of floats are faster, and exact as long as sums stay below 2^53.
            if data.shape[1] * float(np.abs(data).max()) * float(np.abs(asks).max()) < 2 ** 53:
                data, asks = data.astype(float), asks.astype(float)
            root = Page(data[0], stored["vec_id"].to_numpy(), data, np.random.default_rng(0))
            for query_id, query in zip(asked["vec_id"], asks):
                out += [(query_id, -i, int(s)) for s, i in search(root, query, query_id, k)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"], dtype="int64")

    tasks = min(trees * blocks, MAX_TASKS)
    left, right = (side.repartition(tasks, "tree", "block") for side in (left, right))
    found = left.groupBy("tree", "block").cogroup(right.groupBy("tree", "block")).applyInPandas(
        answer, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def whole_numbers(table: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``, the floor of every ``embedding`` component times ``scale``.

    An embedding that is null or holds a null or non-finite component gives no row.
    """
    x = F.col("embedding")
    fit = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    return table.where(fit).select("vec_id", F.transform(
        x, lambda v: F.floor(v.cast("double") * scale).cast("bigint")).alias("vector"))
