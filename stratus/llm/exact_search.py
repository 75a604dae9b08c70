"""Exact search for the largest inner products, with a cover tree on either side.

Queries and candidates are dealt into blocks, and each pair of blocks is searched on its own.
In a block, both sides become cover trees. A pair of nodes is skipped if no inner product
between them, bounded by their centres and covering radii, can reach the worst kth score of
the queries below. The best of all blocks are then merged."""

from __future__ import annotations

from dataclasses import dataclass, field

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block of candidates and of queries, on average, and points of a leaf.
BLOCK, QUERY_BLOCK, LEAF = 16_384, 4_096, 64


@dataclass
class Node:
    """Points whose distance from `centre` is at most `radius`."""

    centre: np.ndarray
    radius: float
    points: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, points: np.ndarray | None = None, scale: float | None = None) -> Node:
    """A tree over the rows of `vectors`: the centres of a node's children are over half its
    scale apart and cover its points within half its scale."""
    points = np.arange(len(vectors)) if points is None else points
    own = vectors[points]
    centre = own[0]
    distance = np.sqrt(((own - centre) ** 2).sum(axis=1))
    node = Node(centre, float(distance.max()) * (1 + 1e-9), points)
    if len(points) <= LEAF or node.radius == 0:
        return node
    scale = min(scale or node.radius, node.radius) / 2
    nearest, chosen = distance, np.zeros(len(points), np.int64)
    count = 1
    while (far := nearest > scale).any():
        if count > 32:  # points that spread evenly in many dimensions: a node per half
            break
        next_ = int(nearest.argmax())
        distance = np.sqrt(((own - own[next_]) ** 2).sum(axis=1))
        closer = distance < nearest
        nearest, chosen = np.where(closer, distance, nearest), np.where(closer, count, chosen)
        count += 1
    node.children = [cover_tree(vectors, points[chosen == i], scale) for i in range(count)]
    return node


def search(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the k largest inner products of each query, ties to smaller ids;
    missing ones have score -inf. Exact for integers below 2^53."""
    best = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bound(q: Node, v: Node) -> float:
        return float(q.centre @ v.centre + np.linalg.norm(q.centre) * v.radius + np.linalg.norm(v.centre) * q.radius + q.radius * v.radius) * (1 + 1e-9) + 1e-6

    top = cover_tree(vectors)
    groups = [cover_tree(queries)]
    while groups:
        group = groups.pop()
        if group.children:
            groups += group.children
            continue
        # The node of candidates that may hold the largest products comes first.
        order, count = [(-bound(group, top), 0, top)], 1
        rows = group.points
        while order:
            most, _, node = heapq.heappop(order)
            if -most < best[rows, -1].min():
                break
            if node.children:
                for child in node.children:
                    heapq.heappush(order, (-bound(group, child), count, child))
                    count += 1
                continue
            scores = np.concatenate([best[rows], queries[rows] @ vectors[node.points].T], axis=1)
            candidates = np.concatenate([found[rows], np.broadcast_to(ids[node.points], (len(rows), len(node.points)))], axis=1)
            first = np.lexsort((candidates, -scores))[:, :k]
            best[rows] = np.take_along_axis(scores, first, 1)
            found[rows] = np.take_along_axis(candidates, first, 1)
    return found, best


def _rows(values: pa.ChunkedArray) -> np.ndarray:
    lists = values.combine_chunks()
    return np.asarray(lists.flatten(), float).reshape(len(lists), -1)


def _searcher(k: int):
    def search_block(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return pa.table({"query": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        found, best = search(_rows(queries.column("vector")), _rows(candidates.column("vector")), np.asarray(candidates.column("vec_id")), k)
        row, rank = np.nonzero(np.isfinite(best))
        return pa.table({"query": queries.column("query").take(pa.array(row)), "vec_id": pa.array(found[row, rank]), "score": pa.array(best[row, rank].astype(np.int64))})

    return search_block


def largest_products(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """For each row of `vectors` (vec_id, vector: array of integers) for which the SQL
    condition `is_query` holds: query_id, rank (from 1), vec_id and score of the k other rows
    with the largest inner product, ties to the smaller vec_id; all of them if there are
    fewer. Null ids and null vectors take no part, and only vectors of equal length meet.
    Rows that repeat a vec_id count once; with different vectors, the smallest is taken."""
    vectors = vectors.filter("vec_id is not null and vector is not null and size(vector) > 0").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    # Of equal vectors, only the k + 1 smallest ids can be in an answer, and one query answers
    # for all: a vector that fills a third of the table is searched once.
    same = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    candidates = vectors.withColumn("_same", same).filter(F.col("_same") <= k + 1).drop("_same")
    asked = vectors.filter(is_query)
    queries = asked.groupBy("vector").agg(F.min("vec_id").alias("query"))
    n = vectors.count()
    blocks, query_blocks = max(1, -(-n // BLOCK)), max(1, -(-n // 50 // QUERY_BLOCK))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    cell = [F.size("vector").alias("length"), "query_block", "block"]
    left = queries.select("*", F.pmod(F.xxhash64("query"), F.lit(query_blocks)).cast("int").alias("query_block"), every(blocks).alias("block")).select("query", "vector", *cell)
    right = candidates.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), every(query_blocks).alias("query_block")).select("vec_id", "vector", *cell)
    keys = ["length", "query_block", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_searcher(k + 1), "query long, vec_id long, score long")
    order = lambda by: F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), "vec_id"))
    found = found.withColumn("_rank", order("query")).filter(F.col("_rank") <= k + 1).drop("_rank")
    answers = asked.select(F.col("vec_id").alias("query_id"), "vector").join(queries, "vector").select("query_id", "query").join(found, "query").filter("query_id <> vec_id")
    return answers.withColumn("rank", order("query_id")).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
