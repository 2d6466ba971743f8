"""Exact top-k search by inner product, as a Voronoi join."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.storage import staged

SLICE = 8192
BLOCK = 65536
QUERIES_AT_ONCE = 512


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of integers as rows; shorter ones are filled up with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.asarray(lists.value_lengths()).astype(np.int64)
    flat = np.asarray(lists.flatten())
    out = np.zeros((len(lists), width), np.int64)
    row = np.repeat(np.arange(len(lists)), sizes)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


@dataclass
class Cells:
    """Pivots in the space where a larger inner product is a smaller distance.

    A stored vector x gets one more component, sqrt(longest - |x|^2), and a query gets 0.
    Then |q - x|^2 = |q|^2 + longest - 2 q.x.
    """

    pivots: np.ndarray
    longest: float

    def distances(self, rows: np.ndarray, stored: bool) -> np.ndarray:
        rows = rows.astype(float)
        squares = (rows**2).sum(axis=1)
        last = np.sqrt(np.maximum(self.longest - squares, 0)) if stored else np.zeros(len(rows))
        far = (squares + last**2)[:, None] + (self.pivots**2).sum(axis=1) - 2 * np.column_stack([rows, last]) @ self.pivots.T
        return np.sqrt(np.maximum(far, 0))

    def between(self) -> np.ndarray:
        return np.sqrt(np.maximum(((self.pivots[:, None] - self.pivots) ** 2).sum(axis=2), 0))


def _reach(cells: Cells, radius: np.ndarray, nearest: list[np.ndarray], k: int) -> np.ndarray:
    """For each cell of queries, a distance within which each of its queries surely has k neighbours."""
    between = cells.between()
    out = np.full(len(radius), np.inf)
    for cell in np.flatnonzero(radius >= 0):
        bounds = np.concatenate([radius[cell] + between[cell, j] + near for j, near in enumerate(nearest)])
        if len(bounds) >= k:
            out[cell] = np.partition(bounds, k - 1)[k - 1]
    return out


def _best(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The k highest scores of each row, smaller ids first among equals, leaving out each row's own id."""
    for row, values in enumerate(scores):
        at = np.flatnonzero(ids != own[row])
        if len(at) > k:
            least = np.partition(values[at], len(at) - k)[len(at) - k]
            at = at[values[at] >= least]
        at = at[np.lexsort((ids[at], -values[at]))][:k]
        yield row, ids[at], values[at]


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, cells: int = 16) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): the ``k`` highest inner products of each query with all other rows.

    ``vectors`` holds ``vec_id`` and ``embedding``.  Each component becomes
    floor(``scale`` * x), and products of these integers are exact.  Equal scores go to
    the smaller ``vec_id``.

    Queries and rows are grouped by the nearest of ``cells`` pivots.  Summaries of the groups
    (how far queries lie from their pivot, and the k + 1 rows nearest to each pivot) give
    each group of queries a distance that holds enough neighbours.  A row goes only
    to groups where the triangle inequality doesn't put it beyond that distance.  Rows
    of a group are dealt to slices of about 8,192 and its queries to blocks of about 65,536,
    and each task takes one block against one slice, however large the group.

    Rows whose vector is null, or has a null or non-finite component, take no
    part; shorter vectors count as filled up with zeros.  Fewer than ``k`` other
    rows give fewer results.  Repeated ids are left out together for their own query,
    and each stays a candidate for others; equal rows ask once.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("embedding").isNotNull()).where(finite)
    rows = staged(rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("asks"), whole.alias("v")), "vectors")
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, asking, width, longest = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("v")), F.max(squares)).first()
    result = "query_id long, vec_id long, score long"
    if not count or not width:
        empty = rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
        return empty
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(cells).select("v").toArrow()
    pivots = _matrix(chosen.column(0), width).astype(float)
    last = np.sqrt(np.maximum(longest - (pivots**2).sum(axis=1), 0))
    space = Cells(np.column_stack([pivots, last]), longest)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        radius, nearest = np.full(len(pivots), -1.0), [np.zeros(0)] * len(pivots)
        for batch in batches:
            values, asks = _matrix(batch.column(2), width), np.asarray(batch.column(1))
            far = space.distances(values[asks], stored=False)
            np.maximum.at(radius, far.argmin(axis=1), far.min(axis=1, initial=np.inf))
            far = space.distances(values, stored=True)
            cell, far = far.argmin(axis=1), far.min(axis=1, initial=np.inf)
            nearest = [np.sort(np.append(near, far[cell == i]))[: k + 1] for i, near in enumerate(nearest)]
        columns = [pa.array(range(len(pivots)), pa.int32()), pa.array(radius), pa.array([list(n) for n in nearest], pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cell", "radius", "nearest"])

    parts = rows.mapInArrow(summarise, "cell int, radius double, nearest array<double>")
    merged = parts.groupBy("cell").agg(F.max("radius"), F.slice(F.sort_array(F.flatten(F.collect_list("nearest"))), 1, k + 1))
    summary = sorted(merged.collect())
    radius = np.array([r[1] for r in summary])
    # The query itself is among the rows, so k + 1 of them hold k others.
    reach = _reach(space, radius, [np.array(r[2]) for r in summary], k + 1)
    slack = 1e-6 * (1 + np.sqrt(longest))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, asks = _matrix(batch.column(2), width), np.asarray(batch.column(1))
            home = space.distances(values[asks], stored=False).argmin(axis=1)
            far = space.distances(values, stored=True)
            # A query lies at most its cell's radius from the pivot, so the row is at least this far from it.
            needed = (far - radius <= reach + slack) & (radius >= 0)
            row, cell = np.nonzero(needed)
            for at, group, kind in ((np.flatnonzero(asks), home, True), (row, cell, False)):
                columns = [pa.array(group, pa.int32()), pa.array(np.full(len(at), kind)), *batch.select([0, 2]).take(pa.array(at)).columns]
                yield pa.RecordBatch.from_arrays(columns, ["cell", "asks", "vec_id", "v"])

    dealt = staged(rows.mapInArrow(assign, "cell int, asks boolean, vec_id long, v array<bigint>"), "cells")
    dealt_to = {"slice": -(-count // SLICE), "block": max(1, -(-asking // BLOCK))}

    def spread(side: DataFrame, own: str, all_of: str) -> DataFrame:
        own_part = F.pmod(F.xxhash64("vec_id"), F.lit(dealt_to[own])).cast("int")
        return side.withColumn(own, own_part).withColumn(all_of, F.explode(F.sequence(F.lit(0), F.lit(dealt_to[all_of] - 1))))

    task = ["cell", "slice", "block"]
    stored, asked = spread(dealt.where("not asks"), "slice", "block"), spread(dealt.where("asks").distinct(), "block", "slice")

    def solve(asking: pa.Table, held: pa.Table) -> pa.Table:
        ids, values = np.asarray(held["vec_id"]), _matrix(held["v"], width)
        names, questions = np.asarray(asking["vec_id"]), _matrix(asking["v"], width)
        # Doubles hold the products exactly unless components are huge.
        kind = float if width * float(np.abs(values).max(initial=0)) * float(np.abs(questions).max(initial=0)) < 2**52 else np.int64
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] * 3]
        for first in range(0, len(names) if len(ids) else 0, QUERIES_AT_ONCE):
            own = names[first : first + QUERIES_AT_ONCE]
            scores = (questions[first : first + QUERIES_AT_ONCE].astype(kind) @ values.T.astype(kind)).astype(np.int64)
            found += [[np.full(len(at), own[row]), at, score] for row, at, score in _best(scores, ids, own, k)]
        return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    local = asked.groupBy(*task).cogroup(stored.groupBy(*task)).applyInArrow(solve, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return local.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
