"""Approximate nearest neighbours by cosine with small-world graphs.

Vectors are dealt into shards of bounded size. Each shard gets a hierarchical
navigable small-world graph: every vector is in the lowest layer and ever fewer
in the layers above, and each is linked to near ones that lie in different
directions. A search enters at the top, walks towards the query, and goes on
with a beam in the lowest layer. A layer is stored as one flat array of
neighbours. A task reads a shard's graph once and then the queries, in blocks,
and the shards' finds are merged.

Equal vectors are one node of the graph that knows its smallest ids, so a very
common vector neither fills a shard nor cuts others off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.llm.tables import stored

SHARD_VECTORS = 8_192
QUERY_BLOCK = 2_048
LINKS = 16
CANDIDATES = 40
BEAM = 96
UPPER_BEAM = 8
SEED = 11


@dataclass
class Layer:
    """Flat neighbour lists: those of node ``nodes[i]`` are ``links[i]``, as positions in ``nodes``."""

    nodes: np.ndarray
    links: np.ndarray


def _near_links(unit: np.ndarray, links: int, candidates: int) -> np.ndarray:
    """Up to ``links`` near vectors of each, and as many that are linked to it.
    A candidate that is nearer to a chosen neighbour than to the vector itself
    is put off, so links point in different directions."""
    n = len(unit)
    width = min(candidates, n - 1)
    if width < 1:
        return np.zeros((n, 1), np.int32)
    chosen = np.empty((n, min(links, width)), np.int32)
    for at in range(0, n, 512):
        part = unit[at : at + 512]
        rows = np.arange(len(part))
        alike = part @ unit.T
        alike[rows, rows + at] = -np.inf
        near = np.argpartition(-alike, width - 1, axis=1)[:, :width]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(alike, near, 1), axis=1, kind="stable"), 1)
        own = np.take_along_axis(alike, near, 1)
        among = unit[near] @ unit[near].transpose(0, 2, 1)
        taken = np.zeros((len(part), width), bool)
        for c in range(width):
            closest = np.where(taken, among[:, c], -np.inf).max(axis=1)
            taken[:, c] = (own[:, c] >= closest) & (taken.sum(axis=1) < links)
        # Chosen ones first, then the nearest of those put off.
        order = np.argsort(~taken, axis=1, kind="stable")[:, : chosen.shape[1]]
        chosen[at : at + 512] = np.take_along_axis(near, order, 1)
    source = np.repeat(np.arange(n, dtype=np.int32), chosen.shape[1])
    target = chosen.ravel()
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    nth = np.arange(len(target)) - np.searchsorted(target, target)
    back = np.repeat(np.arange(n, dtype=np.int32)[:, None], links, axis=1)
    back[target[nth < links], nth[nth < links]] = source[nth < links]
    return np.hstack([chosen, back])


def build_layers(vectors: np.ndarray, links: int = LINKS, candidates: int = CANDIDATES) -> list[Layer]:
    """The graph's layers, lowest first; a layer keeps about one in ``links`` nodes of the one below."""
    unit = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    heights = np.floor(-np.log(1 - np.random.default_rng(SEED).random(len(unit))) / np.log(links)).astype(int)
    layers = []
    for height in range(heights.max() + 1):
        nodes = np.flatnonzero(heights >= height).astype(np.int32)
        layers.append(Layer(nodes, _near_links(unit[nodes], links, candidates)))
    return layers


def _beam(unit: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Best nodes found for each query, nearest first, walking from ``starts`` (queries x any)."""
    count, step = len(queries), 4
    seen = np.zeros((count, len(unit)), bool)
    found = np.full((count, width + step * links.shape[1]), -1, np.int32)
    score = np.full(found.shape, -np.inf, np.float32)
    done = np.ones(found.shape, bool)

    def offer(rows: np.ndarray, nodes: np.ndarray, at: int) -> None:
        """Put nodes that are new to their query from column ``at`` on."""
        nodes = np.sort(nodes, axis=1)
        new = ~seen[rows[:, None], nodes]
        new[:, 1:] &= nodes[:, 1:] != nodes[:, :-1]
        seen[rows[:, None], nodes] = True
        alike = np.einsum("qnd,qd->qn", unit[nodes], queries[rows])
        columns = slice(at, at + nodes.shape[1])
        found[rows, columns], score[rows, columns], done[rows, columns] = nodes, np.where(new, alike, -np.inf), ~new

    def keep_best(rows: np.ndarray) -> None:
        order = np.argsort(-score[rows], axis=1, kind="stable")
        for table in (found, score, done):
            table[rows] = np.take_along_axis(table[rows], order, 1)

    active = np.arange(count)
    offer(active, starts, 0)
    keep_best(active)
    while len(active):
        score[active, width:], done[active, width:] = -np.inf, True
        open_first = np.argsort(done[active, :width], axis=1, kind="stable")[:, :step]
        is_open = ~np.take_along_axis(done[active, :width], open_first, 1)
        active, open_first, is_open = (x[is_open[:, 0]] for x in (active, open_first, is_open))
        if not len(active):
            break
        nodes = np.where(is_open, found[active[:, None], open_first], found[active[:, None], open_first[:, :1]])
        done[active[:, None], open_first] = True
        offer(active, links[nodes].reshape(len(active), -1), width)
        keep_best(active)
    return np.where(np.isfinite(score[:, :width]), found[:, :width], -1)


def search_layers(vectors: np.ndarray, layers: list[Layer], queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """For each query up to ``beam`` near vectors, nearest first; -1 where there are fewer."""
    unit = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    asked = (queries / np.linalg.norm(queries, axis=1, keepdims=True)).astype(np.float32)
    starts = np.repeat(layers[-1].nodes[:1][None], len(asked), axis=0)
    for height in range(len(layers) - 1, -1, -1):
        layer = layers[height]
        found = _beam(unit[layer.nodes], layer.links, asked, np.searchsorted(layer.nodes, starts), beam if height == 0 else UPPER_BEAM)
        nearest = found[:, :1]
        starts = layer.nodes[np.where(found < 0, nearest, found)]
        if height == 0:
            return np.where(found < 0, -1, starts)
    return starts


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), size)


_INDEX = "size int, shard int, ids array<array<bigint>>, vectors array<double>, heights array<int>, nodes array<int>, links array<int>"


def _build_shard(rows: pa.Table) -> pa.Table:
    size, shard = rows["size"][0].as_py(), rows["shard"][0].as_py()
    vectors = _matrix(rows["vector"], size)
    layers = build_layers(vectors)
    flat = {
        "size": [size],
        "shard": [shard],
        "ids": [rows["ids"].to_pylist()],
        "vectors": [vectors.ravel()],
        "heights": [np.array([v for layer in layers for v in layer.links.shape], np.int32)],
        "nodes": [np.concatenate([layer.nodes for layer in layers])],
        "links": [np.concatenate([layer.links.ravel() for layer in layers]).astype(np.int32)],
    }
    whole, number = pa.int32(), pa.int64()
    types = [whole, whole, pa.list_(pa.list_(number)), pa.list_(pa.float64()), pa.list_(whole), pa.list_(whole), pa.list_(whole)]
    return pa.table([pa.array(v, t) for v, t in zip(flat.values(), types)], names=list(flat))


@dataclass
class Shard:
    """A stored graph made ready for searches."""

    vectors: np.ndarray
    lengths: np.ndarray
    ids: list[list[int]]
    layers: list[Layer]


def _read_shard(row: pa.RecordBatch) -> Shard:
    vectors, shapes, nodes, links = (row[c][0].values.to_numpy() for c in ("vectors", "heights", "nodes", "links"))
    vectors, layers, at, link_at = vectors.reshape(-1, row["size"][0].as_py()), [], 0, 0
    for count, width in shapes.reshape(-1, 2):
        layers.append(Layer(nodes[at : at + count], links[link_at : link_at + count * width].reshape(count, width)))
        at, link_at = at + count, link_at + count * width
    return Shard(vectors, np.sqrt((vectors * vectors).sum(axis=1)), row["ids"][0].as_py(), layers)


def _search_shard(shard: Shard, queries: pa.RecordBatch, nearest: int) -> pa.RecordBatch:
    out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    asked = _matrix(queries["vector"], shard.vectors.shape[1])
    found = search_layers(shard.vectors, shard.layers, asked)
    for name, vector, near in zip(queries["query_id"].to_pylist(), asked, found):
        near = near[near >= 0]
        scores = (shard.vectors[near] * vector).sum(axis=1) / (shard.lengths[near] * np.sqrt((vector * vector).sum()))
        rows = sorted((-s, i) for s, node in zip(scores.tolist(), near) for i in shard.ids[node] if i != name)[:nearest]
        out["query_id"] += [name] * len(rows)
        out["vec_id"] += [i for _, i in rows]
        out["score"] += [-s for s, _ in rows]
    return pa.record_batch({k: pa.array(v, pa.float64() if k == "score" else pa.int64()) for k, v in out.items()})


def _search_batches(batches: Iterator[pa.RecordBatch], nearest: int, query_block: int) -> Iterator[pa.RecordBatch]:
    """Search rows sorted by shard: each shard's graph comes first, then the queries that visit it."""
    shard = None
    for batch in batches:
        graphs = np.flatnonzero(batch["query_id"].is_null().to_numpy(zero_copy_only=False)).tolist()
        for at, end in pairwise([-1, *graphs, len(batch)]):
            if at >= 0:
                shard = _read_shard(batch.slice(at, 1))
            for first in range(at + 1, end, query_block):
                yield _search_shard(shard, batch.slice(first, min(query_block, end - first)), nearest)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not NULL, all components finite, one at least not 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, nearest: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The stored graphs over ``vectors`` (vec_id, vector, size), one row a
    shard. Of equal vectors the ``nearest`` + 1 smallest ids are kept: more
    can't be among any query's nearest."""
    first = Window.partitionBy("vector").orderBy("vec_id")
    nodes = stored(
        vectors.withColumn("nth", F.row_number().over(first))
        .where(F.col("nth") <= nearest + 1)
        .groupBy("size", "vector")
        .agg(F.array_sort(F.collect_set("vec_id")).alias("ids")),
        "vectors",
    )
    shards = -(-max(1, nodes.count()) // shard_vectors)
    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    return stored(dealt.groupBy("size", "shard").applyInArrow(_build_shard, _INDEX), "vector-index")


def nearest_vectors(
    embeddings: DataFrame,
    queries: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    nearest: int = 5,
    shard_vectors: int = SHARD_VECTORS,
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """For each row of ``queries`` its ``nearest`` rows of ``embeddings`` with
    other ids (all, if there are fewer), as (query_id, rank from 1, vec_id,
    score), by cosine in double precision, ties to the smaller id.

    Vectors without a direction (see :func:`usable`) and rows without an id
    take no part on either side. Vectors are compared with those of the same
    length. Of a repeated query id the smallest vector is searched for. Other
    columns are not read."""

    def own(df: DataFrame, name: str) -> DataFrame:
        found = df.select(F.col(f"`{vec_id}`").cast("bigint").alias(name), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
        return found.where(F.col(name).isNotNull() & usable(F.col("vector")))

    index = build_index(own(embeddings, "vec_id").withColumn("size", F.size("vector")), nearest, shard_vectors)
    asked = own(queries, "query_id").groupBy("query_id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector"))
    # Two numbers for each ``shard_vectors`` vectors, so the list is small enough for every task.
    visits = asked.join(F.broadcast(index.select("size", "shard")), "size")
    rows = index.unionByName(visits, allowMissingColumns=True).repartition("size", "shard")
    found = rows.sortWithinPartitions("size", "shard", F.col("query_id").asc_nulls_first()).mapInArrow(
        partial(_search_batches, nearest=nearest, query_block=query_block), "query_id bigint, vec_id bigint, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
