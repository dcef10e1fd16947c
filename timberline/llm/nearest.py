"""Approximate nearest neighbours by cosine: a navigable small-world graph for each shard of the vectors."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timberline.llm.scratch import Scratch
from timberline.llm.text import mixed, read_table

#: Links that a node gets on each level; it keeps up to twice as many on the lowest.
LINKS = 16
#: Nodes that a search keeps open.
BREADTH = 64
SHARD_ROWS = 4096
BLOCK_ROWS = 1024


def _diverse(near: np.ndarray, likeness: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Of candidates ordered from near to far, those nearer to the node than to any one chosen before; then the rest in order."""
    among = vectors[near] @ vectors[near].T
    chosen: list[int] = []
    for i in range(len(near)):
        if len(chosen) < most and (among[i, chosen] < likeness[i]).all():
            chosen.append(i)
    rest = [i for i in range(len(near)) if i not in set(chosen)] if len(chosen) < most // 2 else []
    return near[[*chosen, *rest[: most // 2 - len(chosen)]]]


def build_graph(vectors: np.ndarray) -> np.ndarray:
    """Neighbours of each node on each level, as an array (level, node, link) filled up with -1.

    ``vectors`` are different unit vectors.  Nodes are inserted in order and linked to the
    nearest ones inserted before them.  Each level keeps about one in LINKS of the nodes
    below; the first node is on all.
    """
    n = len(vectors)
    drawn = mixed(np.arange(1, n + 1, dtype=np.uint64)).astype(float) / 2**64
    level = np.minimum(-np.log(np.maximum(drawn, 1e-12)) / np.log(LINKS), 8).astype(int)
    level[:1] = level.max(initial=0)
    levels = []
    for k in range(level.max(initial=0) + 1):
        nodes = np.flatnonzero(level >= k)
        own, most = vectors[nodes], LINKS * (2 if k == 0 else 1)
        links: list[list[int]] = [[] for _ in nodes]
        for a in range(0, len(nodes), 256):
            likeness = own[a : a + 256] @ own[: a + 256].T
            for i in range(max(a, 1), min(a + 256, len(nodes))):
                before = likeness[i - a, :i]
                near = np.argpartition(-before, BREADTH)[:BREADTH] if i > BREADTH else np.arange(i)
                near = near[np.argsort(-before[near], kind="stable")]
                for j in _diverse(near, before[near], own, LINKS).tolist():
                    links[i].append(j)
                    links[j].append(i)
                    if len(links[j]) > 2 * most:
                        links[j] = _fewer(j, links[j], own, most)
        table = np.full((n, most), -1, np.int32)
        for i, to in enumerate(links):
            to = _fewer(i, to, own, most) if len(to) > most else to
            table[nodes[i], : len(to)] = nodes[to] if to else []
        levels.append(np.pad(table, ((0, 0), (0, 2 * LINKS - most)), constant_values=-1))
    return np.stack(levels) if n else np.zeros((1, 0, 2 * LINKS), np.int32)


def _fewer(node: int, links: list[int], vectors: np.ndarray, most: int) -> list[int]:
    near = np.array(links)
    likeness = vectors[near] @ vectors[node]
    order = np.argsort(-likeness, kind="stable")
    return _diverse(near[order], likeness[order], vectors, most).tolist()


def search_graph(graph: np.ndarray, vectors: np.ndarray, query: np.ndarray, breadth: int) -> list[int]:
    """The nodes most like ``query`` that a best-first search finds, in no order."""
    at, best = 0, float(vectors[0] @ query)
    for links in graph[:0:-1]:
        while True:
            near = links[at][links[at] >= 0]
            likeness = vectors[near] @ query
            if not len(near) or likeness.max() <= best:
                break
            at, best = int(near[likeness.argmax()]), float(likeness.max())
    seen = np.zeros(len(vectors), bool)
    seen[at] = True
    ahead, found = [(-best, at)], [(best, at)]
    while ahead:
        score, at = heapq.heappop(ahead)
        if -score < found[0][0] and len(found) >= breadth:
            break
        near = graph[0, at]
        near = near[near >= 0]
        near = near[~seen[near]]
        seen[near] = True
        for likeness, node in zip((vectors[near] @ query).tolist(), near.tolist()):
            if len(found) < breadth:
                heapq.heappush(found, (likeness, node))
                heapq.heappush(ahead, (-likeness, node))
            elif likeness > found[0][0]:
                heapq.heapreplace(found, (likeness, node))
                heapq.heappush(ahead, (-likeness, node))
    return [node for _, node in found]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding as doubles, size) whose vector has a direction: no null, no infinity, not all zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).withColumn("size", F.size("embedding"))


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order and their vectors; a repeated id and vector counts once."""
    size = rows["size"][0].as_py()
    flat = rows["embedding"].combine_chunks()
    flat = flat.flatten() if isinstance(flat, pa.ListArray) else pa.concat_arrays([c.flatten() for c in flat.chunks])
    joint = np.column_stack([rows["vec_id"].to_numpy().view(np.float64), flat.to_numpy().reshape(-1, size)])
    joint = joint[np.lexsort([*joint.T[:0:-1], rows["vec_id"].to_numpy()])]
    joint = joint[np.concatenate([[True], (joint[1:].view(np.int64) != joint[:-1].view(np.int64)).any(axis=1)])]
    return np.ascontiguousarray(joint[:, 0]).view(np.int64), np.ascontiguousarray(joint[:, 1:])


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors; scaling by the largest component first keeps the squares in range."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, scratch: Scratch) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine to each of ``queries``, but for the query's own id.

    Both have columns vec_id and embedding (an array of numbers).  Returns query_id, rank
    (from 1), vec_id and score (the cosine in double precision), ties by vec_id; fewer than
    ``k`` rows where there are fewer candidates.  Vectors without a direction take no part,
    and only vectors of equal length are compared.

    Rows are dealt into shards by a hash of vec_id.  Each shard is a graph over its
    different vectors, stored as one row of flat arrays; equal vectors are one node, so
    that copies cannot fill a node's links.  Every block of queries visits every shard,
    and the best of all shards are merged.
    """
    rows, asked = usable(vectors), usable(queries)
    sizes = {r["size"]: r["n"] for r in rows.groupBy("size").agg(F.count("*").alias("n")).collect()}
    shards = sum(sizes.values()) // SHARD_ROWS + 1
    blocks = asked.count() // BLOCK_ROWS + 1

    def index(rows: pa.Table) -> pa.Table:
        ids, vectors = _matrix(rows)
        different, node = np.unique(vectors, axis=0, return_inverse=True)
        first = mixed(np.arange(len(different), dtype=np.uint64)).argsort()  # insertion must not follow the sorted order
        place = np.empty(len(first), np.int64)
        place[first] = np.arange(len(first))
        different, node = different[first], place[node.ravel()]
        graph = build_graph(_unit(different))
        row = {"size": [rows["size"][0].as_py()], "shard": [rows["shard"][0].as_py()], "levels": [len(graph)]}
        return pa.table(row | {n: [x.tobytes()] for n, x in (("ids", ids), ("nodes", node), ("vectors", different), ("graph", graph))}, KEPT)

    def gather(rows: pa.Table) -> pa.Table:
        ids, vectors = _matrix(rows)
        return pa.table({"size": [rows["size"][0].as_py()], "query_ids": [ids.tobytes()], "queries": [vectors.tobytes()]}, ASKED)

    graphs = scratch.keep("graphs", rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).groupBy("size", "shard").applyInArrow(
        index, "size int, shard int, levels int, ids binary, nodes binary, vectors binary, graph binary"))
    packs = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).groupBy("size", "block").applyInArrow(
        gather, "size int, query_ids binary, queries binary")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                yield pa.RecordBatch.from_pylist(_search_shard(row, k), FOUND)

    # A pack goes to every shard, which Spark's estimate of its size leaves out: unhinted, all visits may be broadcast.
    visits = packs.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).join(graphs.hint("merge"), ["size", "shard"])
    found = visits.mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


KEPT = pa.schema([("size", pa.int32()), ("shard", pa.int32()), ("levels", pa.int32()), *((n, pa.binary()) for n in ("ids", "nodes", "vectors", "graph"))])
ASKED = pa.schema([("size", pa.int32()), ("query_ids", pa.binary()), ("queries", pa.binary())])
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _search_shard(row: dict, k: int) -> list[dict]:
    """The best ``k`` of one shard for each query of one block."""
    size = row["size"]
    ids, nodes = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["nodes"], np.int64)
    vectors = np.frombuffer(row["vectors"], np.float64).reshape(-1, size)
    graph = np.frombuffer(row["graph"], np.int32).reshape(row["levels"], len(vectors), 2 * LINKS)
    order = np.argsort(nodes, kind="stable")  # members of a node by id
    heads = np.searchsorted(nodes[order], np.arange(len(vectors) + 1))
    units, out = _unit(vectors), []
    queries = np.frombuffer(row["queries"], np.float64).reshape(-1, size)
    for query_id, query, unit in zip(np.frombuffer(row["query_ids"], np.int64).tolist(), queries, _unit(queries)):
        near = np.array(search_graph(graph, units, unit, BREADTH + k))
        scores = (vectors[near] * query).sum(axis=1) / (np.sqrt((vectors[near] ** 2).sum(axis=1)) * np.sqrt((query * query).sum()))
        found = [(-score, i) for score, node in zip(scores.tolist(), near.tolist()) for i in ids[order[heads[node] : heads[node + 1]][: k + 1]].tolist() if i != query_id]
        out += [{"query_id": query_id, "vec_id": i, "score": -score} for score, i in heapq.nsmallest(k, found)]
    return out


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest neighbours of every fiftieth vector among all vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), 5, Scratch(spark, "neighbours"))
