"""Near-duplicate vectors: an exact range join on cosine, within groups of equal labels.

On unit vectors a cosine of at least c is a distance of at most r = sqrt(2 - 2c).  Vectors belong to
the nearest of a few pivots, drawn from the vectors of their label.  If two linked vectors have
different pivots, the triangle inequality puts either at most 2r farther from the other's pivot
than from its own, so a vector also visits the cells of lower-numbered pivots within that margin.
Each pair thus meets in exactly one cell, and cells are joined independently.

A cell that holds more than ``CELL_ROWS`` vectors is dealt into parts, and its vectors also visit the
parts before their own.  A task keeps one part in memory and streams the visitors past it.  Equal
vectors are joined once for all copies, and links are returned as counts and a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.llm.components import connected_components, merge_labels
from sparkmeans.llm.frames import column, stored

CELL_ROWS = 8_192
MAX_PIVOTS = 2_048
VISITORS_AT_ONCE = 512


def _unit_rows(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as rows of length 1."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """Up to about one vector in ``CELL_ROWS``, by hash, for each label and length of vector.

    At most ``MAX_PIVOTS`` rows are collected.  Pivots only decide where pairs meet, not which
    are found; a label without one is a single cell.
    """
    count = vectors.count()
    share = min(1 / CELL_ROWS, MAX_PIVOTS / 2 / max(count, 1))
    drawn = vectors.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 40)) < int(share * (1 << 40)))
    pivots: dict[tuple[int, int], list] = {}
    for row in drawn.orderBy("node").limit(MAX_PIVOTS).select("label", "vector").collect():
        pivots.setdefault((row["label"], len(row["vector"])), []).append(row["vector"])
    return {group: _unit_rows(pa.array(rows, pa.list_(pa.float64()))) for group, rows in pivots.items()}


def assign_cells(vectors: DataFrame, radius: float) -> DataFrame:
    """Add ``cells``: the vector's own cell, then the lower-numbered ones within the margin."""
    pivots = choose_pivots(vectors)

    @F.arrow_udf("array<int>")
    def cells(labels: pa.Array, rows: pa.Array) -> pa.Array:
        labels, lengths = labels.to_numpy(zero_copy_only=False), rows.value_lengths().to_numpy()
        found = np.full(len(labels), None, object)
        for (label, length), centres in pivots.items():
            at = np.flatnonzero((labels == label) & (lengths == length))
            if len(at):
                unit = _unit_rows(rows.take(pa.array(at)))
                apart = np.sqrt(np.maximum(0, 2 - 2 * unit @ centres.T))
                own = apart.argmin(axis=1)
                near = apart <= apart.min(axis=1, keepdims=True) + 2 * radius + 1e-9
                for i, p, visited in zip(at, own, near):
                    found[i] = [int(p), *np.flatnonzero(visited[:p]).tolist()]
        return pa.array([x if x is not None else [0] for x in found], pa.list_(pa.int32()))

    return vectors.withColumn("cells", cells("label", "vector"))


def join_cells(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Join the residents of each part with each other and with its visitors.

    Rows come sorted by part, residents first.  Returns for each linked row ``links`` (copies
    counted) and a ``peer`` such that the peers connect all that are linked.
    """
    part, nodes, copies, matrix = None, np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, 0))
    waiting: list[tuple] = []
    labels = links = np.empty(0, np.int64)

    def result(node: np.ndarray, count: np.ndarray, peer: np.ndarray) -> pa.RecordBatch:
        linked = count > 0
        return pa.record_batch({"node": node[linked], "links": count[linked].astype(np.int64), "peer": peer[linked]})

    def meet(rows: np.ndarray, weight: np.ndarray, first: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Link rows with residents; ``first`` is the rows' own place if they are residents."""
        nonlocal labels, links
        near = rows @ matrix.T >= cosine
        if first is not None:
            near[np.arange(len(rows)), first + np.arange(len(rows))] = False
        else:
            links += weight @ near
        row, resident = np.nonzero(near)
        peer = near.argmax(axis=1)
        labels = merge_labels(labels, peer[row] if first is None else first + row, resident)
        return near @ copies, peer

    def settle() -> None:
        """All residents of the part are there: join them with each other."""
        nonlocal nodes, copies, matrix, labels, links, waiting
        nodes, copies, matrix = (np.concatenate(x) for x in zip(*waiting))
        labels, links, waiting = np.arange(len(nodes)), np.zeros(len(nodes), np.int64), []
        for i in range(0, len(nodes), VISITORS_AT_ONCE):
            links[i : i + VISITORS_AT_ONCE] += meet(matrix[i : i + VISITORS_AT_ONCE], copies[i : i + VISITORS_AT_ONCE], i)[0]

    for batch in batches:
        keys = list(zip(*(batch[c].to_pylist() for c in ("label", "length", "cell", "part", "visits"))))
        edges = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        for low, high in zip(edges, edges[1:]):
            if low == high:
                continue
            if keys[low][:4] != part:
                if waiting:
                    settle()
                if part is not None:
                    yield result(nodes, links, nodes[labels])
                part, nodes, labels, links = keys[low][:4], nodes[:0], labels[:0], links[:0]
            piece = batch.slice(low, high - low)
            rows = piece["node"].to_numpy(), piece["copies"].to_numpy(), _unit_rows(piece["vector"])
            if not keys[low][4]:
                waiting.append(rows)
                continue
            if waiting:
                settle()
            for i in range(0, len(rows[0]) if len(nodes) else 0, VISITORS_AT_ONCE):
                node, weight, unit = (x[i : i + VISITORS_AT_ONCE] for x in rows)
                count, peer = meet(unit, weight, None)
                yield result(node, count, nodes[peer])
    if waiting:
        settle()
    if part is not None:
        yield result(nodes, links, nodes[labels])


def link_vectors(classes: DataFrame, cosine: float) -> DataFrame:
    """``(node, links, peer)``: for each class of equal vectors, parts of its links to others."""
    placed = stored(assign_cells(classes, float(np.sqrt(max(0.0, 2 - 2 * cosine)))).withColumn("length", F.size("vector")))
    group = ["label", "length"]
    parts = (
        placed.groupBy(*group, F.col("cells")[0].alias("cell")).agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).cast("int").alias("parts"))
        .groupBy(*group).agg(F.map_from_entries(F.collect_list(F.struct("cell", "parts"))).alias("parts"))
    )
    own_part = F.pmod(F.hash("node"), F.col("parts")[F.col("cells")[0]])
    visits = F.flatten(F.transform("cells", lambda cell, i: F.transform(
        F.sequence(F.lit(0), F.when(i == 0, F.col("own_part")).otherwise(F.coalesce(F.col("parts")[cell], F.lit(1)) - 1)),
        lambda part: F.struct(cell.alias("cell"), part.alias("part"), ((i > 0) | (part != F.col("own_part"))).alias("visits")),
    )))
    sent = placed.join(parts, group).withColumn("own_part", own_part).select(*group, "node", "copies", "vector", F.inline(visits))
    keys = [*group, "cell", "part"]
    return sent.repartition(*keys).sortWithinPartitions(*keys, "visits").mapInArrow(
        lambda batches: join_cells(batches, cosine), "node long, links long, peer long"
    )


def group_near_vectors(vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.93) -> DataFrame:
    """``(key, n_links, component_id, kept)`` for every row.

    ``n_links`` counts the other rows of the same label with at least this cosine, copies included;
    ``component_id`` is the smallest key that links lead to.  Vectors that are missing, empty, zero or not
    finite, and rows without a label, link with nothing.  Vectors of different lengths never link.
    """
    rows = vectors.select(column(key).alias("id"), column(label).alias("label"), column(vector).cast("array<double>").alias("vector"))
    usable = F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    ) & F.exists("vector", lambda x: x != 0)
    classes = stored(
        rows.where(usable).groupBy("label", "vector").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    found = stored(link_vectors(classes.select("node", "label", "vector", "copies"), cosine))
    groups = connected_components(found, "node", "peer")
    linked = classes.select("node", "first").join(groups, "node")
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    by_class = (
        classes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(linked.join(smallest, "component").select("node", "smallest"), "node", "left")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("smallest", "first").alias("component_id"))
    )
    return rows.join(by_class, ["label", "vector"], "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    ).withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))


def group_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every embedding, its near duplicates of the same label and the vector that stands for them."""
    return group_near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
