"""Near-duplicate detection for embeddings, using collision counting on sorted projections.

Counting over the full dataset would be quadratic, so vectors are first hashed into small cells (LSH
buckets), using enough independent hash tables to reach the target recall, and compared per cell.
Oversized cells are split into tiles. A tile emits link counts and a spanning forest, never pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.llm.arrays import component_labels
from payloom.llm.collisions import Search
from payloom.llm.steps import find_components, checkpoint, checkpoint_with_totals
from payloom.operators.joins import salted_join
from payloom.operators.skew import find_hot_keys

# Split a cell into parts once it exceeds this multiple of the target row count.
_OVERFULL_FACTOR = 3


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension, rescaling first to avoid overflow when squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_cells(
    search: Search, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        for dim in np.unique(dims):
            same_dim_batch = batch.filter(dims == dim)
            yield same_dim_batch.append_column(
                "cells",
                pa.array(
                    list(search.cells(_normalize_vectors(same_dim_batch["vector"])))
                ),
            )


def _search_tile(
    search: Search, table_idx: int, low_part: int, high_part: int, tile: pa.Table
) -> pa.Table:
    """Return each linked node with its link count and component representative within the tile."""
    unit_vectors = _normalize_vectors(tile["vector"].combine_chunks())
    nodes, copies, parts = (
        tile[name].to_numpy() for name in ("node", "copies", "part")
    )
    query_idx = np.flatnonzero(parts == low_part)
    point_idx = np.flatnonzero(parts == high_part)
    queries = unit_vectors[query_idx]
    src, dst = search.links(
        table_idx,
        queries,
        queries if low_part == high_part else unit_vectors[point_idx],
    )
    src, dst = query_idx[src], point_idx[dst]
    link_counts = np.bincount(src, copies[dst], len(nodes))
    link_counts += np.bincount(dst, copies[src], len(nodes))
    representatives = nodes[component_labels(len(nodes), src, dst)]
    result = pa.table(
        {
            "node": nodes,
            "leader": representatives,
            "links": link_counts.astype(np.int64),
        }
    )
    return result.filter(link_counts > 0)


def _assign_tiles(
    distinct_vectors: DataFrame, search: Search, rows_per_part: int
) -> DataFrame:
    """Replicate each vector per hash table and tile. A tile is a pair of parts of one cell."""
    output_schema = f"{distinct_vectors.schema.toDDL()}, cells array<long>"
    cell_assignments = (
        checkpoint(
            distinct_vectors.mapInArrow(partial(_assign_cells, search), output_schema)
        )
        .select(
            "node", "copies", "vector", F.posexplode("cells").alias("table", "signs")
        )
        .selectExpr(
            "* EXCEPT (signs)", "xxhash64(`table`, size(vector), signs) AS cell"
        )
    )
    oversized_cells = cell_assignments.groupBy("cell").agg(
        F.ceil(F.count("*") / rows_per_part).alias("parts")
    )
    oversized_cells = checkpoint(oversized_cells.filter("parts > 1"))
    return (
        salted_join(
            cell_assignments,
            oversized_cells,
            ["cell"],
            "left",
            hot_left=find_hot_keys(cell_assignments, "cell"),
        )
        .fillna({"parts": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(node), parts) AS part",
            "explode(sequence(0, parts - 1)) AS mate",
        )
        .selectExpr(
            "* EXCEPT (parts, mate)",
            "least(part, mate) AS low",
            "greatest(part, mate) AS high",
        )
    )


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    *,
    recall: float = 0.999,
    cell_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with cosine similarity >= ``threshold`` and group them by connected component.

    Each input row (``vec_id``, ``embedding``) gets ``n_links``, the minimum id in its component as
    ``component_id``, and ``kept``, which is true if that id is its own. Similarity is computed in
    double precision, and pairs below the threshold are never linked. A pair exactly at the
    threshold is found with probability ``recall``, and closer pairs with higher probability.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are pairs with different dimensions. Identical vectors are always linked, and each duplicate
    row counts as a separate vector. ``component_id`` is null only if all ids in the component are.
    Other columns are ignored, and empty input returns no rows.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    rows = vectors.select(
        "vec_id", F.when(is_valid, F.col("embedding")).alias("vector")
    )
    valid_rows = rows.filter("vector IS NOT NULL")
    distinct_vectors = valid_rows.groupBy("vector").agg(F.count("*").alias("copies"))
    distinct_vectors, totals = checkpoint_with_totals(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id())
    )

    search = Search.calibrated(threshold, recall, totals["rows"] / cell_rows, seed=seed)
    tile_results = checkpoint(
        _assign_tiles(distinct_vectors, search, _OVERFULL_FACTOR * cell_rows)
        .groupBy("table", "low", "high", "cell")
        .applyInArrow(
            lambda key, tile: _search_tile(
                search, *(field.as_py() for field in key[:3]), tile
            ),
            "node long, leader long, links long",
        )
    )
    components = find_components(
        tile_results.filter("node <> leader").select("node", "leader")
    )
    nodes = checkpoint(
        distinct_vectors.join(
            tile_results.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(components, "node", "left")
        .selectExpr(
            "vector",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    # Use a hash as the first join key so the join rarely has to compare full vectors.
    join_keys = ["digest", "vector"]
    join_inputs = [
        df.withColumn("digest", F.xxhash64("vector")) for df in (valid_rows, nodes)
    ]
    members = checkpoint(
        salted_join(
            *join_inputs, join_keys, hot_left=find_hot_keys(join_inputs[0], *join_keys)
        ).drop(*join_keys)
    )
    component_ids = checkpoint(
        members.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    )
    return (
        salted_join(
            members,
            component_ids,
            ["component"],
            hot_left=find_hot_keys(members, "component"),
        )
        .select("vec_id", "n_links", "component_id")
        .union(rows.filter("vector IS NULL").selectExpr("vec_id", "0L", "vec_id"))
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )
