"""Cosine similarity self-join on embeddings, using binary codes to select pairs for exact checks.

Pairs are never materialized as rows, and buckets are never truncated:

1. Exact duplicates are collapsed into the row with the lowest id, which represents all copies.
2. In dense clusters, vectors within half the threshold angle of the centroid form a *core*. Every
   pair in a core meets the threshold, so its links are counted without pairwise comparison.
3. Codes, which are much smaller than vectors, are assigned to LSH buckets and bounded-size tiles.
4. Full vectors are joined back only to rows whose confidence bound meets the threshold for some
   pair. Each tile returns every row's verified link count and one edge that preserves connectivity.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourledger.llm.frames import let, deduplicate_by_key, ceil_div
from hourledger.llm.near_vectors.codes import normalize_rows
from hourledger.llm.near_vectors.routing import Nearness
from hourledger.llm.near_vectors.tasks import VectorTasks
from hourledger.operators.components import connected_components
from hourledger.operators.joins import lookup
from hourledger.session import get_shuffle_partitions
from hourledger.workspace import materialize, scratch

_ENCODED_SCHEMA = (
    "vec_id long, space string, dimensions int, digest binary, code binary, cell int"
)
_BUCKET_COLUMNS = ["space", "band", "bucket"]
_TILE_COLUMNS = [*_BUCKET_COLUMNS, "low_block", "high_block"]
_NO_CORE = -1


def link_near_vectors(
    embeddings: DataFrame, config: Nearness = Nearness()
) -> DataFrame:
    """Link near-duplicate ``embeddings(vec_id, embedding, label)`` within each label.

    Returns one row per vector with ``vec_id``, ``n_links`` (the number of direct neighbours),
    ``component_id`` (the lowest id in its connected component) and ``kept`` (true for that id).
    Cosine similarity is computed in double precision, and no pair below the threshold is linked.

    A vector that is null, empty or zero, contains a null or non-finite value, or has a null label
    forms a singleton component. Vectors of different dimensions are never linked, and identical
    ones always are. Rows with a null id are dropped, rows are deduplicated by id, and other
    columns are ignored. Empty input returns no rows.
    """
    input_df = embeddings.select(F.col("vec_id").cast("long"), "embedding", "label")
    deduplicated = deduplicate_by_key(input_df, "vec_id", "embedding")
    vectors = _filter_valid_vectors(deduplicated)
    tasks = VectorTasks(config)
    with scratch(embeddings.sparkSession) as persist_result:
        encoded = materialize(
            vectors.mapInArrow(tasks.encode, _ENCODED_SCHEMA), "codes"
        )
        marked = materialize(_mark_exact_duplicates(encoded), "folded")
        distinct = _assign_cores(
            marked.filter("vec_id = first"), vectors, tasks, config
        )

        tiled = _tiled(distinct, tasks, config.block_size)
        candidates = _apply_per_tile(tiled, tasks.screen, tiled.schema)
        with_embeddings = candidates.join(
            vectors.select("vec_id", "embedding"), "vec_id"
        )
        tile_links = _apply_per_tile(
            with_embeddings, tasks.link, "vec_id long, links long, root long"
        )
        components = _connected_components(
            materialize(tile_links.unionByName(_links_in_cores(distinct)), "links")
        )

        link_stats = lookup(marked, components, "first", row_id="vec_id").select(
            "vec_id",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("least", "first").alias("least"),
        )
        component_id = F.coalesce("least", "vec_id")
        result = deduplicated.join(link_stats, "vec_id", "left").select(
            "vec_id",
            F.zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("vec_id")).alias("kept"),
        )
        return persist_result(result, "near-vectors")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep labelled, finite, non-zero vectors and add ``space``, a key of dimensions and label."""
    is_finite = F.forall(
        "embedding", lambda x: (F.abs(x) < float("inf")).eqNullSafe(True)
    )
    is_valid = is_finite & F.exists("embedding", lambda x: x != 0)
    dimensions = F.size("embedding")
    return df.filter(F.col("label").isNotNull() & is_valid).select(
        "vec_id",
        F.concat_ws(":", dimensions, F.col("label").cast("string")).alias("space"),
        dimensions.alias("dimensions"),
        "embedding",
    )


def _mark_exact_duplicates(encoded: DataFrame) -> DataFrame:
    """Add the lowest id (``first``) and count (``copies``) of identical vectors in each space."""
    dedup_keys = ["space", "digest"]
    groups = encoded.groupBy(*dedup_keys).agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")
    )
    duplicates = materialize(groups.filter("copies > 1"), "copied")
    joined = lookup(
        encoded, duplicates, dedup_keys, row_id="vec_id", counted_in="copies"
    ).drop("digest")
    return joined.withColumn("first", F.coalesce("first", "vec_id")).fillna(
        1, ["copies"]
    )


def _assign_cores(
    distinct: DataFrame, vectors: DataFrame, tasks: VectorTasks, config: Nearness
) -> DataFrame:
    """Add ``core``, an id unique within the space. Clusters without a core are compared in tiles."""
    cells = (
        distinct.groupBy("space", "cell")
        .count()
        .filter(F.col("count") >= config.least_core)
    )
    dense_cells = materialize(
        cells.orderBy(F.desc("count")).limit(config.most_cores), "crowded"
    )
    if dense_cells.isEmpty():
        return distinct.withColumn("core", F.lit(_NO_CORE).cast("long"))
    members = distinct.join(F.broadcast(dense_cells), ["space", "cell"]).select(
        "vec_id", "cell", "count"
    )
    task = partial(
        tasks.find_cores, _compute_centroids(vectors.join(members, "vec_id"))
    )
    cores = vectors.mapInArrow(task, "vec_id long, core long")
    return materialize(
        distinct.join(cores, "vec_id", "left").fillna(_NO_CORE, ["core"]), "cores"
    )


def _compute_centroids(members: DataFrame) -> dict[str, np.ndarray]:
    """Return a matrix per space with one unit centroid per dense cell, largest cell first."""
    vector = F.col("embedding").cast("array<double>")
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    scaled = let(max_abs, lambda scale: F.transform(vector, lambda x: x / scale))
    cell_sums = (
        members.select(
            "space", "cell", "count", F.posexplode(scaled).alias("place", "value")
        )
        .groupBy("count", "space", "cell", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("count", "space", "cell")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias(
                "sum"
            )
        )
    )
    sums_by_space = defaultdict(list)
    for row in sorted(cell_sums.collect(), reverse=True):
        sums_by_space[row.space].append(row.sum)
    return {
        space: normalize_rows(np.array(sums)) for space, sums in sums_by_space.items()
    }


def _tiled(distinct: DataFrame, tasks: VectorTasks, block_size: int) -> DataFrame:
    """Replicate each code to every tile (pair of blocks) it belongs to.

    Each bucket is split into blocks: first the rows outside its largest core, then that core. Blocks
    of that core are never paired with each other, so a cluster of near-duplicates has linear cost.
    """
    space_sizes = materialize(
        distinct.groupBy("space").agg(F.count("*").alias("space_size")), "spaces"
    )
    members = distinct.select("vec_id", "space", "dimensions", "code", "copies", "core")
    with_sizes = lookup(
        members, space_sizes, "space", "inner", row_id="vec_id", counted_in="space_size"
    )
    bucketed = with_sizes.mapInArrow(
        tasks.route, f"{with_sizes.schema.toDDL()}, band long, bucket long"
    )

    core_size = F.when(F.col("core") != _NO_CORE, F.col("count")).otherwise(0)
    buckets = (
        bucketed.groupBy(*_BUCKET_COLUMNS, "core")
        .count()
        .groupBy(*_BUCKET_COLUMNS)
        .agg(
            F.sum("count").alias("size"),
            F.max(core_size).alias("main_size"),
            F.max_by("core", core_size).alias("main_core"),
        )
    )
    buckets = materialize(buckets.filter("size > 1 AND size > main_size"), "buckets")

    is_outside_main = (F.col("core") != F.col("main_core")) | (F.col("main_size") == 0)
    outside_blocks = ceil_div(F.col("size") - F.col("main_size"), block_size)
    main_blocks = ceil_div(F.col("main_size"), block_size)
    id_hash = F.xxhash64("vec_id")
    block = F.when(is_outside_main, F.pmod(id_hash, outside_blocks)).otherwise(
        outside_blocks + F.pmod(id_hash, main_blocks)
    )
    num_tiles = outside_blocks + F.when(is_outside_main, main_blocks).otherwise(0)
    return (
        lookup(
            bucketed,
            buckets,
            _BUCKET_COLUMNS,
            "inner",
            row_id="vec_id",
            counted_in="size",
        )
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumn("low_block", F.least("block", "partner"))
        .withColumn("high_block", F.greatest("block", "partner"))
        .select(*bucketed.columns, "block", "low_block", "high_block")
    )


def _apply_per_tile(
    df: DataFrame, task: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Apply ``task`` to each tile.

    A tile's cost is not proportional to its size in bytes, so the partition count is fixed to stop
    AQE from coalescing small partitions.
    """
    tiles = df.repartition(
        get_shuffle_partitions(df.sparkSession), *_TILE_COLUMNS
    ).groupBy(*_TILE_COLUMNS)
    return tiles.applyInArrow(lambda tile: task(tile), schema)


def _links_in_cores(distinct: DataFrame) -> DataFrame:
    members = distinct.filter(F.col("core") != _NO_CORE)
    cores = members.groupBy("space", "core").agg(
        F.min("vec_id").alias("root"), F.sum("copies").alias("size")
    )
    links = (F.col("size") - F.col("copies")).alias("links")
    return members.join(F.broadcast(cores), ["space", "core"]).select(
        "vec_id", links, "root"
    )


def _connected_components(links: DataFrame) -> DataFrame:
    """Return each linked vector (``first``), its total ``links`` and its component id (``least``).

    Every root has its own row, so it is enough to connect the roots that share a vector.
    """
    totals = links.groupBy("vec_id").agg(
        F.sum("links").alias("links"), F.min("root").alias("node")
    )
    totals = materialize(totals, "totals")
    edges = links.select("vec_id", "root").join(totals, "vec_id").select("root", "node")
    components = materialize(connected_components(edges.toDF("a", "b")), "parts")
    min_ids = components.groupBy("component").agg(F.min("node").alias("least"))
    labels = materialize(
        lookup(components, min_ids, "component", "inner", row_id="node"), "labels"
    )
    labelled = lookup(totals, labels, "node", row_id="vec_id")
    columns = (
        F.col("vec_id").alias("first"),
        "links",
        F.coalesce("least", "node").alias("least"),
    )
    return materialize(labelled.select(*columns), "components")
