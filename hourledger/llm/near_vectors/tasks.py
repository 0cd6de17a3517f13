"""What the tasks of embedding deduplication do: encode vectors, route them and compare tiles."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

from hourledger.llm.arrays import (
    binary_array,
    columns_to_numpy,
    find_runs,
    unpack_records,
)
from hourledger.llm.near_vectors.codes import (
    RIGHT,
    Quantizer,
    code_bits,
    code_dtype,
    normalize_rows,
)
from hourledger.llm.near_vectors.routing import Bands, Nearness

Batches = Iterator[pa.RecordBatch]
Rows = pa.RecordBatch | pa.Table

_CELL_BYTES = 4
_DIGEST_BYTES = 16
_MAX_CHUNK_ELEMENTS = 1 << 20
# A vector this close to the edge of a core stays outside, so that rounding cannot fake a link.
_CORE_MARGIN = 1e-9


class VectorTasks:
    """Each task works with a copy of its own, which remembers the rotations that it has drawn."""

    def __init__(self, nearness: Nearness):
        self._nearness = nearness
        self._quantizers: dict[int, Quantizer] = {}
        self._bands: dict[tuple[int, int], Bands] = {}

    def encode(self, batches: Batches) -> Batches:
        """Replace ``embedding`` by its ``digest``, its ``code``, and some code bits as ``cell``."""
        for rows in _split_batches_by_key(batches, "dimensions"):
            vectors = _to_matrix(rows)
            codes = self._quantizer(rows).encode(normalize_rows(vectors))
            added = {
                "digest": [
                    hashlib.sha256(row).digest()[:_DIGEST_BYTES] for row in vectors
                ],
                "code": binary_array(codes, np.ones(len(codes), np.int64)),
                "cell": codes["signs"][:, RIGHT, :_CELL_BYTES]
                .copy()
                .view("<i4")
                .ravel(),
            }
            yield _with_columns(rows.drop_columns(["embedding"]), added)

    def find_cores(
        self, centres: Mapping[str, np.ndarray], batches: Batches
    ) -> Batches:
        """``vec_id`` and ``core`` of the vectors within half the linking angle of a centre."""
        least_cosine = math.cos(math.acos(self._nearness.threshold) / 2) + _CORE_MARGIN
        for rows in _split_batches_by_key(batches, "space"):
            if (own := centres.get(rows["space"][0].as_py())) is not None:
                is_near = normalize_rows(_to_matrix(rows)) @ own.T >= least_cosine
                found = _with_columns(
                    rows.select(["vec_id"]), {"core": is_near.argmax(axis=1)}
                )
                yield found.filter(is_near.any(axis=1))

    def route(self, batches: Batches) -> Batches:
        """Give each row once per ``band`` of its space, with its ``bucket`` there."""
        for rows in _split_batches_by_key(batches, "dimensions", "space_size"):
            buckets = self._buckets(rows)
            for band, column in enumerate(buckets.T):
                yield _with_columns(
                    rows, {"band": np.full(len(rows), band), "bucket": column}
                )

    def screen(self, tile: pa.Table) -> pa.Table:
        """The rows that have a candidate in the tile, and so need their vector."""
        return tile.take(
            np.flatnonzero(np.bincount(np.concatenate(self._candidates(tile))))
        )

    def link(self, tile: pa.Table) -> pa.Table:
        """Per ``vec_id``, its ``links`` in the tile and as ``root`` the least id they reach."""
        tile = tile.sort_by("vec_id")
        a, b = self._candidates(tile)
        is_link = (
            _cosine_similarities(normalize_rows(_to_matrix(tile)), a, b)
            >= self._nearness.threshold
        )
        a, b = a[is_link], b[is_link]
        vec_id, copies = columns_to_numpy(tile, "vec_id", "copies")
        links = np.bincount(a, copies[b], len(tile)) + np.bincount(
            b, copies[a], len(tile)
        )
        root = vec_id[_label_components(len(tile), a, b)]
        found = pa.table(
            {"vec_id": vec_id, "links": links.astype(np.int64), "root": root}
        )
        return found.filter(links > 0)

    def _candidates(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of rows that the tile answers for, and whose confidence bound allows a link.

        A pair counts only in the first band that brings it together, and not at all within a core.
        """
        block, low, high, core = columns_to_numpy(
            tile, "block", "low_block", "high_block", "core"
        )
        left = np.flatnonzero(block == low)
        right = np.flatnonzero(block == high)
        codes = _unpack_codes(tile)
        a, b = self._quantizer(tile).may_reach(
            codes[left], codes[right], self._nearness.threshold, self._nearness.sigmas
        )
        a, b = left[a], right[b]
        is_open = ((a < b) | (low[0] < high[0])) & (
            (core[a] != core[b]) | (core[a] < 0)
        )
        a, b = a[is_open], b[is_open]
        for earlier in self._buckets(tile).T[: tile["band"][0].as_py()]:
            are_apart = earlier[a] != earlier[b]
            a, b = a[are_apart], b[are_apart]
        return a, b

    def _quantizer(self, rows: Rows) -> Quantizer:
        dimensions = rows["dimensions"][0].as_py()
        if dimensions not in self._quantizers:
            self._quantizers = {dimensions: Quantizer(dimensions, self._nearness.seed)}
        return self._quantizers[dimensions]

    def _buckets(self, rows: Rows) -> np.ndarray:
        shape = rows["space_size"][0].as_py(), code_bits(rows["dimensions"][0].as_py())
        if shape not in self._bands:
            self._bands[shape] = Bands.cheapest(*shape, self._nearness)
        return self._bands[shape].buckets(_unpack_codes(rows), self._nearness.seed)


def _split_batches_by_key(batches: Batches, *names: str) -> Batches:
    """The same rows, in batches that agree in some columns."""
    for batch in filter(len, batches):
        ordered = batch.sort_by([(name, "ascending") for name in names])
        yield from map(ordered.slice, *find_runs(*columns_to_numpy(ordered, *names)))


def _with_columns(rows: pa.RecordBatch, added: Mapping[str, object]) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(rows.column_names, rows.columns)) | added)


def _to_matrix(rows: Rows) -> np.ndarray:
    values = pa.chunked_array(rows["embedding"]).combine_chunks().flatten()
    return values.to_numpy().astype(np.float64).reshape(len(rows), -1)


def _unpack_codes(rows: Rows) -> np.ndarray:
    return unpack_records(rows["code"], code_dtype(rows["dimensions"][0].as_py()))


def _cosine_similarities(units: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    pieces = 1 + len(a) * units.shape[1] // _MAX_CHUNK_ELEMENTS
    pairs = zip(np.array_split(a, pieces), np.array_split(b, pieces))
    return np.concatenate(
        [np.einsum("ij,ij->i", units[one], units[other]) for one, other in pairs]
    )


def _label_components(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes, the least node that the edges ``(a, b)`` connect it to."""
    least = np.arange(count)
    while len(a):
        np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
        while (least != least[least]).any():
            least = least[least]
        are_apart = least[a] != least[b]
        a, b = least[a[are_apart]], least[b[are_apart]]
    return least
