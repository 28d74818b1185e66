"""Find near-duplicate embeddings by pruning pairs with binary codes and verifying the rest exactly.

1. Deduplicate identical vectors, then compute binary codes and correction factors for each.
2. Bucket the codes by LSH band. Large buckets are split into parts, and each pair of parts forms a
   tile. Dense clusters get dedicated parts, which need not be compared with each other; see
   :mod:`curbflow.llm.crowds`.
3. In each tile, estimate cosine similarities from the codes and select the candidates that the
   confidence bound cannot rule out. No full vectors are shuffled to tiles up to this point.
4. Join only the candidates to their full vectors. Each tile verifies its candidate pairs and emits
   a link count per vector and a spanning forest instead of the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.llm import binary_codes
from curbflow.llm.binary_codes import CodeSettings
from curbflow.llm.components import find_component_roots, contract_to_stars
from curbflow.llm.crowds import NO_CLUSTER, DenseClusters, find_dense_clusters
from curbflow.llm.skew import salted_left_join
from curbflow.llm.vectors import (
    group_by_dimensions,
    is_valid_vector,
    to_matrix,
    normalize_rows,
    filter_valid_vectors,
)
from curbflow.llm.workers import from_byte_buffer, to_byte_buffer, ship_package
from curbflow.sources.tables import store, materialize_intermediate
from curbflow.sources.workspace import scratch_folder

PART_ROWS = 2048
SAMPLE_ROWS = 2048

_TILE_KEYS = ("band", "key", "dimensions", "low", "high")
_MIN_BAND_BITS = 4
_BUCKET_FILL = 0.85

# Join results back to the input on a 128-bit hash to avoid shuffling the vectors again.
_DIGEST_SQL = (
    "struct(xxhash64(1, embedding) AS high, xxhash64(2, embedding) AS low) AS digest"
)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    code_settings: CodeSettings = CodeSettings(),
    part_rows: int = PART_ROWS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` values is
    at least ``threshold``. There are no false positives; a pair at the threshold is missed with
    probability ``code_settings.miss_rate``, regardless of table size. ``component_id`` is the
    smallest id in the connected component, and that row is marked as kept.

    Vectors that are null, zero or contain a null or non-finite value have no links, and vectors of
    different lengths are never linked. Rows with a null id have no links and are kept. Duplicate
    rows count as copies of each other and all appear in the result. Different vectors that share
    an id each have their own links and component. Other columns are ignored, and empty input gives
    an empty result.

    Args:
        part_rows: Approximate maximum number of vectors on each side of a tile.
        sample_rows: Maximum vectors collected to detect dense clusters. Affects performance only.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    ship_package(vectors.sparkSession)
    vec_id = F.col("vec_id").cast("long")
    is_valid = vec_id.isNotNull() & is_valid_vector(F.col("embedding"))
    cleaned = vectors.select(
        vec_id, F.when(is_valid, F.col("embedding")).alias("embedding")
    )
    clusters = find_dense_clusters(
        filter_valid_vectors(vectors), threshold, part_rows, sample_rows
    )

    with scratch_folder(vectors.sparkSession) as scratch_dir:
        distinct_vectors = store(
            _encode_distinct_vectors(cleaned, code_settings, clusters),
            f"{scratch_dir}/classes",
        )
        # Use enough bits that buckets need no splitting when vectors are evenly distributed.
        num_buckets = distinct_vectors.count() / (_BUCKET_FILL * part_rows)
        band_bits = ceil(log2(max(num_buckets, 2**_MIN_BAND_BITS)))
        processor = _TileProcessor(
            threshold,
            code_settings,
            binary_codes.choose_bands(threshold, band_bits, code_settings),
        )

        candidates = processor.undecided(processor.deal(distinct_vectors, part_rows))
        verified_links = processor.links(
            candidates.join(distinct_vectors, ["id", "dimensions"])
        )
        links = store(
            verified_links.union(_intra_cluster_links(distinct_vectors)),
            f"{scratch_dir}/links",
        )
        components = materialize_intermediate(
            _assign_components(distinct_vectors, links, scratch_dir)
        )
    return salted_left_join(
        cleaned.selectExpr("vec_id", _DIGEST_SQL), components, ["digest"], "vec_id"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id = vec_id, true) AS kept",
    )


def _encode_distinct_vectors(
    vectors: DataFrame, code_settings: CodeSettings, clusters: DenseClusters
) -> DataFrame:
    """Deduplicate vectors and add their binary codes and dense cluster id (``crowd``).

    Each row also has the vector's smallest ``vec_id``, its number of ``copies`` and a surrogate
    ``id``, which is nondeterministic until the result is materialized.
    """

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, matrix in group_by_dimensions(batches):
            unit_vectors = normalize_rows(matrix)
            signs, factors = binary_codes.encode(unit_vectors, code_settings)
            columns = [
                *group.columns,
                _as_binary(np.packbits(signs, axis=1)),
                *factors.T,
            ]
            yield from pa.table(
                [*columns, clusters.of(unit_vectors)], schema.names
            ).to_batches()

    distinct_vectors = (
        vectors.filter("embedding IS NOT NULL")
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumns(
            {"id": F.monotonically_increasing_id(), "dimensions": F.size("embedding")}
        )
    )
    new_col_types = {
        "signs": "binary",
        "first_factor": "float",
        "second_factor": "float",
        "crowd": "int",
    }
    schema = distinct_vectors.withColumns(
        {name: F.lit(None).cast(new_col_types[name]) for name in new_col_types}
    ).schema
    return distinct_vectors.mapInArrow(add_codes, schema)


def _intra_cluster_links(distinct_vectors: DataFrame) -> DataFrame:
    members = distinct_vectors.filter(F.col("crowd") != NO_CLUSTER)
    cluster_stats = members.groupBy("crowd").agg(
        F.sum("copies").alias("size"), F.min("id").alias("root")
    )
    # Safe to broadcast: there are fewer clusters than sampled vectors.
    joined = members.join(F.broadcast(cluster_stats), "crowd")
    return joined.selectExpr("id", "size - copies AS partners", "root")


def _assign_components(
    distinct_vectors: DataFrame, links: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return ``digest``, ``n_links`` and ``component_id`` for vectors with duplicates or links."""
    roots = find_component_roots(links.select("id", "root"), scratch_dir).toDF(
        "id", "root"
    )
    link_counts = links.groupBy("id").agg(F.sum("partners").alias("partners"))
    members = (
        distinct_vectors.selectExpr("id", "vec_id", "copies", _DIGEST_SQL)
        .join(link_counts, "id", "left")
        .join(roots, "id", "left")
        .selectExpr(
            "digest",
            "vec_id",
            "copies - 1 + coalesce(partners, 0) AS n_links",
            "coalesce(root, id) AS root",
        )
    )
    members = store(members.filter("n_links > 0"), f"{scratch_dir}/members")
    component_ids = members.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return salted_left_join(members, component_ids, ["root"], "digest").drop(
        "root", "vec_id"
    )


@dataclass(frozen=True)
class _TileProcessor:
    """Tile assignment, candidate selection and exact verification, with their shared settings."""

    threshold: float
    codes: CodeSettings
    bands: np.ndarray

    def deal(self, distinct_vectors: DataFrame, part_rows: int) -> DataFrame:
        """Assign distinct vectors to tiles, returning one row of codes per vector and tile."""

        @F.arrow_udf("array<long>")
        def compute_band_keys(signs: pa.Array) -> pa.Array:
            keys = binary_codes.band_keys(
                _unpack_signs(signs, 2 * self.codes.bits), self.bands
            )
            bounds = np.arange(0, keys.size + 1, len(self.bands), dtype=np.int32)
            return pa.ListArray.from_arrays(bounds, keys.ravel())

        members = distinct_vectors.drop("embedding", "vec_id", "copies").select(
            "*", F.posexplode(compute_band_keys("signs")).alias("band", "key")
        )
        bucket_window = "PARTITION BY band, key"
        large_buckets = materialize_intermediate(
            members.groupBy("band", "key", "crowd")
            .count()
            .selectExpr("*", f"ceil(count / {part_rows:d}) AS parts")
            .selectExpr(
                "* EXCEPT (count)",
                f"sum(parts) OVER ({bucket_window} ORDER BY crowd) - parts AS first_part",
                f"sum(parts) OVER ({bucket_window}) AS all_parts",
                f"IF(crowd = {NO_CLUSTER}, 0, parts) AS skipped",
                f"sum(count) OVER ({bucket_window}) > {part_rows:d} AS is_large",
            )
            .filter("is_large")
        )
        parts_to_compare = (
            "IF(all_parts > skipped, sequence(0, all_parts - skipped - 1), NULL)"
        )
        return (
            members.join(large_buckets, ["band", "key", "crowd"], "left")
            .fillna({"parts": 1, "first_part": 0, "all_parts": 1, "skipped": 0})
            .selectExpr("*", "first_part + pmod(xxhash64(id), parts) AS part")
            .selectExpr("*", f"explode({parts_to_compare}) AS n")
            .selectExpr("*", "IF(n < first_part, n, n + skipped) AS facing")
            .selectExpr(
                *members.columns,
                "part",
                "least(part, facing) low",
                "greatest(part, facing) high",
            )
        )

    def undecided(self, tiled_codes: DataFrame) -> DataFrame:
        """Return each tile's candidates: vectors in a pair that needs an exact cosine check."""
        schema = tiled_codes.select(*_TILE_KEYS, "part", "id").schema

        def select_candidates(tile: pa.Table) -> pa.Table:
            left, right, pair_mask = self._undecided_pairs(tile)
            candidate_idx = np.union1d(
                left[pair_mask.any(axis=1)], right[pair_mask.any(axis=0)]
            )
            return tile.select(schema.names).take(candidate_idx)

        return tiled_codes.groupBy(*_TILE_KEYS).applyInArrow(select_candidates, schema)

    def links(self, candidates: DataFrame) -> DataFrame:
        """Verify pairs and return each linked vector's per-tile ``partners`` count and ``root``."""

        def verify_pairs(tile: pa.Table) -> pa.Table:
            left, right, pair_mask = self._undecided_pairs(tile)
            pair_mask &= _meets_cosine_threshold(
                to_matrix(tile["embedding"]), left, right, self.threshold
            )
            ids = tile["id"].to_numpy()
            copies = tile["copies"].to_numpy()
            link_counts = np.zeros(len(ids), np.int64)
            link_counts[left] += pair_mask @ copies[right]
            link_counts[right] += copies[left] @ pair_mask

            left_matches, right_matches = np.nonzero(pair_mask)
            nodes, roots = contract_to_stars(left[left_matches], right[right_matches])
            root_ids = ids.copy()
            root_ids[nodes] = ids[roots]
            return pa.table(
                {"id": ids, "partners": link_counts, "root": root_ids}
            ).filter(link_counts > 0)

        return candidates.groupBy(*_TILE_KEYS).applyInArrow(
            verify_pairs, "id long, partners long, root long"
        )

    def _undecided_pairs(
        self, tile: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a tile's left and right row indices and a mask of the pairs to verify exactly.

        A pair that collides in several bands is assigned to the first to avoid double counting.
        """
        band, _, dimensions, low, high = (tile[name][0].as_py() for name in _TILE_KEYS)
        ids = tile["id"].to_numpy()
        part = tile["part"].to_numpy()
        left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
        signs = _unpack_signs(
            tile["signs"].combine_chunks(), 2 * max(self.codes.bits, dimensions)
        )
        factors = np.column_stack([tile["first_factor"], tile["second_factor"]])

        (left_estimates, left_noise), (right_estimates, right_noise) = (
            binary_codes.estimate_vectors(
                signs[side], factors[side], code_idx, dimensions, self.codes
            )
            for code_idx, side in enumerate((left, right))
        )
        error_bound = binary_codes.error_bound(
            left_noise,
            right_noise.max(initial=0),
            self.threshold,
            dimensions,
            self.codes.sigmas,
        )
        pair_mask = (
            left_estimates @ right_estimates.T
            >= (self.threshold - error_bound)[:, None]
        )
        if low == high:
            pair_mask &= ids[left, None] < ids[right]
        cluster_ids = tile["crowd"].to_numpy()
        for cluster_id in set(cluster_ids[left].tolist()) - {NO_CLUSTER}:
            pair_mask[
                np.ix_(
                    cluster_ids[left] == cluster_id, cluster_ids[right] == cluster_id
                )
            ] = False

        left_has_pair = pair_mask.any(axis=1)
        right_has_pair = pair_mask.any(axis=0)
        left, right, pair_mask = (
            left[left_has_pair],
            right[right_has_pair],
            pair_mask[left_has_pair][:, right_has_pair],
        )
        left_keys = binary_codes.band_keys(signs[left], self.bands[:band])
        right_keys = binary_codes.band_keys(signs[right], self.bands[:band])
        for earlier_band in range(band):
            pair_mask &= left_keys[:, earlier_band, None] != right_keys[:, earlier_band]
        return left, right, pair_mask


def _meets_cosine_threshold(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    unit_vectors = normalize_rows(vectors)
    return unit_vectors[left] @ unit_vectors[right].T >= threshold


def _as_binary(rows: np.ndarray) -> pa.Array:
    return from_byte_buffer(
        rows.ravel(), np.arange(0, rows.size + 1, rows.shape[1])
    ).cast(pa.binary())


def _unpack_signs(packed: pa.Array, num_bits: int) -> np.ndarray:
    """Unpack the first ``num_bits`` bits of each code into a boolean matrix."""
    data, bounds = to_byte_buffer(packed)
    leading_bytes = data[bounds[:-1, None] + np.arange(ceil(num_bits / 8))]
    return np.unpackbits(leading_bytes, axis=1, count=num_bits).view(bool)
