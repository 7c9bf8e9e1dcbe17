"""b-bit MinHash (Li and König, "b-bit minwise hashing", 2010), with per-task candidate screening and verification."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from placegrid.functions.kernels import label_connected_components
from placegrid.llm.batches import CHUNK_BYTES, RaggedArray, chunk_slices, rebatch_by_key
from placegrid.llm.words import (
    min_hashes,
    mix_hash64,
    odd_multipliers,
    shingles,
    split_words,
)

SKETCH_SCHEMA = (
    "n_shingles long, fingerprint binary, signature array<long>, buckets array<long>"
)


@dataclass(frozen=True)
class MinHashScheme:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their ASCII-lowercased sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent`` percent. The number of bands and the signature cutoff are derived from
    ``miss_probability``, the false negative rate of each stage for a pair exactly at the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    bits: int = 2
    miss_probability: float = 1e-6

    @property
    def bands(self) -> int:
        """Number of LSH bands. Each text is assigned to one bucket per band."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )

    @property
    def hashes(self) -> int:
        """Number of MinHash values per signature."""
        return self.bands * self.band_rows

    def corrected(self, num_matches: np.ndarray | int) -> np.ndarray | float:
        """Estimate Jaccard similarity from the number of matching hashes, correcting for random b-bit collisions."""
        collision_prob = 2.0**-self.bits
        return (num_matches / self.hashes - collision_prob) / (1 - collision_prob)

    def least_estimate(self) -> float:
        """Return the cutoff on estimated similarity that keeps the false negative rate within ``miss_probability``."""
        match_prob = 1 - (1 - self.percent / 100) * (1 - 2.0**-self.bits)
        binomial_pmf = np.polynomial.polynomial.polypow(
            [1 - match_prob, match_prob], self.hashes, maxpower=None
        )
        return self.corrected(
            int(np.searchsorted(np.cumsum(binomial_pmf), self.miss_probability))
        )

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return the distinct shingle hashes of each text."""
        return shingles(
            split_words(pc.ascii_lower(texts)).hashes(), self.shingle_words
        ).distinct()

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's shingle count, 128-bit fingerprint, b-bit signature (as bit planes) and bucket keys."""
        shingle_sets = self.shingle_sets(texts)
        minima = min_hashes(shingle_sets, self.hashes)
        # Start at bit 32 because multiplicative hashing uses the upper half of the product.
        planes = (
            minima[:, None, :]
            >> np.arange(32, 32 + self.bits, dtype=np.uint64)[:, None]
        ) & np.uint64(1)
        padded = np.pad(
            planes.astype(np.uint8), [(0, 0), (0, 0), (0, -self.hashes % 64)]
        )
        signatures = (
            np.packbits(padded, axis=2).reshape(len(shingle_sets), -1).view(np.int64)
        )
        bands = mix_hash64(minima).reshape(
            len(shingle_sets), self.bands, self.band_rows
        )
        buckets = (bands * odd_multipliers(self.band_rows)).sum(axis=2).view(np.int64)
        fingerprints = pa.array(
            [
                xxhash.xxh3_128_digest(shingle_sets[row])
                for row in range(len(shingle_sets))
            ]
        )
        list_columns = (
            RaggedArray(
                matrix.ravel(), np.arange(len(shingle_sets) + 1) * matrix.shape[1]
            )
            for matrix in (signatures, buckets)
        )
        columns = [
            shingle_sets.sizes,
            fingerprints,
            *(column.to_arrow() for column in list_columns),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "fingerprint", "signature", "buckets"]
        )

    def estimates(self, signatures: np.ndarray) -> np.ndarray:
        """Estimate the pairwise Jaccard similarity of the signatures using popcounts."""
        mismatches = np.zeros((len(signatures), len(signatures)), np.int32)
        for planes in (
            signatures.view(np.uint64).reshape(len(signatures), self.bits, -1).T
        ):
            mismatches += np.bitwise_count(
                np.bitwise_or.reduce(planes[:, :, None] ^ planes[:, None, :])
            )
        return self.corrected(self.hashes - mismatches)


class _CandidateFilter:
    """Finds candidate pairs in a batch by signature and set size, excluding pairs already in the same component."""

    def __init__(self, batch: pa.RecordBatch, scheme: MinHashScheme) -> None:
        self._scheme = scheme
        self._least = scheme.least_estimate()
        self._signatures = (
            batch["signature"].flatten().to_numpy().reshape(len(batch), -1)
        )
        self._sizes = batch["n_shingles"].to_numpy()
        self.components = batch["component"].to_numpy()

    def among(self, rows: slice) -> np.ndarray:
        """Return a symmetric boolean matrix of the candidate pairs within ``rows``."""
        sizes = self._sizes[rows]
        components = self.components[rows]
        large_enough = 100 * sizes[:, None] >= self._scheme.percent * sizes
        is_similar = self._scheme.estimates(self._signatures[rows]) >= self._least
        return (
            is_similar
            & large_enough
            & large_enough.T
            & (components[:, None] != components)
        )


def screen_tiles(
    batches: Iterator[pa.RecordBatch], scheme: MinHashScheme
) -> Iterator[pa.RecordBatch]:
    """Cluster each tile's candidates by signature and yield (``cluster``, ``member``) rows, omitting singletons.

    A cluster's id is a hash of its members, so a cluster found by several bands is only verified once.
    """
    for batch, tiles in rebatch_by_key(batches, "tile"):
        candidate_filter, members = (
            _CandidateFilter(batch, scheme),
            batch["member"].to_numpy(),
        )
        roots = np.concatenate(
            [
                tile.start
                + label_connected_components(
                    tile.stop - tile.start, *np.nonzero(candidate_filter.among(tile))
                )
                for tile in tiles
            ]
        )
        cluster_ids = np.zeros(len(batch), np.uint64)
        np.add.at(cluster_ids, roots, mix_hash64(members.view(np.uint64)))
        is_clustered = np.bincount(roots)[roots] > 1
        yield pa.record_batch(
            {
                "cluster": cluster_ids[roots].view(np.int64)[is_clustered],
                "member": members[is_clustered],
            }
        )


def _merge_components(
    shingle_sets: RaggedArray,
    candidates: np.ndarray,
    components: np.ndarray,
    threshold_percent: int,
) -> np.ndarray:
    """Merge the components of pairs whose exact Jaccard similarity meets the threshold, skipping connected pairs."""
    vocabulary, codes = np.unique(shingle_sets.values, return_inverse=True)
    shingle_sets, sizes, components = (
        RaggedArray(codes, shingle_sets.offsets),
        shingle_sets.sizes,
        components.copy(),
    )
    last_seen_row = np.full(len(vocabulary), -1)
    for row, candidate_mask in enumerate(np.triu(candidates)):
        candidate_rows = np.flatnonzero(
            candidate_mask & (components != components[row])
        )
        if len(candidate_rows):
            last_seen_row[shingle_sets[row]] = row
            candidate_sets = shingle_sets.take(candidate_rows)
            overlap = candidate_sets.totals(last_seen_row[candidate_sets.values] == row)
            matched_rows = candidate_rows[
                100 * overlap
                >= threshold_percent * (sizes[row] + sizes[candidate_rows] - overlap)
            ]
            components[np.isin(components, components[matched_rows])] = components[row]
    return components


def verify_clusters(
    batches: Iterator[pa.RecordBatch], scheme: MinHashScheme
) -> Iterator[pa.RecordBatch]:
    """Verify clusters on full text and yield edges (``a``, ``b``) between components, at most n - 1 for n members."""
    for batch, clusters in rebatch_by_key(batches, "cluster"):
        candidate_filter = _CandidateFilter(batch, scheme)
        old_labels = candidate_filter.components
        labels_per_cluster = []
        text_bytes = np.add.reduceat(
            pc.binary_length(batch["text"]).to_numpy(),
            [rows.start for rows in clusters],
        )
        for chunk in chunk_slices(text_bytes, CHUNK_BYTES):
            start_row = clusters[chunk][0].start
            shingle_sets = scheme.shingle_sets(
                batch["text"][start_row : clusters[chunk][-1].stop]
            )
            for rows in clusters[chunk]:
                cluster_sets = shingle_sets.take(
                    np.arange(rows.start, rows.stop) - start_row
                )
                labels_per_cluster.append(
                    _merge_components(
                        cluster_sets,
                        candidate_filter.among(rows),
                        old_labels[rows],
                        scheme.percent,
                    )
                )
        new_labels = np.fromiter(
            itertools.chain.from_iterable(labels_per_cluster), np.int64
        )
        yield pa.record_batch(
            {
                "a": old_labels[new_labels != old_labels],
                "b": new_labels[new_labels != old_labels],
            }
        )
