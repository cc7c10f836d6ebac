"""Near-duplicate detection using SimHash and a meet-in-the-middle search over Hamming balls.

Two fingerprints are within Hamming distance ``radius`` if and only if the balls of half that radius around them share
a variant. Each distinct fingerprint is expanded to its full ball, the variants are shuffled, and pairs of fingerprints
that share a variant are deduplicated, verified and emitted as edges.

A ball of radius two has 2,081 variants, too many to emit one row each. The shuffle key is instead the variant's
bucket, the XOR-fold of its bits. Because the fold is linear, a ball maps to few buckets, and one (bucket, fingerprint)
row represents all of the ball's variants in that bucket; they are enumerated after the shuffle. Every bit contributes
to the fold, so a cluster of similar fingerprints is spread over many buckets.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from supplyweave.llm.arrays import binary_search, concat_ranges
from supplyweave.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
)
from supplyweave.llm.corpus import ascii_lower, materialize, select_texts
from supplyweave.operators.relational import join_dimension, aggregate_by

_VARIANTS_PER_BUCKET = 1 << 18
_MIN_BUCKET_BITS = 10
_PREFILTER_BITS = 20


def compute_fingerprints(docs_df: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each ``doc_id`` and its 64-bit ``fingerprint``: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms one
    shingle; a null text or one without words has fingerprint zero. See ``corpus.deduplicate_documents`` for ``doc_id``
    edge cases.
    """
    shingle_sql = ", ".join(
        f"get(words, at + {offset})" for offset in range(shingle_words)
    )
    hashes_df = (
        select_texts(docs_df)
        .selectExpr(
            "doc_id", rf"regexp_extract_all({ascii_lower('text')}, '\\S+', 0) AS words"
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(size(words) - {shingle_words}, 0))) AS at",
        )
        .selectExpr(
            "doc_id",
            f"IF(size(words) = 0, 0L, xxhash64(concat_ws(' ', {shingle_sql}))) AS hash",
        )
    )
    # Each sum counts two bit positions at once, one in each 32-bit half of a long.
    vote_exprs = [
        f"sum(shiftrightunsigned(hash, {bit}) & {1 << 32 | 1}) AS votes_{bit}"
        for bit in range(32)
    ]
    majority_exprs = (
        f"shiftleft(CAST(2 * (shiftright(votes_{bit}, {shift}) & {(1 << 32) - 1}) > n AS BIGINT), {shift + bit})"
        for shift in (0, 32)
        for bit in range(32)
    )
    fingerprint_expr = f"aggregate(array({', '.join(majority_exprs)}), 0L, (bits, bit) -> bits | bit) AS fingerprint"
    return aggregate_by(hashes_df, ["doc_id"], "count(*) AS n", *vote_exprs).selectExpr(
        "doc_id", fingerprint_expr
    )


def find_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return the output of ``compute_fingerprints`` with a ``component_id`` column. Empty input returns no rows."""
    return group_fingerprints(
        materialize(compute_fingerprints(docs_df, shingle_words)), radius
    )


def group_fingerprints(fingerprints_df: DataFrame, radius: int) -> DataFrame:
    """Add ``component_id``: the smallest ``doc_id`` reachable via edges of Hamming distance at most ``radius``.

    Documents with the same fingerprint collapse into a single node, identified by their smallest ``doc_id``.
    """
    nodes_df = materialize(
        aggregate_by(fingerprints_df, ["fingerprint"], "min(doc_id) AS node")
    )
    balls = _HammingBalls(radius, nodes_df.count())
    bucketed_df = nodes_df.selectExpr(
        "*", f"{balls.bucket_sql('fingerprint')} AS home"
    ).selectExpr(
        "fingerprint",
        "node",
        f"explode(array({', '.join(f'home ^ {delta}' for delta in balls.steps)})) AS bucket",
    )
    edges_df = bucketed_df.groupBy("bucket").applyInArrow(
        lambda table: balls.meet(table), EDGE_SCHEMA
    )
    roots_df = join_dimension(nodes_df, connected_components(edges_df), "node")
    return join_dimension(fingerprints_df, roots_df, "fingerprint").selectExpr(
        "doc_id", "fingerprint", "coalesce(root, node) AS component_id"
    )


class _HammingBalls:
    """Bit-flip masks within half the radius, grouped by the XOR delta they apply to a fingerprint's bucket.

    An odd radius is split unevenly: a collision counts if the variant is within ``radius // 2`` bits of either
    fingerprint.
    """

    def __init__(self, radius: int, n_fingerprints: int):
        self._radius = radius
        bit_sets = (
            bits
            for size in range(math.ceil(radius / 2) + 1)
            for bits in combinations(range(64), size)
        )
        masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
        )
        self._bits = max(
            _MIN_BUCKET_BITS,
            (n_fingerprints * len(masks) // _VARIANTS_PER_BUCKET).bit_length(),
        )
        self._flips = masks[np.argsort(self._bucket(masks))]
        self.steps, self._firsts, self._counts = np.unique(
            self._bucket(self._flips), return_index=True, return_counts=True
        )

    def bucket_sql(self, value_expr: str) -> str:
        """Return a SQL expression for the bucket of a 64-bit value."""
        fold_expr = " ^ ".join(
            f"shiftrightunsigned({value_expr}, {shift})"
            for shift in range(0, 64, self._bits)
        )
        return f"({fold_expr}) & {(1 << self._bits) - 1}"

    def meet(self, table: pa.Table) -> pa.Table:
        """Return edges between fingerprints whose Hamming balls intersect in one bucket.

        Instead of being linked pairwise, all fingerprints that share a variant are linked to one that is within
        ``radius // 2`` bits of it. This keeps them connected with a linear number of edges.
        """
        fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
        nodes = table["node"].to_numpy()
        delta_idx = np.searchsorted(
            self.steps,
            self._bucket(fingerprints) ^ np.uint64(table["bucket"][0].as_py()),
        )
        row_idx = np.repeat(np.arange(len(fingerprints)), self._counts[delta_idx])
        masks = self._flips[
            concat_ranges(self._firsts[delta_idx], self._counts[delta_idx])
        ]
        variants = fingerprints[row_idx] ^ masks

        inner_idx = np.flatnonzero(np.bitwise_count(masks) <= self._radius // 2)
        inner_idx = inner_idx[
            np.lexsort((nodes[row_idx[inner_idx]], variants[inner_idx]))
        ]
        candidates = _prefilter_indices(variants, inner_idx)
        matches = binary_search(variants[inner_idx], variants[candidates])
        pairs = np.unique(
            row_idx[candidates[matches >= 0]] * len(fingerprints)
            + row_idx[inner_idx[matches[matches >= 0]]]
        )
        left, right = np.divmod(pairs, len(fingerprints))
        within_radius = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= self._radius
        )
        return build_star_edges(nodes[left[within_radius]], nodes[right[within_radius]])

    def _bucket(self, values: np.ndarray) -> np.ndarray:
        folded = reduce(
            np.bitwise_xor,
            (values >> np.uint64(shift) for shift in range(0, 64, self._bits)),
        )
        return folded & np.uint64((1 << self._bits) - 1)


def _prefilter_indices(values: np.ndarray, target_idx: np.ndarray) -> np.ndarray:
    """Return the indices of all values that occur in ``values[target_idx]``, plus a few false positives.

    This is far cheaper than searching for each value.
    """
    slots = (
        values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _PREFILTER_BITS)
    ).view(np.int64)
    occupied = np.zeros(1 << _PREFILTER_BITS, bool)
    occupied[slots[target_idx]] = True
    return np.flatnonzero(occupied[slots])
