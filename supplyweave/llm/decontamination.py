"""Benchmark decontamination using spaced seeds.

A seed is the hash of the words at a mask's 1 positions; words at its 0 positions are ignored. Documents and
benchmark items that share a seed are aligned at that position and compared word by word around it. The masks are
chosen so that at least one matches wherever the allowed substitutions fall, so no overlap is missed.

Uses only built-in Spark SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from supplyweave.functions.sql import literal
from supplyweave.llm.corpus import (
    with_columns_once,
    materialize,
    select_texts,
    filter_by_ids,
)
from supplyweave.operators.relational import first_per_key, join_dimension, aggregate_by

_WORDS = f"regexp_extract_all(lower(text), {literal(r'[\p{L}\p{M}\p{N}]+')}, 0)"

# The bitmap prefilter is capped at 2^22 64-bit words, regardless of benchmark size.
_BITMAP_WORD_INDEX = f"seed & {(1 << 22) - 1}"
_BITMAP_BIT_MASK = "shiftleft(1L, CAST(shiftrightunsigned(seed, 58) AS INT))"


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks and thresholds. An overlap is ``window`` or more aligned words with at most ``substitutions`` mismatches.

    Items shorter than the window must match exactly and in full. Items shorter than every mask never match.
    """

    masks: tuple[str, ...] = ("11110111", "1100101111", "11011001011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        placements = [
            {shift + pos for pos in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"These masks miss an overlap whose words {substituted} are substituted."
                )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the longest overlap for each matching document and benchmark item, breaking ties by earliest position.

    Columns: ``doc_id``, ``item_id``, ``doc_start`` and ``item_start`` (0-based word offsets), ``n_words``,
    ``n_substituted``. Words are case-insensitive runs of letters and digits. Null and empty texts never match, on
    either side. Items with identical words are deduplicated, keeping the smallest ``item_id``. For ID edge cases, see
    ``corpus.deduplicate_documents``.
    """
    return _compute_overlaps(select_texts(docs), benchmark, seeds)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Aggregate ``find_overlaps`` results per document, including uncontaminated documents.

    Columns: ``doc_id``, ``contaminated``, ``n_items``, and the longest overlap's ``overlap_words`` (0 if there is
    none) and ``item_id`` (the smallest on ties). If the benchmark is empty, no document is flagged.
    """
    texts = select_texts(docs)
    overlap_stats = aggregate_by(
        _compute_overlaps(texts, benchmark, seeds),
        ["doc_id"],
        "count(*) AS n_items",
        "max(n_words) AS overlap_words",
        "min_by(item_id, struct(-n_words, item_id)) AS item_id",
    )
    return join_dimension(texts.select("doc_id"), overlap_stats, "doc_id").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(overlap_words, 0) AS overlap_words",
        "item_id",
    )


def _compute_overlaps(
    texts: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    tokenized = benchmark.filter("text IS NOT NULL").selectExpr(
        "item_id", f"{_WORDS} AS item_words"
    )
    items = aggregate_by(
        tokenized,
        ["item_words"],
        "min(item_id) AS item_id",
        "xxhash64(item_words) AS item",
    )
    alignments = materialize(_find_candidate_alignments(texts, items, seeds))
    candidate_docs = filter_by_ids(texts, alignments).selectExpr(
        "doc_id", f"{_WORDS} AS doc_words"
    )
    aligned_items = join_dimension(alignments, items, "item", "inner").selectExpr(
        "*", f"greatest(first_hit - {seeds.window}, -shift, 0) AS low"
    )
    excerpts = aligned_items.selectExpr(
        "doc_id",
        "item",
        "item_id",
        "shift",
        "low",
        "size(item_words) AS item_size",
        f"slice(item_words, low + 1, last_hit + {2 * seeds.window} - low) AS item_part",
    )
    verified = _verify_alignments(excerpts.join(candidate_docs, "doc_id"), seeds)
    return first_per_key(
        verified, ["doc_id", "item"], ["n_words DESC", "doc_start", "item_start"]
    ).drop("item")


def _find_candidate_alignments(
    texts: DataFrame, items: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return each ``shift`` at which a document and an item share seeds, with the first and last hit positions.

    A broadcast bitmap of the benchmark seeds prefilters the corpus seeds map-side to reduce shuffle volume.
    """
    item_seeds = _extract_seeds(items, "item", "item_words", seeds).withColumnRenamed(
        "at", "item_at"
    )
    bitmap = aggregate_by(
        item_seeds,
        [f"{_BITMAP_WORD_INDEX} AS cell"],
        f"bit_or({_BITMAP_BIT_MASK}) AS bits",
    )
    in_bitmap = expr(
        f"cell = ({_BITMAP_WORD_INDEX}) AND (bits & {_BITMAP_BIT_MASK}) != 0"
    )
    doc_seeds = _extract_seeds(texts, "doc_id", _WORDS, seeds).join(
        broadcast(bitmap), in_bitmap, "left_semi"
    )
    return aggregate_by(
        join_dimension(doc_seeds, item_seeds, "seed", "inner"),
        ["doc_id", "item", "at - item_at AS shift"],
        "min(item_at) AS first_hit",
        "max(item_at) AS last_hit",
    )


def _extract_seeds(
    df: DataFrame, key: str, words_expr: str, seeds: SpacedSeeds
) -> DataFrame:
    """Emit one ``seed`` per mask for each word position ``at`` where the mask fits."""

    def build_seed_expr(mask_idx: int, mask: str) -> str:
        masked_hashes = ", ".join(
            f"hashes[at + {pos}]" for pos in _mask_positions(mask)
        )
        return f"IF(at + {len(mask)} <= size(hashes), xxhash64({mask_idx}, {masked_hashes}), NULL)"

    seed_exprs = ", ".join(
        build_seed_expr(mask_idx, mask) for mask_idx, mask in enumerate(seeds.masks)
    )
    return (
        df.selectExpr(key, f"transform({words_expr}, word -> xxhash64(word)) AS hashes")
        .selectExpr(key, "hashes", "explode(sequence(0, size(hashes))) AS at")
        .selectExpr(key, "at", f"explode(array({seed_exprs})) AS seed")
        .filter("seed IS NOT NULL")
    )


def _verify_alignments(aligned: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Find the longest span around the hits within the substitution limit, and keep it if it qualifies as an overlap."""
    max_subs = seeds.substitutions
    excerpts = with_columns_once(
        aligned, doc_part="slice(doc_words, low + shift + 1, size(item_part))"
    ).drop("doc_words")
    mismatches = (
        "filter(sequence(0, size(doc_part) - 1), i -> doc_part[i] != item_part[i])"
    )
    compared = with_columns_once(
        excerpts,
        breaks=f"concat(array(-1), {mismatches}, array_repeat(size(doc_part), {max_subs + 1}))",
    )
    n_mismatches = f"size(breaks) - {max_subs + 2}"
    span_expr = f"""struct(
        breaks[i + {max_subs + 1}] - breaks[i] - 1 AS n_words,
        -i AS earliness,
        low + breaks[i] + 1 AS item_start,
        least({max_subs}, {n_mismatches} - i) AS n_substituted)"""
    longest = with_columns_once(
        compared,
        best=f"array_max(transform(sequence(0, {n_mismatches}), i -> {span_expr}))",
    )
    is_overlap = f"best.n_words >= {seeds.window} OR best.n_words = item_size AND best.n_substituted = 0"
    return longest.filter(is_overlap).selectExpr(
        "doc_id",
        "item",
        "item_id",
        "best.item_start + shift AS doc_start",
        "best.item_start",
        "best.n_words",
        "best.n_substituted",
    )
