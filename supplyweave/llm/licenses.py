"""Licence notice detection using prioritized signature rules.

Text is normalized to lowercase words separated by single spaces, so rules are insensitive to case, punctuation and
line breaks. Each rule has a keyword, and its regular expression runs only on texts that contain that keyword.
Overlapping detections are resolved in two steps: those contained in another detection are suppressed, and then so
are any remaining ones that share a word with a detection from a higher-priority rule.

Uses only built-in Spark SQL functions. The texts are scanned once; only a small row per detection is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from supplyweave.functions.sql import literal
from supplyweave.llm.corpus import ascii_lower, with_columns_once, select_texts
from supplyweave.operators.relational import create_literal_df, aggregate_by

_WORD = r"[a-z0-9\x{80}-\x{10FFFF}]+"

# Macros available to the patterns in the rule file.
_PATTERN_MACROS = {
    "<license>": "licen[cs]e",
    "<licensed>": "(?:licen[cs]ed|released|distributed|published|provided|available|offered)",
    "<under>": "under (?:the terms (?:and conditions )?of )?(?:the |an? )?",
    "<v>": "(?:version |ver |v |v)?",
    "<later>": "(?:of the licen[cs]e )?or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "<fsf>": "(?:as published by the free software foundation )?(?:either )?",
    "<nc>": "non ?commercial",
    "<nd>": "no ?deriv(?:s|atives|ative works)",
    "<sa>": "share ?alike",
}


class LicenseSignature(NamedTuple):
    """A regex ``pattern`` over space-separated words that identifies a licence. Matches must contain the word ``keyword``.

    The label of a ``firm`` signature is reported even if a longer or higher-priority detection suppresses it.
    """

    label: str
    confidence: float
    keyword: str
    pattern: str
    firm: bool = False


def get_default_signatures() -> list[LicenseSignature]:
    """Load the bundled signatures, highest priority first."""
    signatures = []
    for line in (
        (files(__package__) / "license_signatures.txt").read_text("utf-8").splitlines()
    ):
        if line and not line.startswith("#"):
            label, confidence, keyword, pattern = line.split(maxsplit=3)
            for macro, expansion in _PATTERN_MACROS.items():
                pattern = pattern.replace(macro, expansion)
            signatures.append(
                LicenseSignature(label, float(confidence), keyword, pattern)
            )
    return signatures


def scan_licenses(
    docs: DataFrame, signatures: Sequence[LicenseSignature] | None = None
) -> DataFrame:
    """Detect licences and return one row per document: ``doc_id``, ``n_words``, ``detections``, ``labels``, ``score``.

    Words are runs of ASCII letters, digits and any non-ASCII characters. A detection has ``start`` and ``end``
    (0-based word offsets, end exclusive), ``label``, ``confidence``, ``firm`` and ``suppressed``. ``labels`` holds the
    sorted labels of unsuppressed or firm detections, and ``score`` is their highest confidence, or 0. If two detections
    cover the same span, the earlier signature takes precedence. Null or empty text has no words, and empty input
    returns no rows. For ID edge cases, see ``corpus.deduplicate_documents``.
    """
    signatures = get_default_signatures() if signatures is None else signatures
    resolved = _resolve_overlaps(_match_signatures(select_texts(docs), signatures))
    detection_expr = "IF(label IS NULL, NULL, struct(start, end, label, confidence, firm, suppressed))"
    return aggregate_by(
        resolved,
        ["doc_id", "n_words"],
        f"array_sort(collect_list({detection_expr})) AS detections",
        "array_sort(collect_set(IF(firm OR NOT suppressed, label, NULL))) AS labels",
        "max(IF(firm OR NOT suppressed, coalesce(confidence, 0D), 0D)) AS score",
    )


def _match_signatures(
    texts: DataFrame, signatures: Sequence[LicenseSignature]
) -> DataFrame:
    """Return one row per signature match, plus one placeholder row with a null label per document."""
    rules = create_literal_df(
        texts.sparkSession,
        "priority INT, label STRING, confidence DOUBLE, keyword STRING, pattern STRING, firm BOOLEAN",
        [
            (priority, *rule._replace(pattern=f" (?:{rule.pattern})(?= )"))
            for priority, rule in enumerate(signatures)
        ],
    )
    keywords = ", ".join(
        literal(keyword) for keyword in sorted({rule.keyword for rule in signatures})
    )
    tokenized = texts.selectExpr(
        "doc_id",
        f"regexp_extract_all({ascii_lower('text')}, {literal(_WORD)}, 0) AS words",
    )
    with_keywords = with_columns_once(
        tokenized, present=f"array_intersect(words, array({keywords}))"
    ).selectExpr(
        "doc_id",
        "CAST(size(words) AS BIGINT) AS n_words",
        "IF(size(present) > 0, concat(' ', concat_ws(' ', words), ' '), '') AS line",
        "present",
    )
    # The empty keyword joins to no rule, which preserves a placeholder row for every document.
    candidates = with_keywords.selectExpr(
        "*", "explode(array_append(present, '')) AS keyword"
    ).join(broadcast(rules), "keyword", "left")
    extracted = with_columns_once(
        candidates, found="regexp_extract_all(line, pattern, 0)"
    ).filter("keyword = '' OR size(found) > 0")
    matches = extracted.selectExpr(
        "* EXCEPT (line, present, keyword, pattern, found)",
        f"""posexplode_outer(zip_with(found, slice(split(line, pattern), 1, size(found)),
            (hit, gap) -> struct({_count_spaces("gap")} AS skipped, {_count_spaces("hit")} AS length))) AS (number, hit)""",
    )
    end_expr = "sum(hit.skipped + hit.length) OVER (PARTITION BY doc_id, priority ORDER BY number)"
    return matches.repartition("doc_id").selectExpr(
        "* EXCEPT (number, hit)",
        f"{end_expr} - hit.length AS start",
        f"{end_expr} AS end",
    )


def _resolve_overlaps(detections: DataFrame) -> DataFrame:
    """Add the ``suppressed`` column. Every step operates within one document, so no additional shuffle is needed."""
    max_preceding_end = """max(end) OVER (PARTITION BY doc_id ORDER BY start, end DESC, priority
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    detection_words = (
        detections.selectExpr("*", f"({max_preceding_end} >= end) IS TRUE AS contained")
        .selectExpr(
            "*", "explode_outer(IF(contained, NULL, sequence(start, end - 1))) AS word"
        )
        .selectExpr(
            "*",
            "min(priority) OVER (PARTITION BY doc_id, word) < priority AS outranked",
        )
    )
    return aggregate_by(
        detection_words,
        detections.columns,
        "bool_or(contained OR outranked) AS suppressed",
    )


def _count_spaces(text_expr: str) -> str:
    """Build a SQL expression that counts spaces. One space precedes each word, so this equals the word count."""
    return f"octet_length({text_expr}) - octet_length(replace({text_expr}, ' '))"
