"""Entry points that run each corpus operator on its full table with the production settings.

Each takes a session and the directory containing ``documents``, ``benchmark``, ``labels``, ``embeddings`` and
``pages``. Large outputs such as token ids are reduced to checksums so that runs can be compared; call the operators
directly for the full outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from supplyweave.llm import (
    decontamination,
    licenses,
    neighbours,
    packing,
    simhash,
    suffix_tree,
    url_filter,
)
from supplyweave.llm.substring_dedup import remove_repeated_passages
from supplyweave.llm.token_files import read_token_files, write_token_files
from supplyweave.llm.tokens import Vocabulary
from supplyweave.llm.toxicity import ToxicityModel, fit_toxicity
from supplyweave.sources.lakehouse import Lakehouse
from supplyweave.sources.landing import Landing

TOXICITY_THRESHOLD = 0.3

# Phrases whose label is always reported, regardless of how the signature rules evaluate the surrounding text.
BASE_PHRASES = (
    licenses.LicenseSignature("mit", 0.9, "mit", "under the mit license", firm=True),
    licenses.LicenseSignature(
        "apache-2", 0.9, "apache", "apache license version 2", firm=True
    ),
    licenses.LicenseSignature("cc-by-nc", 0.8, "nc", "cc by nc", firm=True),
)

SITE_RULES = (
    url_filter.SiteRule("allow", "com", "/"),
    url_filter.SiteRule("block", "example.com", "/en/"),
    url_filter.SiteRule("allow", "www.example.com", "/en/"),
    url_filter.SiteRule("block", "net", "/es/"),
    url_filter.SiteRule("block", "net", "/fr/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-word n-gram with a benchmark item, allowing up to two substitutions."""
    landing_zone = Landing(spark, data_dir)
    return decontamination.flag_contamination(
        landing_zone.read("documents"), landing_zone.read("benchmark")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the positions of its ``BASE_PHRASES`` matches."""
    signatures = [*licenses.get_default_signatures(), *BASE_PHRASES]
    scanned_df = licenses.scan_licenses(
        Landing(spark, data_dir).read("documents"), signatures
    )
    return scanned_df.selectExpr(
        "*", "filter(detections, found -> found.firm) AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS BIGINT) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    groups_df = simhash.find_near_duplicates(
        Landing(spark, data_dir).read("documents"), shingle_words=3, radius=3
    )
    return groups_df.selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 256, 512 and 1,024 tokens and return the position of each piece."""
    docs_df = Landing(spark, data_dir).read("documents")
    sequences_df = packing.pack_sequences(
        docs_df, byte_level_vocabulary(0, tokenizer_dir)
    )
    return packing.explode_pieces(sequences_df).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "window",
        "step_id",
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as Arrow token files (to a scratch directory by default) and read back an index of them."""
    output_dir = output_dir or Lakehouse(spark).path("tokens")
    write_token_files(
        Landing(spark, data_dir).read("documents"),
        output_dir,
        byte_level_vocabulary(2, tokenizer_dir),
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the 25% holdout set."""
    score_col = toxicity_model(spark, data_dir).score("text").alias("score")
    scored_df = Landing(spark, data_dir).read("documents").select("doc_id", score_col)
    return scored_df.selectExpr(
        "doc_id",
        f"{_holdout_condition(4)} AS held_out",
        "score",
        f"CAST(score >= {TOXICITY_THRESHOLD}D AS INT) AS predicted",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes of each document covered by 50-byte substrings of earlier documents, and hash the rest."""
    return remove_repeated_passages(
        Landing(spark, data_dir).read("documents"), min_length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding."""
    vectors_df = Landing(spark, data_dir).read("embeddings")
    return neighbours.nearest_neighbours(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0"), k=20
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on six sevenths of the documents."""
    docs_df = Landing(spark, data_dir).read("documents")
    tree = suffix_tree.fit_suffix_tree(docs_df.filter(f"NOT {_holdout_condition(7)}"))
    return suffix_tree.score_documents(docs_df, tree).selectExpr(
        "doc_id",
        f"{_holdout_condition(7)} AS held_out",
        "n_tokens",
        "n_known",
        f"{tree.train_tokens}L AS train_tokens",
        "base_score",
        "score",
        "mean_depth",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page, using ``SITE_RULES`` where they match and falling back to the mined rules.

    The labels for mining come from the current policy: a URL is blocked if a site rule blocks it. The mined rules
    generalise that policy to URLs that resemble the blocked ones but do not match the rules' exact hosts and paths.
    """
    pages_df = Landing(spark, data_dir).read("pages")
    labels_df = url_filter.with_site_rules(pages_df, SITE_RULES).selectExpr(
        "url", "site_verdict <=> 'block' AS blocked"
    )
    return url_filter.classify_urls(
        pages_df, url_filter.mine_rules(labels_df), SITE_RULES
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labels in ``data_dir``, excluding the 25% holdout set."""
    landing_zone = Landing(spark, data_dir)
    return fit_toxicity(
        landing_zone.read("documents"),
        landing_zone.read("labels").filter(f"NOT {_holdout_condition(4)}"),
    )


def byte_level_vocabulary(end_id: int, tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,000-token byte-level BPE vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        end_id,
    )


def _holdout_condition(n_folds: int) -> str:
    return f"(crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % {n_folds} = 2)"
