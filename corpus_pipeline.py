"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory of auxiliary tables (``labels``
with their ``documents``, and ``benchmark``). All stages but the last preserve the input columns, including extra ones.
Empty input produces empty output, and null and empty texts pass through unchanged.

The first stage filters each row independently. Later stages use ``doc_id`` as the document key: rows with a null
``doc_id`` are dropped, and duplicates are resolved by keeping the row with the lexicographically greatest text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from supplyweave.llm.corpus import deduplicate_documents, materialize, exclude_ids
from supplyweave.llm.decontamination import find_overlaps
from supplyweave.llm.packing import pack_sequences, explode_pieces
from supplyweave.llm.queries import (
    TOXICITY_THRESHOLD,
    byte_level_vocabulary,
    toxicity_model,
)
from supplyweave.llm.simhash import find_near_duplicates
from supplyweave.llm.substring_dedup import remove_repeated_passages
from supplyweave.sources.landing import Landing


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows whose text scores below the toxicity threshold."""
    return docs.filter(toxicity_model(spark, sf_dir).score("text") < TOXICITY_THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster. All texts without words form one cluster."""
    duplicates_df = find_near_duplicates(docs, shingle_words=3, radius=3).filter(
        "doc_id != component_id"
    )
    return exclude_ids(deduplicate_documents(docs), duplicates_df)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that occur in an earlier document, dropping documents that become empty.

    Multi-byte characters are never split, and ``n_chars`` is updated when the text changes.
    """
    deduped_df = remove_repeated_passages(
        docs, min_length=50, whole_characters=True, with_rows=True
    )
    replacements = {
        "text": "IF(row.text IS NULL, NULL, CAST(kept AS STRING))",
        "n_chars": "IF(size(spans) = 0, row.n_chars, char_length(CAST(kept AS STRING)))",
    }
    columns = [
        expr(replacements[name]) if name in replacements else col("row")[name]
        for name in docs.columns
    ]
    return (
        deduped_df.filter("n_bytes = 0 OR octet_length(kept) > 0")
        .select(columns)
        .toDF(*docs.columns)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that overlap a benchmark item."""
    return exclude_ids(
        deduplicate_documents(docs),
        find_overlaps(docs, Landing(spark, sf_dir).read("benchmark")),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a sequence and an optimizer step."""
    return explode_pieces(pack_sequences(docs, byte_level_vocabulary(end_id=0)))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet in shared storage."""
    docs = Landing(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
