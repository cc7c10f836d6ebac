"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
import string
from collections.abc import Iterable, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CLASHING_COLUMNS = "words block score count hash seed kept toxic chosen label pool start _place fingerprint".split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n ",
    "one",
    "Two WORDS",
    "ÉCOLE École İstanbul \u212a straße 日本語\u3000のテキスト 🙂🙂",
    "  lead and trail  \n\n",
    "no\u00a0break \u00a0 thin\u2009 \u0085 nul\x00byte \x1c sep\x0bv\x0cf",
    "it's  they'll 'd <|endoftext|> a<|endoftext|>b 12,345.67",
)


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5_000) -> str:
    """Generate a text of uniformly sampled words such as ``w417``."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def table(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    """Create a DataFrame from the rows, with at most three partitions."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    return spark.createDataFrame(arrow_table).coalesce(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of (``doc_id``, ``text``) rows with all ``CLASHING_COLUMNS`` added."""
    df = table(spark, rows, doc_id=pa.int64(), text=pa.string())
    return df.selectExpr("*", *(f"'other' AS {name}" for name in CLASHING_COLUMNS))


def with_edge_case_rows(
    texts: Iterable[str],
) -> tuple[list[tuple[int | None, str | None]], dict[int, str]]:
    """Rows for these texts and the ``ODD_TEXTS``, with a repeated row, a shared id and a missing id.

    Also returns the documents that the rows stand for.
    """
    base_rows = list(zip(range(-6, 10**6, 3), [*texts, *EDGE_CASE_TEXTS]))
    rows = [
        *base_rows,
        base_rows[0],
        (2**40, "a lesser text"),
        (2**40, "the greater text"),
        (None, "without an id"),
    ]
    random.Random(0).shuffle(rows)
    return rows, {doc_id: text or "" for doc_id, text in base_rows} | {
        2**40: "the greater text"
    }


def read_generated_column(
    data_dir: str, name: str, key_column: str, value_column: str
) -> dict:
    """Read one column of a generated table into a dict keyed by ``key_column``."""
    columns = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=[key_column, value_column]
    ).to_pydict()
    return dict(zip(columns[key_column], columns[value_column]))


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a public tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(
    texts: Mapping[int, str], end_id: int, name: str = "byte_bpe_50k.json"
) -> dict[int, list[int]]:
    """Encode each full text as token ids and append ``end_id``."""
    return {
        key: [*_tokenizer(name).encode(text, add_special_tokens=False).ids, end_id]
        for key, text in texts.items()
    }


def as_bytes(ids: Iterable[int]) -> bytes:
    """Serialize ids as little-endian unsigned 32-bit integers."""
    return np.array(list(ids), "<u4").tobytes()


def assert_jvm_only_plan(df: DataFrame) -> None:
    """Assert that the physical plan runs entirely in the JVM, with no Cartesian or nested loop joins."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))
