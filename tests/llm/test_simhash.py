"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
import re

import pyarrow as pa
import pytest
import xxhash

from supplyweave.llm import queries
from supplyweave.llm.components import connected_components
from supplyweave.llm.simhash import group_fingerprints, find_near_duplicates
from tests.llm.support import (
    ASCII_LOWER,
    documents,
    read_generated_column,
    random_text,
    table,
    with_edge_case_rows,
)
from tests.support.results import index_by_key, rows, settings


def reference_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(ASCII_LOWER))
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def reference_components(fingerprints, radius):
    components = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root
                stack += [
                    other_id
                    for other_id in fingerprints
                    if (fingerprints[doc_id] ^ fingerprints[other_id]).bit_count()
                    <= radius
                ]
    return components


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def test_handles_edge_case_rows_and_long_text(spark):
    long_text = random_text(random.Random(1), 20_000)
    input_rows, texts = with_edge_case_rows(
        [long_text, f"{long_text} and more", "a b c " * 9, "two words", "a b c d"]
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    groups = reference_components(fingerprints, 3)
    result_df = find_near_duplicates(documents(spark, input_rows))
    assert rows(result_df) == [
        (doc_id, signed(fingerprints[doc_id]), groups[doc_id])
        for doc_id in sorted(texts)
    ]


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_groups_fingerprints_within_hamming_radius(spark, radius):
    rng, values = random.Random(radius), []
    for _ in range(150):
        values.append(rng.getrandbits(64))
        for _ in range(3):
            values.append(
                values[-1]
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            )
    rng.shuffle(values)
    fingerprints_df = table(
        spark, enumerate(map(signed, values)), doc_id=pa.int64(), fingerprint=pa.int64()
    )
    actual = index_by_key(
        group_fingerprints(fingerprints_df, radius), "doc_id", "component_id"
    )
    assert actual == reference_components(dict(enumerate(values)), radius)


def test_connected_components_resolves_chain_and_star_across_partitions(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (2_000, leaf) for leaf in range(1_000, 1_500)
    ]
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 4,
        },
    ):
        roots = index_by_key(
            connected_components(table(spark, edges, node=pa.int64(), root=pa.int64())),
            "node",
            "root",
        )
    assert roots == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1_001, 1_500), 2_000], 1_000
    )


def test_handles_empty_input(spark):
    assert rows(find_near_duplicates(documents(spark, []))) == []


def test_matches_reference_on_generated_documents(spark, generated_dir):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_generated_column(
            generated_dir, "documents", "doc_id", "text"
        ).items()
    }
    groups = reference_components(fingerprints, 3)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert rows(queries.simhash_groups(spark, generated_dir)) == expected
