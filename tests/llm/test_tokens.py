"""Tests for encoding, sequence packing and token files against the tokenizer's output for each full text."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest

from supplyweave.llm import queries, token_files, tokens
from supplyweave.llm.packing import WindowTiers, pack_sequences, explode_pieces
from supplyweave.llm.token_files import TokenFile, read_token_files, write_token_files
from supplyweave.llm.tokens import Encoder, Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_bytes,
    documents,
    read_generated_column,
    random_text,
    token_ids,
    get_tokenizer_path,
    with_edge_case_rows,
)
from tests.support.results import collect_records, rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(get_tokenizer_path(), end_id=2)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    input_rows, texts = with_edge_case_rows(
        [
            *(random_text(rng, rng.choice([1, 2, 4, 8, 30])) for _ in range(400)),
            random_text(rng, 9_000),
        ]
    )
    return input_rows, token_ids(texts, end_id=2)


def group_and_sort(records, group_key, sort_key):
    groups = defaultdict(list)
    for record in sorted(records, key=lambda record: record[sort_key]):
        groups[record[group_key]].append(record)
    return groups


def assert_contiguous(pieces, offset_col):
    assert [piece[offset_col] for piece in pieces] == [
        0,
        *accumulate(piece["length"] for piece in pieces[:-1]),
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_across_cache_hits_and_evictions(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 300)
    rng = random.Random(2)
    encoder = Encoder(Vocabulary.load(get_tokenizer_path(name), end_id=0))
    fragments = [
        *" \n\t\r\x1f\u00a0\u0085\u1680\u2003\u2028\u3000aZ9.'é日🙂",
        " ",
        " ",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    batches = [
        ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)]
        for _ in range(6)
    ]
    for texts in (
        [""],
        [text or "" for text in EDGE_CASE_TEXTS],
        *batches,
        batches[-1],
    ):
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == list(token_ids(dict(enumerate(texts)), 0, name).values())


def test_packs_each_token_once_into_full_windows_and_uniform_steps(
    spark, vocabulary, corpus
):
    input_rows, expected = corpus
    tiers = WindowTiers((8, 16, 64), step_tokens=256)
    pieces = collect_records(
        explode_pieces(
            pack_sequences(
                documents(spark, input_rows), vocabulary, tiers, pool_bytes=40_000
            )
        )
    )
    pieces_by_doc = group_and_sort(pieces, "doc_id", "start")
    assert pieces_by_doc.keys() == expected.keys()
    for doc_id, doc_pieces in pieces_by_doc.items():
        assert_contiguous(doc_pieces, "start")
        assert b"".join(piece["token_ids"] for piece in doc_pieces) == as_bytes(
            expected[doc_id]
        )
        assert {piece["doc_tokens"] for piece in doc_pieces} == {len(expected[doc_id])}

    padding_lengths = []
    for doc_pieces in group_and_sort(pieces, "sequence_id", "offset").values():
        assert_contiguous(doc_pieces, "offset")
        padding_lengths.append(
            doc_pieces[0]["window"] - sum(piece["length"] for piece in doc_pieces)
        )
    assert (
        min(padding_lengths) == 0
        and sum(padding > 0 for padding in padding_lengths) <= 2
    )
    assert {piece["window"] for piece in pieces} == {8, 16, 64}
    assert any(piece["window"] == 64 and piece["doc_tokens"] <= 16 for piece in pieces)

    steps = group_and_sort(pieces, "step_id", "offset").values()
    assert all(len({piece["window"] for piece in step}) == 1 for step in steps)
    assert all(sum(piece["length"] for piece in step) <= 256 for step in steps)


def test_balances_attention_cost_across_steps(spark, vocabulary):
    texts = [" a" * 15] * 4 + [" a"] * 32
    packed_df = pack_sequences(
        documents(spark, enumerate(texts)),
        vocabulary,
        WindowTiers((16,), step_tokens=32),
    )
    steps = group_and_sort(
        collect_records(explode_pieces(packed_df)), "step_id", "offset"
    ).values()
    assert [sum(piece["length"] ** 2 for piece in step) for step in steps] == [
        16**2 + 8 * 2**2
    ] * 4


def test_packing_is_independent_of_input_partitioning(spark, vocabulary, corpus):
    docs_df = documents(spark, corpus[0][:80])
    baseline_df, repartitioned_df = (
        pack_sequences(df, vocabulary)
        for df in (docs_df, docs_df.repartition(2, "text"))
    )
    assert rows(baseline_df, "sequence_id", "token_ids") == rows(
        repartitioned_df, "sequence_id", "token_ids"
    )


def test_token_files_round_trip_and_support_random_access(
    spark, vocabulary, corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "_TOKENS_PER_BATCH", 100)
    input_rows, expected = corpus
    output_dir = str(tmp_path / "token filés")
    manifest_df = write_token_files(
        documents(spark, input_rows), output_dir, vocabulary, sequence_length=16
    )
    doc_ids = sorted(expected)
    starts = accumulate((len(expected[doc_id]) for doc_id in doc_ids), initial=0)
    expected_rows = [
        (doc_id, start, len(expected[doc_id]), as_bytes(expected[doc_id]))
        for doc_id, start in zip(doc_ids, starts)
    ]
    assert rows(read_token_files(spark, output_dir)) == expected_rows

    token_stream = [token for doc_id in doc_ids for token in expected[doc_id]]
    for entry in collect_records(manifest_df):
        token_file = TokenFile(f"{output_dir}/{entry['file']}")
        expected_tokens = token_stream[entry["first_token"] :][: entry["n_tokens"]]
        assert len(token_file) == entry["n_sequences"]
        for index in (len(token_file) - 1, 0, len(token_file) // 2):
            ids, mask = token_file[index]
            assert len(ids) == len(mask) == 16 and not ids.flags.owndata
            assert (
                ids[mask.to_numpy(zero_copy_only=False)].tolist()
                == expected_tokens[16 * index :][:16]
            )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, input_rows), output_dir, vocabulary)


def test_empty_input(spark, vocabulary, tmp_path):
    assert rows(pack_sequences(documents(spark, []), vocabulary)) == []
    assert (
        rows(
            write_token_files(
                documents(spark, []), str(tmp_path / "tokens"), vocabulary
            )
        )
        == []
    )
    assert rows(read_token_files(spark, str(tmp_path / "tokens"))) == []


def test_packing_and_token_index_on_generated_documents(spark, generated_dir):
    ids = token_ids(
        read_generated_column(generated_dir, "documents", "doc_id", "text"), end_id=0
    )
    pieces = collect_records(queries.packed_pieces(spark, generated_dir))
    for piece in pieces:
        assert piece["ids_crc32"] == zlib.crc32(
            as_bytes(ids[piece["doc_id"]][piece["start"] :][: piece["length"]])
        )
    n_tokens = sum(map(len, ids.values()))
    assert sum(piece["length"] for piece in pieces) == n_tokens
    assert (
        sum({piece["sequence_id"]: piece["window"] for piece in pieces}.values())
        - n_tokens
        < 1024
    )

    starts = dict(
        zip(
            sorted(ids),
            accumulate((len(ids[doc_id]) for doc_id in sorted(ids)), initial=0),
        )
    )
    expected = [
        (
            doc_id,
            starts[doc_id],
            len(ids[doc_id]),
            zlib.crc32(as_bytes([*ids[doc_id][:-1], 2])),
        )
        for doc_id in starts
    ]
    assert rows(queries.token_file_index(spark, generated_dir)) == expected
