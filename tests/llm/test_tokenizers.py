import base64
import json
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clicktide.llm import jobs
from clicktide.llm.arrays import SlotTable
from clicktide.llm.piece_tables import PairCompatibilityChecker, compile_tables
from clicktide.llm.pieces import Encoder, decode_pieces, encode_pieces
from clicktide.llm.tables import PIECE_MODEL, WORD_TOKENIZER, tokenizer_path
from clicktide.llm.texts import TextBlock
from clicktide.llm.token_counts import (
    TokenCounter,
    count_tokens,
    build_token_count_table,
    pre_tokenize,
)
from clicktide.sources.tables import from_rows
from tests.llm.brute_force import digest
from tests.llm.corpus import collect_by_id

FRAGMENTS = [
    *" \n\t\r.,!'=-_1aeésİΣ漢▁\u0301\u00a0\u2003\u0085\x1f",
    "   ",
    "'s",
    "the",
    "ing",
    "<|endoftext|>",
    "<s>",
]
fragments = st.sampled_from(FRAGMENTS) | st.text(max_size=3)
tricky_texts = st.lists(st.lists(fragments, max_size=60).map("".join), min_size=1)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def encoder(library):
    return Encoder(library.serialized_model_proto(), compile_tables(library))


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def counter(request):
    empty_table = SlotTable.with_room(1)
    return TokenCounter(
        Path(tokenizer_path(request.param)).read_text(),
        empty_table.keys,
        empty_table.values,
        cache_slots=64,
    )


def reference_token_counts(texts: dict) -> dict:
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    return {
        doc_id: len(tokenizer.encode(text or "", add_special_tokens=False))
        for doc_id, text in texts.items()
    }


@settings(deadline=None, database=None, max_examples=200)
@given(texts=tricky_texts)
def test_counting_by_pre_token_matches_full_text_encoding(counter, texts):
    expected = [
        len(counter.tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]
    assert list(counter.count(TextBlock([text.encode() for text in texts]))) == expected


@pytest.mark.parametrize(
    "sizes",
    [{}, {"table_entries": 4, "cache_slots": 8, "sample_size": 5}],
    ids=["roomy", "tiny"],
)
def test_token_counts_are_independent_of_cache_tier_sizes(documents, texts, sizes):
    assert collect_by_id(
        count_tokens(documents, tokenizer_path(WORD_TOKENIZER), **sizes), "n_tokens"
    ) == reference_token_counts(texts)


def test_broadcast_table_contains_frequent_pre_tokens(documents):
    table = build_token_count_table(
        documents, Path(tokenizer_path(WORD_TOKENIZER)).read_text(), 1_000, 1_000
    )
    assert list(table.get(pre_tokenize(TextBlock([b" the, unheard"])).hashes())) == [
        1,
        1,
        SlotTable.MISSING,
    ]


def test_rejects_tokenizer_without_pre_tokenizer(documents, tmp_path):
    config = json.loads(Path(tokenizer_path(WORD_TOKENIZER)).read_text()) | {
        "pre_tokenizer": None
    }
    (tmp_path / "unsplit.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="across words"):
        count_tokens(documents, str(tmp_path / "unsplit.json"))


def test_token_counts_job_flags_long_documents(spark, shop_dir, table_texts):
    expected = {
        doc_id: (len(table_texts[doc_id].encode()), n, n > 2048)
        for doc_id, n in reference_token_counts(table_texts).items()
    }
    assert (
        collect_by_id(
            jobs.token_counts(spark, shop_dir), "n_bytes", "n_tokens", "over_limit"
        )
        == expected
    )


@settings(deadline=None, database=None, max_examples=200)
@given(texts=tricky_texts)
def test_backtracking_matches_sentencepiece(library, encoder, texts):
    assert encoder.encode(
        [text.encode() for text in texts]
    ).to_pylist() == library.encode(texts)


def test_backtracking_matches_sentencepiece_on_concatenated_pieces_and_repeated_characters(
    library, encoder
):
    rng = random.Random(0)
    texts = [
        "".join(library.id_to_piece(rng.choices(range(259, 29_000), k=8))).replace(
            "▁", ""
        )
        for _ in range(3_000)
    ]
    texts += [
        character * length + suffix
        for character in " -=*."
        for length in range(1, 70)
        for suffix in ("", "a")
    ]
    assert encoder.encode(
        [text.encode() for text in texts]
    ).to_pylist() == library.encode(texts)


def test_backtracking_matches_sentencepiece_on_long_texts_without_spaces(
    library, encoder
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(alphabet, k=100_000))
        for alphabet in ("etaoinshrdlu", "ACGT", "=-", "a")
    ]
    texts.append(base64.b64encode(rng.randbytes(50_000)).decode())
    assert encoder.encode(
        [text.encode() for text in texts]
    ).to_pylist() == library.encode(texts)


def test_scalar_pair_compatibility_matches_vectorized(library):
    tables = compile_tables(library)
    checker = PairCompatibilityChecker(tables)
    left, right = np.random.default_rng(0).choice(
        np.flatnonzero(tables["lengths"]), (2, 50_000)
    )
    compatible_mask = checker.holds(left, right)
    assert 0 < compatible_mask.sum() < len(compatible_mask)
    assert (
        list(map(checker.holds_for, left.tolist(), right.tolist()))
        == compatible_mask.tolist()
    )


def test_encoding_and_decoding_match_sentencepiece(documents, texts, library):
    model_path = tokenizer_path(PIECE_MODEL)
    actual = collect_by_id(
        decode_pieces(encode_pieces(documents, model_path), model_path),
        "ids",
        "decoded",
    )
    expected_ids = {
        doc_id: library.encode(text or "") for doc_id, text in texts.items()
    }
    assert actual == {
        doc_id: (expected_ids[doc_id], library.decode(expected_ids[doc_id]))
        for doc_id in texts
    }


def test_decoding_handles_non_canonical_and_invalid_ids(spark, library):
    valid_ids = [
        [1, 272, 272, 2],
        [0, 272],
        [200, 272, 231, 191],
        [28705, 28705, 272],
        [35, 272],
        [],
    ]
    rows = [*enumerate(valid_ids), (-1, None), (-2, [272, None, -5, 10**6, 272])]
    decoded_df = decode_pieces(
        from_rows(spark, rows, "doc_id int, ids array<int>"),
        tokenizer_path(PIECE_MODEL),
    )
    assert collect_by_id(decoded_df, "decoded") == {
        **dict(enumerate(library.decode(valid_ids))),
        -1: "",
        -2: "the the",
    }


def test_piece_round_trip_job_hashes_ids_and_text(
    spark, shop_dir, table_texts, library
):
    encoded = {doc_id: library.encode(text) for doc_id, text in table_texts.items()}
    assert collect_by_id(
        jobs.piece_round_trip(spark, shop_dir),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ) == {
        doc_id: (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
        for doc_id, ids in encoded.items()
    }
