"""Tests for BPE encoding and decoding, with tiktoken as the reference encoder."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rubric_spark.llm import bpe
from tests.llm.brute_force import load_tiktoken_encoding, rank_file_path
from tests.llm.corpora import EDGE_CASE_TEXTS, column, make_documents, get_physical_plan

BYTE_TOKENS = [bytes([value]) for value in range(256)]
AWKWARD = [
    "it's I'LL 'twas don't",
    "a  b   \n\n c \n",
    "<|endoftext|>",
    "=" * 131,
    "ababababa 0000000",
]
AWKWARD += [" \u00a0 x\u3000 "]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.Vocabulary.load(spark)


@pytest.fixture(scope="module")
def library():
    return load_tiktoken_encoding()


@pytest.mark.parametrize(
    "name, share_bytes",
    [(bpe.DEFAULT_RANK_FILE, 40), ("byte_bpe_multi_50k.tiktoken", 1 << 20)],
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name, share_bytes):
    vocab = bpe.Vocabulary.load(spark, str(rank_file_path(name)))
    reference = load_tiktoken_encoding(name)
    texts = EDGE_CASE_TEXTS + AWKWARD
    encoded_df = bpe.encode(
        make_documents(spark, texts).coalesce(2), vocab, share_bytes=share_bytes
    )
    assert column(encoded_df, "token_ids") == [
        reference.encode_ordinary(text or "") for text in texts
    ]
    assert column(bpe.decode(encoded_df, vocab), "decoded") == [
        (text or "").encode() for text in texts
    ]


@settings(deadline=None, derandomize=True, database=None, max_examples=150)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs", "Cn"]))
        | st.text("ae 'st\n\x1c\x85.0é"),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(vocabulary, library, texts):
    assert bpe._encode(pa.array(texts), vocabulary).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]


def test_round_trip_runs_in_single_pass_without_shuffle(spark, vocabulary):
    round_trip_df = bpe.encode(
        make_documents(spark, AWKWARD), vocabulary, decoded_col="back"
    )
    assert column(round_trip_df, "back") == [text.encode() for text in AWKWARD]
    assert get_physical_plan(round_trip_df).count(
        "encode_and_decode"
    ) == 1 and "Exchange" not in get_physical_plan(round_trip_df)


def test_decodes_unknown_ids_to_null_and_truncated_utf8_to_bytes(spark):
    ids = pa.array(
        [[], None, [97, None], [97, 258], [-1], [256], [257, 0xC3]],
        pa.list_(pa.int32()),
    )
    decoded_df = bpe.decode(
        make_documents(spark, [""] * len(ids), token_ids=ids),
        bpe.Vocabulary.of([*BYTE_TOKENS, None, b"ab"]),
    )
    assert column(decoded_df, "decoded") == [
        b"",
        None,
        None,
        None,
        None,
        None,
        b"ab\xc3",
    ]


@pytest.mark.parametrize(
    "tokens", [BYTE_TOKENS[1:], [*BYTE_TOKENS, b"abc"], [*BYTE_TOKENS, b"abc", b"ab"]]
)
def test_rejects_vocabulary_not_derivable_from_merges(tokens):
    with pytest.raises(ValueError):
        bpe.Vocabulary.of(tokens)
