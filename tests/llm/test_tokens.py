import hashlib
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyworks.llm import byte_bpe, queries
from tallyworks.llm.token_counts import count_tokens, merge_ragged
from tallyworks.llm.vocabulary import ByteVocabulary, PieceVocabulary
from tests.llm.corpus import TEXTS_SCHEMA, stored, load_tiktoken_encoding
from tests.support import (
    collect_rows,
    get_physical_plan,
    collect_sorted_rows,
    sort_rows,
)

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
FRAGMENTS = st.sampled_from(
    [*" \n\r\t=-.aeé0▁漢🙂", "th", "ing", "'s", "ab", "the", "\xa0", "\x1f"]
)
REPETITIVE_TEXTS = st.lists(
    st.tuples(FRAGMENTS, st.sampled_from([1, 1, 1, 2, 3, 17, 129, 300])), max_size=8
).map(lambda runs: "".join(fragment * repeats for fragment, repeats in runs))
ANY_TEXTS = st.text(st.characters(max_codepoint=0x52F)) | st.text()
BATCHES = st.lists(REPETITIVE_TEXTS | ANY_TEXTS, min_size=1, max_size=6)


@pytest.fixture(scope="module")
def pieces() -> PieceVocabulary:
    return PieceVocabulary(queries.resolve_tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def piece_library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(queries.resolve_tokenizer_path(queries.PIECE_MODEL))
    )


@pytest.fixture(scope="module", params=[queries.BYTE_RANKS, MULTILINGUAL_RANKS])
def ranks_and_library(request):
    return ByteVocabulary(
        queries.resolve_tokenizer_path(request.param)
    ), load_tiktoken_encoding(request.param)


def encode_to_symbols(vocabulary, texts, merge):
    merged, pre_tokens = vocabulary.tokenize(pa.array(texts), merge)
    return [merged.take(pre_tokens[row]).values for row in range(len(texts))]


@settings(max_examples=80, deadline=None)
@given(texts=BATCHES)
def test_piece_counts_match_sentencepiece(pieces, piece_library, texts):
    counts = [
        pieces.tokens_per_symbol[row].sum()
        for row in encode_to_symbols(pieces, texts, merge_ragged)
    ]
    assert counts == [len(piece_library.encode(text)) for text in texts]


@settings(max_examples=60, deadline=None)
@given(texts=BATCHES, merge=st.sampled_from([merge_ragged, byte_bpe.merge_padded]))
def test_byte_level_ids_match_tiktoken(ranks_and_library, texts, merge):
    vocabulary, encoding = ranks_and_library
    ids = [row.tolist() for row in encode_to_symbols(vocabulary, texts, merge)]
    assert ids == [encoding.encode_ordinary(text) for text in texts]


def test_pre_tokenization_matches_tiktoken_across_code_points():
    vocabulary = ByteVocabulary(queries.resolve_tokenizer_path(queries.BYTE_RANKS))
    encoding = load_tiktoken_encoding(queries.BYTE_RANKS)
    # The apostrophe is grouped with a preceding symbol; after a letter or digit, "'s" is one pre-token.
    words = [
        f"{chr(code_point)}'s "
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = ["".join(words[start : start + 64]) for start in range(0, len(words), 64)]
    encoded = zip(texts, encode_to_symbols(vocabulary, texts, byte_bpe.merge_padded))
    assert not [
        ord(text[0])
        for text, ids in encoded
        if list(ids) != encoding.encode_ordinary(text)
    ]


@pytest.mark.parametrize("unit", [" ", "a", "=", "abc"])
def test_million_character_run_matches_sentencepiece(pieces, piece_library, unit):
    text = "x" + unit * (1_000_000 // len(unit)) + "the"
    [symbols] = encode_to_symbols(pieces, [text], merge_ragged)
    assert symbols.tolist() == piece_library.encode(text)


def test_corpus_token_counts_match_sentencepiece_without_shuffle(
    spark, corpus_dir, piece_library
):
    texts = [
        (n, text or "") for n, text in stored(corpus_dir, "documents", "doc_id", "text")
    ]
    expected_counts = [
        (n, len(text.encode()), len(piece_library.encode(text))) for n, text in texts
    ]
    result = queries.token_counts(spark, corpus_dir)
    assert collect_sorted_rows(result) == sort_rows(
        (*row, row[-1] > 4096) for row in expected_counts
    )
    assert "Exchange" not in get_physical_plan(result)


def test_corpus_encode_decode_round_trip(spark, corpus_dir):
    encoding = load_tiktoken_encoding(queries.BYTE_RANKS)
    expected = []
    for doc_id, text in stored(corpus_dir, "documents", "doc_id", "text"):
        ids = encoding.encode_ordinary(text or "")
        contents = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    assert collect_sorted_rows(
        queries.token_round_trip(spark, corpus_dir)
    ) == sort_rows(expected)


def test_invalid_token_ids_decode_to_null(frame):
    vocabulary = ByteVocabulary(queries.resolve_tokenizer_path(queries.BYTE_RANKS))
    id_lists = [[15496, 995], [], None, [15496, None], [-1], [50256], [127]]
    ids_df = frame("ids array<int>", [(ids,) for ids in id_lists])
    assert collect_rows(
        ids_df.select(
            byte_bpe.decode("ids", vocabulary), byte_bpe.pack_token_ids("ids")
        )
    ) == [
        (b"Hello world", struct.pack("<2I", 15496, 995)),
        (b"", b""),
        (None, None),
        (None, None),
        (None, None),
        (None, struct.pack("<I", 50256)),
        (b"\xc3", struct.pack("<I", 127)),
    ]


def test_count_tokens_supports_tiktoken_rank_files(frame, ranks_and_library):
    vocabulary, encoding = ranks_and_library
    text = "Grüße, мир! It's 42."
    [row] = count_tokens(frame(TEXTS_SCHEMA, [(1, text)]), vocabulary).collect()
    assert row.n_tokens == len(encoding.encode_ordinary(text))
