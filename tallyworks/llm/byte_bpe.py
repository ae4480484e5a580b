"""Byte-level byte-pair encoding (BPE), vectorized over padded matrices, and decoding."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tallyworks.llm.columns import with_text_results
from tallyworks.llm.ragged import RaggedArray, raw_bytes
from tallyworks.llm.vocabulary import NO_RANK, PAD, ByteVocabulary, PairTable


def encode(
    docs: DataFrame, vocabulary: ByteVocabulary, text: str | Column = "text"
) -> DataFrame:
    """Tokenize each text into a ``token_ids`` column, without a shuffle.

    No special tokens are added, and texts and words are never truncated. Null or empty text yields
    an empty array. Rows are encoded independently, so duplicates are preserved and empty input
    gives empty output. Other columns pass through unchanged; an existing ``token_ids`` is replaced.
    """

    def encode_slice(texts: pa.Array) -> list[pa.Array]:
        merged, pre_tokens = vocabulary.tokenize(texts, merge_padded)
        ids = merged.take(pre_tokens.values)
        return [RaggedArray(ids.values, ids.offsets[pre_tokens.offsets]).to_lists()]

    return with_text_results(docs, text, encode_slice, "token_ids array<int>")


def decode(token_ids: str | Column, vocabulary: ByteVocabulary) -> Column:
    """Decode token ids to bytes, or to null if the array is null or has a null or unknown id.

    The result is binary because a partial token sequence may end inside a multi-byte character.
    """
    bytes_by_id = vocabulary.spellings

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(bytes_by_id)))
        tokens = bytes_by_id.take(pc.if_else(in_range, ids, None))
        is_unknown = tokens.is_null().to_numpy(zero_copy_only=False)
        unknown_mask = RaggedArray.from_lengths(is_unknown, _lengths(id_lists))
        token_bytes = raw_bytes(tokens)
        texts = RaggedArray(
            token_bytes.values, token_bytes.offsets[unknown_mask.offsets]
        ).to_binary()
        return pc.if_else(
            pc.and_(id_lists.is_valid(), unknown_mask.sums() == 0), texts, None
        )

    return decode_batch(token_ids)


def pack_token_ids(token_ids: str | Column) -> Column:
    """Serialize token ids as little-endian uint32, the format that data loaders expect.

    The result is null if the array is null or contains a null or negative id.
    """

    @arrow_udf("binary")
    def pack_batch(id_lists: pa.Array) -> pa.Array:
        ids = RaggedArray.from_lengths(
            id_lists.flatten().fill_null(-1).to_numpy(), _lengths(id_lists)
        )
        is_valid = pc.and_(id_lists.is_valid(), ids.holding(ids.values < 0).sums() == 0)
        return pc.if_else(
            is_valid, ids.holding(ids.values.astype("<u4")).to_binary(), None
        )

    return pack_batch(token_ids)


def merge_padded(sequences: RaggedArray, pairs: PairTable) -> RaggedArray:
    """Apply BPE merges, using one matrix per power-of-two length bucket to limit padding."""
    buckets = np.ceil(np.log2(sequences.lengths))
    merged_parts = []
    for bucket in np.unique(buckets):
        row_ids = np.flatnonzero(buckets == bucket)
        batch = sequences.take(row_ids)
        width = batch.lengths.max() + 1
        matrix = np.full((len(row_ids), width), PAD, np.int32)
        matrix[np.arange(width) < batch.lengths[:, None]] = batch.values
        merged_parts += _merge_rows(row_ids, matrix, pairs)
    return RaggedArray.assemble(merged_parts)


def _merge_rows(
    row_ids: np.ndarray, symbols: np.ndarray, pairs: PairTable
) -> Iterator[tuple[np.ndarray, RaggedArray]]:
    """Repeatedly merge each row's leftmost lowest-rank pair, yielding rows with no merges left.

    Each step removes one symbol from every active row, so the matrix shrinks by one column. The
    last column is always padding and also serves as the left neighbour of the first column.
    """
    ranks = pairs.rank(symbols.ravel(), np.roll(symbols.ravel(), -1)).reshape(
        symbols.shape
    )
    while len(row_ids):
        best_cols = ranks.argmin(axis=1)
        can_merge = ranks[np.arange(len(row_ids)), best_cols] != NO_RANK
        if not can_merge.all():
            done = symbols[~can_merge]
            yield row_ids[~can_merge], RaggedArray.from_lengths(
                done[done != PAD], (done != PAD).sum(axis=1)
            )

        row = np.flatnonzero(can_merge)
        col = best_cols[can_merge]
        merged = symbols[row, col] = pairs.merged(
            symbols[row, col], symbols[row, col + 1]
        )
        ranks[row, col - 1] = pairs.rank(symbols[row, col - 1], merged)
        ranks[row, col] = pairs.rank(merged, symbols[row, col + 2])
        keep_mask = np.repeat(can_merge[:, None], symbols.shape[1], axis=1)
        keep_mask[row, col + 1] = False
        shape = len(row), symbols.shape[1] - 1
        row_ids = row_ids[row]
        symbols = symbols[keep_mask].reshape(shape)
        ranks = ranks[keep_mask].reshape(shape)


def _lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()
