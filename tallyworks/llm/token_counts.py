"""Token counting with vectorized BPE merges over ragged arrays."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tallyworks.llm.columns import with_text_results
from tallyworks.llm.ragged import RaggedArray, raw_bytes
from tallyworks.llm.vocabulary import NO_RANK, PAD, PairTable, Vocabulary


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text: str | Column = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each text, without a shuffle.

    No special tokens are added, and any that appear in a text are treated as ordinary text. Both
    counts are 0 for null or empty text, and long texts and words are never truncated. Rows are
    processed independently, so duplicates are preserved and empty input gives an empty result.
    Other columns pass through, including nulls, unless their names collide with an output column.
    """

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        merged, pre_tokens = vocabulary.tokenize(texts, merge_ragged)
        n_tokens = merged.holding(vocabulary.tokens_per_symbol[merged.values]).sums()
        return [
            raw_bytes(texts).lengths,
            pre_tokens.holding(n_tokens[pre_tokens.values]).sums(),
        ]

    return with_text_results(docs, text, count_batch, "n_bytes bigint, n_tokens bigint")


def merge_ragged(sequences: RaggedArray, pairs: PairTable) -> RaggedArray:
    """Apply BPE to all sequences at once, merging each one's leftmost lowest-rank pair per step.

    Sequences are concatenated into one array, each terminated by ``PAD``. A sequence is removed
    once it has no mergeable pair, and only the two ranks adjacent to a merge are recomputed.
    """
    rows = np.arange(len(sequences))
    lengths = sequences.lengths + 1
    symbols = np.insert(sequences.values, sequences.offsets[1:], PAD)
    ranks = pairs.rank(symbols, np.roll(symbols, -1))
    finished = []
    while len(rows):
        rank_position_keys = ranks.astype(np.int64) << 32 | np.arange(len(ranks))
        min_keys = np.minimum.reduceat(rank_position_keys, np.cumsum(lengths) - lengths)
        can_merge = min_keys >> 32 != NO_RANK
        keep_mask = np.repeat(can_merge, lengths)
        if not can_merge.all():
            removed = symbols[~keep_mask]
            completed = RaggedArray.from_lengths(
                removed[removed != PAD], lengths[~can_merge] - 1
            )
            finished.append((rows[~can_merge], completed))

        merge_pos = min_keys[can_merge] & 0xFFFFFFFF
        merged = symbols[merge_pos] = pairs.merged(
            symbols[merge_pos], symbols[merge_pos + 1]
        )
        ranks[merge_pos - 1] = pairs.rank(symbols[merge_pos - 1], merged)
        ranks[merge_pos] = pairs.rank(merged, symbols[merge_pos + 2])
        keep_mask[merge_pos + 1] = False
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
        rows = rows[can_merge]
        lengths = lengths[can_merge] - 1
    return RaggedArray.assemble(finished)
