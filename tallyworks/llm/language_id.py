"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the top n-grams of one to three characters by descending frequency, with ties in
code point order. N-grams come from lowercased runs of letters, padded with a space on each side.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from tallyworks.llm.columns import (
    as_column,
    limit_arrow_batch_size,
    text_slices,
    sanitize_text,
    with_text_results,
)
from tallyworks.llm.ragged import RaggedArray, character_mask, code_points

UNDETERMINED = "und"
PROFILE_SIZE = 400
MAX_LANGUAGES = 2000
# Every letter's code point fits in 18 bits. A trigram leaves 10 bits for the text's index in a slice.
LETTER_BITS = 18
GRAM_BITS = 3 * LETTER_BITS
SPACE = ord(" ")
STRETCH = 1_200_000

Profiles = Mapping[str, Sequence[str]]


def fit_profiles(
    docs: DataFrame,
    size: int = PROFILE_SIZE,
    lang: str | Column = "lang",
    text: str | Column = "text",
) -> Profiles:
    """Return the ``size`` most frequent n-grams per language, counted over all labelled rows.

    Only partial counts are shuffled, never texts, so the corpus may be skewed towards one language.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                langs = batch["lang"][chunk].dictionary_encode()
                lang_ids, grams, counts = _count_ngrams(
                    batch["text"][chunk], langs.indices.to_numpy()
                )
                names = langs.dictionary.take(lang_ids)
                yield pa.record_batch({"lang": names, "gram": grams, "n": counts})

    limit_arrow_batch_size(docs.sparkSession)
    labelled = docs.select(
        as_column(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
    ).filter("lang IS NOT NULL")
    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, gram bigint, n bigint"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "gram"))
    top_grams = totals.withColumn("rank", rank).filter(col("rank") <= size)
    sorted_grams = sort_array(collect_list(struct("rank", "gram")))["gram"]
    profiles = (
        top_grams.groupBy("lang")
        .agg(sorted_grams)
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"the language column has more than {MAX_LANGUAGES} values")
    return {name: [_unpack_ngram(gram) for gram in grams] for name, grams in profiles}


def identify_language(
    docs: DataFrame, profiles: Profiles, text: str | Column = "text"
) -> DataFrame:
    """Add ``lang_pred``, the nearest language by out-of-place distance, without a shuffle.

    ``score`` is ``1 - distance / maximum distance``, and ``margin`` is the gap between the top two
    scores. Ties are broken by language name. Texts are never truncated. The prediction is ``und``
    with score 0 if the text is null or has no letters, or if there are no profiles. Rows are
    classified independently, so duplicates are preserved and empty input gives empty output. Other
    columns pass through unchanged, except that result columns replace those with the same name.
    """
    names = sorted(profiles)
    size = max(map(len, profiles.values()), default=1)
    packed_profiles = [
        np.array([_pack_ngram(gram) for gram in profiles[name]], np.int64)
        for name in names
    ]
    vocab = np.unique(np.concatenate([np.empty(0, np.int64), *packed_profiles]))
    labels = pa.array([*names, UNDETERMINED])

    def classify_slice(texts: pa.Array) -> list:
        doc_profiles = _text_profiles(texts, size)
        vocab_idx = (
            pc.index_in(doc_profiles.values, pa.array(vocab))
            .fill_null(len(vocab))
            .to_numpy()
        )
        doc_ranks = doc_profiles.places()
        max_distance = np.maximum(doc_profiles.lengths, 1) * size
        scores = np.zeros((len(names) + 2, len(texts)))
        for lang_id, grams in enumerate(packed_profiles):
            lang_ranks = np.full(len(vocab) + 1, 2 * size)
            lang_ranks[np.searchsorted(vocab, grams)] = np.arange(len(grams))
            out_of_place = np.minimum(np.abs(lang_ranks[vocab_idx] - doc_ranks), size)
            scores[lang_id] = (
                doc_profiles.holding(size - out_of_place).sums() / max_distance
            )
        predicted_ids = np.where(
            doc_profiles.lengths > 0, scores.argmax(axis=0), len(names)
        )
        second_score, best_score = np.sort(scores, axis=0)[-2:]
        return [labels.take(predicted_ids), best_score, best_score - second_score]

    return with_text_results(
        docs, text, classify_slice, "lang_pred string, score double, margin double"
    )


def _text_profiles(texts: pa.Array, size: int) -> RaggedArray:
    row_ids, grams, counts = _count_ngrams(texts, np.arange(len(texts)))
    order = np.argsort((row_ids << 32) - counts, kind="stable")
    ranked = RaggedArray.from_lengths(
        grams[order], np.bincount(row_ids, minlength=len(texts))
    )
    return RaggedArray.from_lengths(
        ranked.values[ranked.places() < size], ranked.lengths.clip(max=size)
    )


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted ``(group id, n-gram, count)`` arrays for a slice of texts and their groups."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    codepoints = code_points(pc.binary_join_element_wise(" ", lowercased, " ", ""))
    chars = np.where(
        character_mask(np.char.isalpha, codepoints.values), codepoints.values, SPACE
    )
    char_groups = np.repeat(group_ids.astype(np.uint16), codepoints.lengths)
    # Count very long texts in chunks, each with one character of context on either side.
    chunks = [
        slice(start, start + STRETCH + 2) for start in range(0, len(chars), STRETCH)
    ]
    keys, counts = _count_chunk_ngrams(chars[chunks[0]], char_groups[chunks[0]])
    for chunk in chunks[1:]:
        chunk_keys, chunk_counts = _count_chunk_ngrams(chars[chunk], char_groups[chunk])
        keys, inverse = np.unique(np.append(keys, chunk_keys), return_inverse=True)
        counts = np.bincount(inverse, np.append(counts, chunk_counts)).astype(np.int64)
    return (
        (keys >> GRAM_BITS).view(np.int64),
        (keys % (1 << GRAM_BITS)).view(np.int64),
        counts,
    )


def _count_chunk_ngrams(
    chars: np.ndarray, char_groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams around each interior letter, keyed by packed (group id, n-gram)."""
    positions = np.flatnonzero(chars[1:-1] != SPACE) + 1
    prev_char, letter, next_char = (
        chars[positions + offset].astype(np.uint64) for offset in (-1, 0, 1)
    )
    group_key = char_groups[positions].astype(np.uint64) << GRAM_BITS
    unigrams = group_key | letter << 2 * LETTER_BITS
    bigrams = group_key | prev_char << 2 * LETTER_BITS | letter << LETTER_BITS
    end_bigrams = unigrams[next_char == SPACE] | SPACE << LETTER_BITS
    return np.unique(
        np.concatenate([unigrams, bigrams, end_bigrams, bigrams | next_char]),
        return_counts=True,
    )


def _pack_ngram(gram: str) -> int:
    return sum(ord(letter) << LETTER_BITS * (2 - i) for i, letter in enumerate(gram))


def _unpack_ngram(gram: int) -> str:
    codepoints = ((gram >> LETTER_BITS * i) % (1 << LETTER_BITS) for i in (2, 1, 0))
    return "".join(chr(codepoint) for codepoint in codepoints if codepoint)
