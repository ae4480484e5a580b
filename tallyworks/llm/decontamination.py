"""Benchmark contamination detection using a distributed positional inverted index.

The index is a Parquet table, partitioned by document as in a search engine. Each row is a segment
that stores the terms and word positions for a few megabytes of text. Building and searching the
index never shuffles postings, and segment size bounds the posting lists of even common terms.

The search for a benchmark window starts from the postings of its rarest term and intersects them
with those of the other terms, rarest first, adjusting for each term's offset in the window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tallyworks.llm.columns import (
    ARROW_BATCH_BYTES,
    select_id_and_text,
    limit_arrow_batch_size,
    sanitize_text,
)
from tallyworks.llm.ragged import RaggedArray, bounded_slices, raw_bytes
from tallyworks.sources.location import Location, TempFolder
from tallyworks.sources.scratch import Scratch, materialize, shared_dir

BENCHMARK_BLOCK_BYTES = 2 << 20
CANDIDATE_BATCH_SIZE = 1 << 19
# Rows are large, so the writer must check the page size after each one. Positions are delta-encoded.
INDEX_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
NO_TERM = -1
POSITION_SENTINEL = 1 << 61


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    slop: int = 2,
    doc_id: str | Column = "doc_id",
    text: str | Column = "text",
) -> DataFrame:
    """Index ``docs`` in the shared directory, run ``search_index``, and delete the index."""
    spark = docs.sparkSession
    with TempFolder(Location(spark, shared_dir(spark)), "word-index") as temp_dir:
        index = write_index(docs, temp_dir.uri, doc_id, text)
        return materialize(
            search_index(index, benchmark, window_words, slop), "contamination"
        )


def write_index(
    docs: DataFrame,
    path: str,
    doc_id: str | Column = "doc_id",
    text: str | Column = "text",
) -> DataFrame:
    """Write the inverted index to ``path``, which must not exist, and return the stored index.

    A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for chunk in bounded_slices(sizes, 2 * ARROW_BATCH_BYTES):
                yield _build_segment(batch[chunk])

    limit_arrow_batch_size(docs.sparkSession)
    texts = select_id_and_text(docs, doc_id, text)
    schema = StructType.fromDDL(
        "terms array<string>, frequencies array<int>, positions array<int>, n_words array<bigint>"
    ).add("doc_ids", ArrayType(texts.schema["doc_id"].dataType))
    index = texts.mapInArrow(build_segments, schema).withColumn(
        "segment", monotonically_increasing_id()
    )
    index.write.options(**INDEX_OPTIONS).parquet(path)
    return docs.sparkSession.read.schema(index.schema).parquet(path)


def search_index(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    slop: int = 2,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids, spans)`` for every indexed document.

    A window is ``window_words`` consecutive words of a ``benchmark`` row ``(item_id, text)``, or
    the whole text if it is shorter. ``spans`` lists window matches as zero-based, end-exclusive
    word positions. A match is either an ``exact`` phrase or has the words in order with at most
    ``slop`` other words in between. ``n_hit`` counts the words covered by exact spans, and
    ``item_ids`` lists the items those spans match.

    Null and empty texts have no words in either input, and texts are never truncated. Corpus rows
    are evaluated independently, even with null or duplicate ids. Benchmark items are deduplicated;
    an item with a null id counts towards ``n_hit`` but is omitted from ``item_ids``. An empty
    corpus gives an empty result, and an empty benchmark gives no hits. Other columns are not read.
    The benchmark is sent to tasks in blocks of about ``block_bytes``, with one index scan each.
    """
    if window_words < 1 or slop < 0:
        raise ValueError("window_words must be positive and slop must not be negative")
    limit_arrow_batch_size(index.sparkSession)
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    total_bytes = (
        benchmark.agg(F.sum(octet_length(sanitize_text("text")) + 16)).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    scratch = Scratch(index.sparkSession, "passages")
    for block_id in range(num_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        scratch.save(_search_block(index, block, window_words, slop))
    return _build_contamination_report(index, scratch.read_all())


def _search_block(
    index: DataFrame, block: DataFrame, window_words: int, slop: int
) -> DataFrame:
    windows = _BenchmarkWindows.of(block.toArrow(), window_words)

    def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_struct_array():
                yield from _IndexSegment(segment).passages(windows, slop)

    schema = StructType.fromDDL(
        "segment bigint, row bigint, start bigint, end bigint, exact boolean"
    ).add("item_id", block.schema["item_id"].dataType)
    return index.drop("doc_ids").mapInArrow(search_segments, schema)


def _build_contamination_report(index: DataFrame, passages: DataFrame) -> DataFrame:
    docs = index.select(
        "segment", posexplode(arrays_zip("doc_ids", "n_words")).alias("row", "document")
    )
    span = struct("start", "end", "item_id", "exact")
    spans_by_doc = passages.groupBy("segment", "row").agg(
        collect_list(span).alias("spans")
    )
    spans = sort_array(coalesce("spans", array()))
    exact_spans = F.filter(spans, lambda span: span["exact"])

    def add_coverage(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        word_count = acc["words"] + end - greatest(acc["end"], span["start"])
        return struct(word_count.alias("words"), end.alias("end"))

    coverage = aggregate(
        exact_spans, expr("named_struct('words', 0L, 'end', 0L)"), add_coverage
    )
    return docs.join(spans_by_doc, ["segment", "row"], "left").select(
        col("document.doc_ids").alias("doc_id"),
        col("document.n_words").alias("n_words"),
        coverage["words"].alias("n_hit"),
        sort_array(array_distinct(array_compact(exact_spans["item_id"]))).alias(
            "item_ids"
        ),
        spans.alias("spans"),
    )


def _encode_terms(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Dictionary-encode the words, returning the distinct terms and each text's term ids."""
    is_word_byte = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
    text_bytes = raw_bytes(pc.ascii_lower(texts))
    words, words_by_text = text_bytes.runs(is_word_byte[text_bytes.values])
    terms, term_ids = words.distinct()
    return terms.to_binary().view(pa.string()), words_by_text.holding(term_ids)


def _build_segment(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Build one index row. ``positions`` concatenates each term's segment-relative positions."""
    terms, term_ids = _encode_terms(docs["text"])
    postings = np.sort(
        term_ids.values.astype(np.int64) << 32 | np.arange(len(term_ids.values))
    )
    columns = {
        "terms": terms,
        "frequencies": np.bincount(term_ids.values).astype(np.int32),
        "positions": (postings & 0xFFFFFFFF).astype(np.int32),
        "n_words": term_ids.lengths,
        "doc_ids": docs["doc_id"],
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in columns.items()
        }
    )


@dataclass(frozen=True)
class _BenchmarkWindows:
    """Distinct benchmark windows, stored as rows of term ids, and the items containing each."""

    terms: pa.Array
    words: np.ndarray
    items: RaggedArray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> _BenchmarkWindows:
        terms, texts = _encode_terms(items["text"].combine_chunks())
        widths = np.minimum(texts.lengths, window_words)
        starts = RaggedArray.ranges(
            texts.offsets[:-1], np.where(widths, texts.lengths - widths + 1, 0)
        )
        item_idx = starts.row_numbers()
        offsets = np.arange(window_words)
        words = texts.values.take(starts.values[:, None] + offsets, mode="clip")
        words[offsets >= widths[item_idx, None]] = NO_TERM
        unique_windows, window_idx = np.unique(words, axis=0, return_inverse=True)
        window_idx, item_idx = np.divmod(
            np.unique(window_idx.ravel() << 32 | item_idx), 1 << 32
        )
        items_by_window = RaggedArray.from_lengths(item_idx, np.bincount(window_idx))
        return cls(
            terms, unique_windows, items_by_window, items["item_id"].combine_chunks()
        )


class _IndexSegment:
    """The postings of one index row, as a sorted array of packed (term id, position) keys."""

    def __init__(self, row: pa.StructScalar):
        self._number = row["segment"].as_py()
        self._terms = row["terms"].values
        positions = row["positions"].values.to_numpy().astype(np.int64)
        self._postings = RaggedArray.from_lengths(
            positions, row["frequencies"].values.to_numpy()
        )
        self._texts = RaggedArray.from_lengths(
            positions, row["n_words"].values.to_numpy()
        )
        keys = self._postings.row_numbers() << 32 | positions
        self._keys = np.concatenate([[-POSITION_SENTINEL], keys, [POSITION_SENTINEL]])

    def passages(
        self, windows: _BenchmarkWindows, slop: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the passages that match each item, merging overlapping window matches."""
        matches = [_merge_spans(*chunk) for chunk in self._occurrences(windows, slop)]
        if not matches:
            return
        window_idx, is_exact, first, last = map(np.concatenate, zip(*matches))
        matched_items = windows.items.take(window_idx)
        item_spans = (
            np.repeat(column, matched_items.lengths)
            for column in (is_exact, first, last)
        )
        item_idx, is_exact, first, last = _merge_spans(
            matched_items.values, *item_spans
        )
        doc_idx = self._texts.row_at(first)
        yield pa.record_batch(
            {
                "segment": np.full(len(doc_idx), self._number),
                "row": doc_idx,
                "start": first - self._texts.offsets[doc_idx],
                "end": last + 1 - self._texts.offsets[doc_idx],
                "exact": is_exact,
                "item_id": windows.item_ids.take(item_idx),
            }
        )

    def _occurrences(
        self, windows: _BenchmarkWindows, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(window index, is exact, first position, last position)`` per window batch."""
        local_ids = (
            pc.index_in(windows.terms, self._terms).fill_null(NO_TERM).to_numpy()
        )
        frequencies = np.append(
            np.append(self._postings.lengths, 0)[local_ids], POSITION_SENTINEL
        )
        candidates = np.flatnonzero((frequencies > 0)[windows.words].all(axis=1))
        words = windows.words[candidates]
        terms = np.append(local_ids.astype(np.int64), NO_TERM)[words]
        rarity_order = np.argsort(frequencies[words], axis=1, kind="stable")
        for chunk in bounded_slices(
            frequencies[words].min(axis=1), CANDIDATE_BATCH_SIZE
        ):
            window_idx, first = self._intersect(terms[chunk], rarity_order[chunk], slop)
            last, gaps = self._follow(terms[chunk], window_idx, first)
            is_match = (gaps <= slop) & (
                self._texts.row_at(first) == self._texts.row_at(last)
            )
            yield candidates[chunk][window_idx[is_match]], gaps[is_match] == 0, first[
                is_match
            ], last[is_match]

    def _intersect(
        self, terms: np.ndarray, rarity_order: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(window index, start)`` where every term is within ``slop`` of its offset."""
        anchors = self._postings.take(terms[np.arange(len(terms)), rarity_order[:, 0]])
        window_idx = anchors.row_numbers()
        start = anchors.values - rarity_order[window_idx, 0]
        for offsets in rarity_order.T[1:]:
            term = terms[window_idx, offsets[window_idx]]
            expected = start + offsets[window_idx]
            within_slop = (term == NO_TERM) | (
                self._next(term, expected - slop) <= expected + slop
            )
            window_idx = window_idx[within_slop]
            start = start[within_slop]
        # Gaps before the rarest term shift the start of the match earlier.
        first = np.maximum(start[:, None] - np.arange(slop + 1), 0)
        window_idx, first = np.divmod(
            np.unique(window_idx[:, None] << 32 | first), 1 << 32
        )
        is_start = self._next(terms[window_idx, 0], first) == first
        return window_idx[is_start], first[is_start]

    def _follow(
        self, terms: np.ndarray, window_idx: np.ndarray, first: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Match terms in order, returning the earliest last position and the skipped word count."""
        last = first
        for column in terms.T[1:]:
            last = np.where(
                column[window_idx] == NO_TERM,
                last,
                self._next(column[window_idx], last + 1),
            )
        return last, last + 1 - first - (terms != NO_TERM).sum(axis=1)[window_idx]

    def _next(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Find ``term`` at or after ``position``; return a position past the segment if absent."""
        key_idx = np.searchsorted(self._keys, (term << 32) + position)
        return self._keys.take(key_idx, mode="clip") - (term << 32)


def _merge_spans(
    group_ids: np.ndarray, is_exact: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping spans that share a group id and match type."""
    group_key = (2 * group_ids + is_exact) << 32
    order = np.argsort(group_key | first)
    max_end = np.maximum.accumulate((group_key | last)[order])
    is_start = (group_key | first)[order] > np.append(-1, max_end)[:-1]
    start_idx = order[is_start]
    return (
        group_ids[start_idx],
        is_exact[start_idx],
        first[start_idx],
        max_end[np.roll(is_start, -1)] & 0xFFFFFFFF,
    )
