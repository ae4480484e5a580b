"""Sort-based exact deduplication that runs entirely in the JVM.

1. Normalised texts are range-partitioned on sampled boundaries. A boundary consists of a text's
   prefix, its digest and a salt, so it is small and can split a large group of duplicates.
2. Spark's external sort orders each range, and each row's full text is compared with the previous.
3. Only the first and last run of equal texts in a range can continue in another range. One text
   from each of these boundary runs is compared with the others, again in full.

The texts are shuffled once, and hash collisions cannot affect the result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    char_length,
    coalesce,
    col,
    count,
    count_if,
    first,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    lower,
    replace,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tallyworks.llm.columns import select_id_and_text
from tallyworks.operators.ordered import sample_for_boundaries, with_range_ids
from tallyworks.sources.scratch import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
SORT_PREFIX_BYTES = 16


def find_copies(
    docs: DataFrame,
    ignored: str = WHITE_SPACE,
    doc_id: str | Column = "doc_id",
    text: str | Column = "text",
) -> DataFrame:
    """Find exact duplicates and return ``(doc_id, keep_id, group_size, kept, text_sha256)``.

    Texts of any length are duplicates if they are identical after removing the ``ignored``
    characters; null, empty and blank texts form one group. Exactly one row per group is marked
    ``kept``: the one with the most code points, with ties broken by smallest id, nulls last. Every
    input row is counted and reported, including identical rows. Empty input gives an empty result,
    and other columns are not read.
    """
    with_ranges = _assign_ranges(select_id_and_text(docs, doc_id, text), ignored)
    runs = materialize(_group_duplicate_runs(with_ranges), "sorted-runs")

    # Safe to broadcast: at most two boundary runs per range, and the number of ranges is bounded.
    joined = runs.join(broadcast(_merge_boundary_runs(runs)), ["range", "run"], "left")
    canonical = coalesce("overall_keeper", "keeper")
    return joined.select(
        "doc_id",
        canonical["doc_id"].alias("keep_id"),
        coalesce("overall_size", "size").alias("group_size"),
        (col("opens_run") & (canonical["range"] == col("range"))).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def _assign_ranges(texts: DataFrame, ignored: str) -> DataFrame:
    sort_keys = ["head", "digest", xxhash64("doc_id", "length")]
    sample = _with_content_keys(sample_for_boundaries(texts), ignored)
    return with_range_ids(
        _with_content_keys(texts, ignored), sample, sort_keys, "range"
    )


def _with_content_keys(texts: DataFrame, ignored: str) -> DataFrame:
    normalised = reduce(lambda acc, char: replace(acc, lit(char)), ignored, col("text"))
    contents = texts.select(
        "doc_id",
        char_length("text").alias("length"),
        normalised.cast("binary").alias("content"),
    )
    return contents.withColumns(
        {
            "head": substring("content", 1, SORT_PREFIX_BYTES),
            "digest": unhex(sha2("content", 256)),
        }
    )


def _group_duplicate_runs(df: DataFrame) -> DataFrame:
    """Assign each row a ``run`` id within its range, with the run's ``size`` and ``keeper``.

    ``keeper`` identifies the run's canonical row. Only the first row of a run at either range
    boundary retains its text, as ``border_content``.
    """
    priority = struct(
        (-col("length")).alias("shortness"),
        isnull("doc_id").alias("no_id"),
        "doc_id",
        "range",
    )
    range_window = Window.partitionBy("range").orderBy(
        "head", "digest", "content", "claim"
    )
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_run_start = ~col("content").eqNullSafe(lag("content").over(range_window))
    is_boundary = col("digest").isin(
        first("digest").over(full_window), last("digest").over(full_window)
    )
    flagged = df.withColumn("claim", priority).select(
        "doc_id",
        "range",
        "digest",
        "claim",
        count("*").over(running_window).alias("place"),
        is_run_start.alias("opens_run"),
        when(is_run_start & is_boundary, col("content")).alias("border_content"),
    )
    run_id = count_if("opens_run").over(Window.partitionBy("range").orderBy("place"))
    run_window = Window.partitionBy("range", "run")
    return (
        flagged.withColumn("run", run_id)
        .withColumns(
            {
                "size": count("*").over(run_window),
                "keeper": F.min("claim").over(run_window),
            }
        )
        .drop("claim", "place")
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    content_window = Window.partitionBy("border_content")
    return runs.filter(isnotnull("border_content")).select(
        "range",
        "run",
        F.sum("size").over(content_window).alias("overall_size"),
        F.min("keeper").over(content_window).alias("overall_keeper"),
    )
