"""License notice detection in the JVM: MinHash LSH retrieval, verified by shingle containment.

Each text is split into overlapping windows of shingles. A template becomes a candidate when one of
its windows shares an LSH band with a text window. Its shingles are then compared, as strings, with
the excerpt around that window. Templates are broadcast, so only those excerpts are ever shuffled.
"""

import math
import random
from collections.abc import Sequence

import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyworks.llm.columns import select_id_and_text
from tallyworks.llm.license_templates import Template, standard_templates
from tallyworks.llm.ragged import bounded_slices
from tallyworks.operators.joins import union_all
from tallyworks.sources.literals import literal_table

WORD = r"[\p{L}\p{N}]+"
# Notices can be as short as "All rights reserved".
SHINGLE_WORDS = 3
WINDOW_SHINGLES = 8
WINDOW_STEP = 6
# Template word budget per broadcast. Larger catalogs need one scan per block.
BLOCK_WORDS = 30_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_containment: float = 0.8,
    miss_probability: float = 1e-4,
    doc_id: str | Column = "doc_id",
    text: str | Column = "text",
) -> DataFrame:
    """Return ``(doc_id, license, containment, licenses, matches)`` for each document id.

    A template matches if at least ``min_containment`` of its shingles occur close together,
    ignoring case and punctuation. A match is dropped if another template fits the same words
    better. ``matches`` holds each template's best remaining match, with its zero-based word offset.
    ``license`` comes from the top match, ranked by containment, then length, then name.

    Texts are never truncated. Null, empty and unmatched texts get a null ``license`` and
    containment 0. Rows with the same id, including null, are aggregated together. Empty input
    gives an empty result, and other columns are not read.
    """
    templates = standard_templates() if templates is None else list(templates)
    lengths = [len(regex.findall(WORD, template.text)) for template in templates]
    if not templates or min(lengths) < SHINGLE_WORDS:
        raise ValueError(
            f"templates are needed, each with at least {SHINGLE_WORDS} words"
        )
    n_bands = max(
        bands_needed(n_words, min_containment, miss_probability) for n_words in lengths
    )
    texts = select_id_and_text(docs, doc_id, text)
    all_matches = union_all(
        _find_matches(texts, templates[block], block.start, n_bands, min_containment)
        for block in bounded_slices(lengths, BLOCK_WORDS)
    )
    template_matches = _best_match_per_template(
        _suppress_overlapping_matches(all_matches)
    )
    grouped_by_doc = union_all([texts.select("doc_id"), template_matches]).groupBy(
        "doc_id"
    )
    doc_matches = grouped_by_doc.agg(collect_list("match").alias("all")).select(
        "doc_id", _sort_matches(col("all")).alias("matches")
    )
    best_match = get("matches", 0)
    return doc_matches.select(
        "doc_id",
        best_match["license"].alias("license"),
        coalesce(best_match["containment"], lit(0.0)).alias("containment"),
        sort_array(array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def bands_needed(
    template_words: int, min_containment: float, miss_probability: float
) -> int:
    """Return how many single-MinHash bands keep the miss rate within ``miss_probability``.

    The shingles required for a match span a known number of windows, so some window contains at
    least the average. A band's collision probability equals that window's Jaccard similarity.
    """
    if not (0 < min_containment <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "min_containment and miss_probability must lie between 0 and 1"
        )
    n_shingles = template_words - SHINGLE_WORDS + 1
    guaranteed_span = WINDOW_SHINGLES - WINDOW_STEP + 1
    n_windows = 1 + math.ceil(max(n_shingles - guaranteed_span, 0) / WINDOW_STEP)
    min_shared = math.ceil(min_containment * n_shingles / n_windows)
    similarity = min_shared / (
        WINDOW_SHINGLES + min(n_shingles, WINDOW_SHINGLES) - min_shared
    )
    return math.ceil(math.log(miss_probability) / math.log(1 - similarity))


def _find_matches(
    texts: DataFrame,
    templates: Sequence[Template],
    first_template_id: int,
    n_bands: int,
    min_containment: float,
) -> DataFrame:
    """Return ``(doc_id, template, license, containment, first_word, n_words)`` for each match."""
    rows = ((i, *template) for i, template in enumerate(templates, first_template_id))
    catalog = _with_words(
        literal_table(
            texts.sparkSession, rows, "template int, license string, text string"
        )
    )
    catalog = catalog.withColumn("n_words", size("words"))
    index = (
        _with_lsh_bands(catalog, 1, n_bands)
        .select("band", "template", "n_words")
        .distinct()
    )
    shingles = catalog.select(
        "template", "license", array_distinct(_shingles()).alias("wanted")
    )
    hits = _with_lsh_bands(_with_words(texts), WINDOW_STEP, n_bands).join(
        broadcast(index), "band"
    )

    # An excerpt extends one template length beyond its window. Neighbouring windows share an
    # excerpt, so it is verified only once regardless of how many bands collide.
    excerpt_start = greatest(expr("start - start % n_words - n_words"), lit(0))
    excerpt = F.slice("words", excerpt_start + 1, 3 * col("n_words") + WINDOW_SHINGLES)
    candidates = hits.select(
        "doc_id",
        "template",
        "n_words",
        excerpt_start.alias("first"),
        excerpt.alias("words"),
    ).distinct()
    joined = candidates.join(broadcast(shingles), "template").withColumn(
        "nearby", _shingles()
    )
    shared_shingles = array_intersect("nearby", "wanted")
    containment = (size(shared_shingles) / size("wanted")).alias("containment")
    first_word = col("first") + array_position("nearby", get(shared_shingles, 0)) - 1
    return joined.select(
        "doc_id",
        "template",
        "license",
        containment,
        first_word.alias("first_word"),
        "n_words",
    ).filter(col("containment") >= min_containment)


def _with_words(texts: DataFrame) -> DataFrame:
    return texts.withColumn("words", regexp_extract_all(lower("text"), lit(WORD), 0))


def _shingles() -> Column:
    """Return the shingles of the ``words`` column, in order."""
    return transform(
        sequence(lit(1), size("words") - SHINGLE_WORDS + 1),
        lambda start: array_join(F.slice("words", start, SHINGLE_WORDS), " "),
    )


def _with_lsh_bands(df: DataFrame, step: int, n_bands: int) -> DataFrame:
    """Explode to one row per ``band`` of each window of ``words``, at word offset ``start``.

    A window's hashes are plain columns, which keeps the loop over its bands in generated code.
    """
    last_start = size("words") - SHINGLE_WORDS
    starts = when(last_start >= 0, sequence(lit(0), last_start, lit(step)))
    hashes = {}
    for offset in range(WINDOW_SHINGLES):
        shingle_start = least(col("start") + offset, last_start)
        shingle = (get("words", shingle_start + i) for i in range(SHINGLE_WORDS))
        hashes[f"hash_{offset}"] = F.hash(*shingle).cast("bigint")
    windows = df.withColumn("start", explode(starts)).withColumns(hashes)

    # Multiplying by an odd number permutes the 32-bit hashes.
    multipliers = random.Random(0).sample(range(1, 1 << 31, 2), n_bands)
    multiplier = col("multiplier")
    minhash = least(
        *((col(name) * multiplier).bitwiseAND(0xFFFFFFFF) for name in hashes)
    )
    return windows.withColumn(
        "multiplier", explode(lit(multipliers).cast("array<bigint>"))
    ).withColumn("band", shiftleft(multiplier, 32) + minhash)


def _suppress_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Drop matches whose first half overlaps the first half of a match with higher containment.

    Matches are compared per word position, avoiding an all-pairs comparison in texts with many
    notices.
    """
    first_half = expr("sequence(first_word, first_word + (n_words - 1) div 2)")
    match_words = matches.withColumn("word", explode(first_half)).withColumn(
        "best", F.max("containment").over(Window.partitionBy("doc_id", "word"))
    )
    with_max_containment = match_words.groupBy(*matches.columns).agg(
        F.max("best").alias("best")
    )
    return with_max_containment.filter("containment = best").drop("best")


def _best_match_per_template(matches: DataFrame) -> DataFrame:
    """Return the best ``(doc_id, match)`` per document and template; ties go to the earliest."""
    match = struct("license", "containment", "first_word", "n_words")
    best_match = max_by(match, struct("containment", -col("first_word")))
    return (
        matches.groupBy("doc_id", "template")
        .agg(best_match.alias("match"))
        .drop("template")
    )


def _sort_matches(matches: Column) -> Column:
    def with_sort_key(match: Column) -> Column:
        return struct(-match["containment"], -match["n_words"], match.alias("match"))

    return sort_array(transform(matches, with_sort_key))["match"]
