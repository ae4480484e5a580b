from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyworks.llm import exact_dedup
from tallyworks.llm.exact_dedup import find_copies
from tests.llm.corpus import TEXTS_SCHEMA
from tests.support import collect_sorted_rows


def collect_dedup_decisions(result):
    return collect_sorted_rows(result.drop("text_sha256"))


def test_keeps_longest_original_text_and_breaks_ties_by_smallest_id(frame):
    rows = list(enumerate(["ab c", "a b\tc", "a\nb c", "ABC", "a\xa0bc", None, " "], 1))
    assert collect_dedup_decisions(find_copies(frame(TEXTS_SCHEMA, rows))) == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
    ]


def test_keeps_one_of_identical_rows_and_prefers_non_null_id(frame):
    rows = [(None, "x"), (8, "x"), (8, "x"), (None, "y")]
    assert collect_dedup_decisions(find_copies(frame(TEXTS_SCHEMA, rows))) == [
        (None, None, 1, True),
        (None, 8, 3, False),
        (8, 8, 3, False),
        (8, 8, 3, True),
    ]


def test_skewed_duplicate_group_is_split_across_ranges_and_merged(spark):
    text = expr(
        "if(id % 3 = 0, concat('same text', if(id = 1500, ' ', '')), concat('text ', id))"
    )
    docs = spark.range(3000).select(col("id").alias("doc_id"), text.alias("text"))
    assert collect_dedup_decisions(find_copies(docs)) == [
        (n, 1500, 1000, n == 1500) if n % 3 == 0 else (n, n, 1, True)
        for n in range(3000)
    ]
    range_sizes = (
        exact_dedup._assign_ranges(docs, exact_dedup.WHITE_SPACE)
        .groupBy("range")
        .count()
    )
    assert range_sizes.agg(F.max("count")).first()[0] < 300


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda *_: lit("00"))
    docs = spark.range(300).selectExpr(
        "id AS doc_id", "concat(repeat('x', 40), id % 3) AS text"
    )
    assert collect_dedup_decisions(find_copies(docs)) == [
        (n, n % 3, 100, n < 3) for n in range(300)
    ]
