"""The store rollup limits the number of payments each task processes."""

from tallyworks.plans.rentals import revenue
from tests.support import recorded_stages, collect_sorted_rows


def test_rollup_scales_tasks_with_payment_count_and_avoids_per_level_shuffle(
    spark, frame, monkeypatch
):
    monkeypatch.setattr(revenue, "PAYMENTS_PER_TASK", 500, raising=False)
    payment_df = spark.range(20_000, numPartitions=2).selectExpr(
        "nullif(id, 0) AS customer_id",
        "id % 2 AS rental_id",
        "1.00 AS amount",
        "timestamp_ntz'2022-03-01' AS payment_date",
    )
    rental_df = frame("rental_id bigint, inventory_id bigint", [(1, 5)])
    with recorded_stages(spark) as stages:
        report_rows = collect_sorted_rows(
            revenue.store_rollup(payment_df, rental_df, frame("inventory", [(5, 1, 7)]))
        )

    assert report_rows == [
        ("month", None, "2022-03", 20_000, 19_999, 20_000),
        ("store", None, None, 10_000, 9_999, 10_000),
        ("store", 7, None, 10_000, 10_000, 10_000),
        ("store_month", None, "2022-03", 10_000, 9_999, 10_000),
        ("store_month", 7, "2022-03", 10_000, 10_000, 10_000),
        ("total", None, None, 20_000, 19_999, 20_000),
    ]
    assert max(stage.shuffleWriteRecords() for stage in stages) <= 20_000
    assert max(stage.numTasks() for stage in stages) >= 40
