"""Replaying a response log shuffles each page body only once."""

import json
import random
from datetime import date

from tallyworks.plans.sales.extraction import extract
from tallyworks.session import session_settings
from tallyworks.sources.sales_service import RecordedSalesService
from tallyworks.sources.scratch import materialize
from tests.fake_service import TOKEN, make_sale
from tests.support import recorded_stages, collect_sorted_rows


def test_bodies_over_broadcast_threshold_are_shuffled_once(spark, frame, tmp_path):
    day, pages = date(2022, 8, 9), range(1, 101)
    # Use random synthetic client names so the bodies do not compress.
    bodies = [
        json.dumps([make_sale(random.Random(page).randbytes(10_000).hex())])
        for page in pages
    ]
    response_log = [
        (0, day, 1, 500, None),
        *((page, day, page, 200, bodies[page - 1]) for page in pages),
    ]
    service = RecordedSalesService(materialize(frame("sale_feed", response_log), "log"))
    broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "20k",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, broadcast_conf), recorded_stages(spark) as stages:
        report_df = extract(spark, service, day, str(tmp_path), token=TOKEN)
    assert collect_sorted_rows(report_df) == [(day, 100, 100, "missing", True)]
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 1.5 * sum(
        map(len, bodies)
    )
