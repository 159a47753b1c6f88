"""The page traffic review, compared with a plain-Python statement of its rules."""

import datetime
from collections import defaultdict

from lodestar.jobs.questions import page_traffic_review
from lodestar.jobs.shaping import page_metrics_import


def test_pages_are_sorted_into_dead_winner_and_other(spark, sf001):
    rows = page_metrics_import(spark, sf001).collect()
    start = max(r.report_date for r in rows if r.report_date) - datetime.timedelta(days=60)
    sums = defaultdict(lambda: [0, 0])
    for r in rows:
        if r.report_date and r.report_date >= start:
            sums[r.slug][0] += r.clicks
            sums[r.slug][1] += r.impressions
    clicked = sorted((s for s in sums if sums[s][0] > 0), key=lambda s: (-sums[s][0], s))
    winners = set(clicked[: max(1, len(clicked) // 4)])
    want = {(s, c, i, "dead" if c == i == 0 else "winner" if s in winners else "other") for s, (c, i) in sums.items()}
    got = page_traffic_review(spark, sf001).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
