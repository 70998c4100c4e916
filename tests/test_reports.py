"""Report queries agree with their DuckDB statements on clean, odd and mid-size tables."""

from __future__ import annotations

import pytest

from fraudscope.plans import reports as r
from tests.conftest import assert_same

CASES = [
    (r.hour_of_day_rows, r.HOUR_OF_DAY_SQL, False),
    (r.day_label_rows, r.DAY_LABEL_SQL, False),
    (r.amount_bin_rows, r.AMOUNT_BIN_SQL, False),
    (r.amount_cut_rows, r.AMOUNT_CUT_SQL, False),
    (r.class_hour_volume, r.CLASS_HOUR_VOLUME_SQL, True),
    (r.class_counts, r.CLASS_COUNTS_SQL, True),
    (r.class_share_report, r.CLASS_SHARE_SQL, True),
    (r.hourly_counts, r.HOURLY_COUNTS_SQL, True),
    (r.amount_bin_counts, r.AMOUNT_BIN_COUNTS_SQL, True),
    (r.fraud_amount_bin_counts, r.FRAUD_AMOUNT_BIN_COUNTS_SQL, True),
    (r.class_hour_pivot, r.CLASS_HOUR_PIVOT_SQL, True),
    (r.hourly_fraud_rate, r.HOURLY_FRAUD_RATE_SQL, True),
    (r.amount_bin_fraud_rate, r.AMOUNT_BIN_FRAUD_RATE_SQL, False),
    (r.hour_day_count, r.HOUR_DAY_COUNT_SQL, True),
    (r.hour_day_amount, r.HOUR_DAY_AMOUNT_SQL, True),
    (r.fraud_hour_day_count, r.FRAUD_HOUR_DAY_COUNT_SQL, True),
    (r.fraud_hour_day_amount, r.FRAUD_HOUR_DAY_AMOUNT_SQL, True),
    (r.stacked_totals, r.STACKED_TOTALS_SQL, True),
    (r.fraud_cut_counts, r.FRAUD_CUT_COUNTS_SQL, True),
    (r.late_arrival_report, r.LATE_ARRIVAL_REPORT_SQL, True),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_report_matches_sql(spark, query, sql, ordered, scale, odd_dir, mid_dir):
    folder = odd_dir if scale == "odd" else mid_dir
    assert_same(query(spark, folder), sql, folder, ordered=ordered)


def test_flagship_volumes_add_up(spark, mid_dir):
    from fraudscope.sources.tables import card_txns

    rows = r.class_hour_volume(spark, mid_dir).collect()
    assert len(rows) <= 48
    assert sum(x.volume for x in rows) == card_txns(spark, mid_dir).count()
    assert spark.catalog.tableExists("fraud")
