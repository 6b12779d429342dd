"""Results do not depend on the session time zone: calendar buckets and the
date text are UTC."""

from __future__ import annotations

import pytest

from ledgerflow.plans import balances, reports


JOBS = [reports.volume_rollup, reports.hourly_volume_by_location, balances.daily_closing_balances,
        balances.monthly_statements, balances.balance_conservation_check, balances.balance_as_of_time,
        reports.approx_daily_active_parties, reports.date_text_parse]


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.toPandas().itertuples(index=False))


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_in_another_zone(spark, data_dir, job):
    base = f"{data_dir}/sf0.001"
    utc = _rows(job(spark, base))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = job(spark, base).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Instants come back as local wall-clock values; compare in UTC.
    for c in other.columns:
        if str(other[c].dtype).startswith("datetime64"):
            other[c] = other[c].dt.tz_localize("Asia/Kolkata").dt.tz_convert("UTC").dt.tz_localize(None)
    assert sorted(tuple(str(v) for v in r) for r in other.itertuples(index=False)) == utc
