"""CSV round trips, approximate reader counts and delay quantiles."""

from __future__ import annotations

import os
import tempfile
from datetime import timezone

import duckdb

from exposure_analytics import jobs


def test_reader_estimates_within_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {(r.item_id, r.event_date): (r.views, r.readers)
           for r in jobs.approx_readers_per_item_day(spark, root).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    exact = con.execute(f"""
        SELECT item_id, CAST(ts AS DATE), count(*), count(DISTINCT visitor_id)
        FROM (SELECT DISTINCT ON (event_id) * FROM read_parquet('{root}/page_events.parquet')
              WHERE kind = 'view' AND item_id IS NOT NULL AND visitor_id IS NOT NULL) e
        GROUP BY ALL""").fetchall()
    assert len(exact) == len(got)
    for item, day, views, readers in exact:
        gv, gr = got[(item, day)]
        assert gv == views
        if readers <= 100:
            assert gr == readers
        else:
            assert abs(gr - readers) <= 0.1 * readers


def test_delay_quantiles_have_valid_ranks(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    table = jobs.exposure_table(spark, root)
    delays = {}
    for r in table.filter("converted = 1").collect():
        delays.setdefault(r.arm, []).append((r.first_download - r.first_view).total_seconds())
    for r in jobs.approx_time_to_download(spark, root).collect():
        values = sorted(delays[r.arm])
        n = len(values)
        assert r.rows == n and r.value in values
        lo = sum(v < r.value for v in values)
        hi = sum(v <= r.value for v in values)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n
