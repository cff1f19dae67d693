from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np

from exposure_analytics.llm.revisits import canonical_url, resolve_revisits

SCHEMA = ("capture_id long, url string, fetched_at timestamp, revisit boolean, "
          "headers map<string,string>, body string, status string")
START = datetime(2020, 6, 1)


def test_latest_earlier_response_equals_a_search_of_all(spark):
    rng = np.random.default_rng(9)
    rows = []
    for i in range(600):
        url = f"http://a.example/{min(int(rng.integers(12)), 5)}"
        when = START + timedelta(hours=int(rng.integers(0, 24 * 20)))
        revisit = bool(rng.integers(2))
        rows.append((i, url, when, revisit, {"ETag": f"t{rng.integers(2)}"},
                     None if revisit else f"b{i}", "x"))
    found = {r.capture_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {r[0] for r in rows if r[3]}
    for i, url, when, revisit, headers, *_ in rows:
        if not revisit:
            continue
        before = [r for r in rows if not r[3] and r[1] == url and (r[2], r[0]) < (when, i)]
        last = max(before, key=lambda r: (r[2], r[0]), default=None)
        same = last and last[4] == headers
        assert found[i].response_id == (last[0] if last else None)
        assert found[i].status == ("missing" if not last else "resolved" if same else "changed")
        assert found[i].body == (last[5] if same else None)


def test_headers_merge_and_odd_rows(spark):
    later = START + timedelta(days=3)
    stored = {"Content-Type": "text/html", "ETag": "1", "Date": "old", "Server": "s"}
    rows = [(1, "HTTP://A.example:80?b=2&a=1#x", START, None, stored, "page", None),
            (2, "http://a.example/?a=1&b=2", later, True,
             {"etag": "1", "date": "new", "content-type": "other"}, None, None),
            (3, None, later, True, None, None, None), (4, "http://a.example/", None, True, {}, None, None),
            (5, "http://a.example/?a=1&b=2", later, True, None, None, None)]
    found = {r.capture_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[2].headers == {"content-type": "text/html", "etag": "1", "date": "new", "server": "s"}
    assert (found[2].body, found[5].body) == ("page", "page")
    assert (found[3].status, found[4].status) == ("missing", "missing")
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_canonical_urls(spark):
    asked = {"HTTPS://Ex.org:443/A?b&a#f": "https://ex.org/A?a&b", " http://x.y ": "http://x.y/",
             "http://x.y:8080/": "http://x.y:8080/", "not a url": "not a url", "": ""}
    rows = spark.createDataFrame([(u,) for u in asked], "u string")
    assert {r[0]: r[1] for r in rows.select("u", canonical_url(rows.u)).collect()} == asked
