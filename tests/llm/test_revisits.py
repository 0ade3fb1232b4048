import random
from datetime import datetime, timedelta

import pytest

from riskloom.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id bigint, url string, fetched_at timestamp, status int, headers map<string,string>, part int, late string"


@pytest.mark.parametrize("url,wanted", [
    ("HTTP://www.Example.com:80/A/?b=2&a=1&utm_source=x#top", "example.com/A?a=1&b=2"),
    ("https://m.example.com", "example.com"), ("https://example.com/?ref=x", "example.com"), (None, None)])
def test_canonical_url(spark, url, wanted):
    assert spark.createDataFrame([(url,)], "u string").select(canonical_url("u")).first()[0] == wanted


def test_equals_a_search_through_all_captures(spark):
    rng, day = random.Random(3), datetime(2024, 1, 1)
    rows = []
    for i in range(3000):  # made-up captures; two thirds share one address
        url = "http://a.example/x" if rng.random() < 0.66 else f"http://b.example/{rng.randrange(60)}"
        headers = {"ETag": str(rng.randrange(2)), "Content-Length": str(i)} if rng.random() < 0.8 else {"last-modified": "y"}
        rows.append((i, url, day + timedelta(seconds=rng.randrange(4000)), 200 if rng.random() < 0.03 else 304, headers, 0, ""))
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == sum(r[3] == 304 for r in rows)
    for key, url, at, status, headers, *_ in rows:
        if status == 304:
            earlier = [r for r in rows if r[3] == 200 and r[1] == url and r[2] < at]
            last = max(earlier, key=lambda r: (r[2], r[0]), default=None)
            r = got[key]
            assert r.response_id == (last and last[0])
            if last is None:
                assert r.outcome == "no response"
                continue
            name = "ETag" if "ETag" in headers else "last-modified"
            assert r.outcome == ("resolved" if headers[name] == last[4].get(name, "") else "changed")
            if r.outcome == "resolved" and name == "ETag":
                assert r.headers["content-length"] == last[4]["Content-Length"]


def test_odd_rows(spark):
    at = datetime(2024, 1, 1)
    rows = [(1, None, at, 304, None, 0, ""), (2, "u", None, 304, {"a": None}, 0, ""), (3, "u", at, 200, None, 0, ""),
            (3, "u", at, 200, None, 0, ""), (4, "u", at, 304, {}, 0, ""), (5, "u", at + timedelta(1), 304, None, 0, ""),
            (5, "u", at + timedelta(1), 304, None, 0, ""), (None, "u", at, 404, None, 0, "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.record_id, r.outcome, r.response_id) for r in resolve_revisits(frame).collect())
    assert got == [(1, "no response", None), (2, "no response", None), (4, "no response", None),
                   (5, "resolved", 3), (5, "resolved", 3)]
    assert resolve_revisits(frame.limit(0)).collect() == []


def test_header_names_in_several_spellings(spark):
    """Made-up headers; some servers send a name twice."""
    at = datetime(2024, 1, 1)
    rows = [(1, "u", at, 200, {"Set-Cookie": "b", "set-cookie": "a", "ETAG": "x", "etag": "x", "Via": None}, 0, ""),
            (2, "u", at + timedelta(1), 304, {"ETag": "x", "VIA": "p", "via": None}, 0, "")]
    found, = resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert found.outcome == "resolved" and found.headers == {"set-cookie": "a, b", "etag": "x", "via": "p"}
