"""The page archive gives back what was put in; the index finds what a full comparison finds."""

import base64
import hashlib
import re

import numpy as np
import pytest

from ledgerlens.llm import topk, warc
from ledgerlens.session import scratch_path


@pytest.mark.parametrize("least", [0, 5])
def test_archive_round_trip(spark, least):
    # Made-up pages: equal ones, long, empty and missing ones, and one without an address.
    html = {1: "<p>é</p>", 2: "<p>é</p>", 3: None, 4: "", 5: "x" * 100_000, 6: "<p>é</p>"}
    pages = spark.createDataFrame([(i, None if i == 5 else f"http://a/{i}", h) for i, h in html.items()], "page_id long, url string, html string")
    path = scratch_path(spark, "test-archive")
    warc.write_archive(pages, path, least)
    found = {r["page_id"]: r for r in warc.read_pages(spark, path).collect()}
    records = {r["page_id"]: bytes(r["record"]) for r in warc.read_records(spark, path).collect()}
    refers = {1: 6, 2: 6} | ({3: 4} if least == 0 else {})
    for i, text in html.items():
        payload = (text or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert tuple(found[i])[1:] == (len(payload), digest, "revisit" if i in refers else "response", refers.get(i))
        head, _, rest = records[i].partition(b"\r\n\r\n")
        assert (b"\r\nWARC-Profile: " in head) == (i in refers) and re.search(rb"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", head)
        assert head.startswith(b"WARC/1.1\r\n") and f"Content-Length: {len(rest) - 4}".encode() in head
        assert rest.endswith((b"" if i in refers else payload) + b"\r\n\r\n")


def test_best_matches_equal_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES", 60)
    rng = np.random.default_rng(8)
    vectors = rng.normal(0, 0.2, (300, 16))
    vectors[40:80] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [float("nan")] * 16), (302, [None, 1.0]), (303, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.vstack([np.floor(vectors * 256).astype(int), np.zeros((1, 16), int)])
    ids = np.append(np.arange(300), 303)
    expected = []
    for i in range(0, 300, 50):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:5]
        expected += [(i, k + 1, int(ids[j]), int(scores[j])) for k, j in enumerate(best)]
    assert sorted(map(tuple, topk.best_matches(df, df.where("vec_id % 50 = 0")).collect())) == expected
    assert topk.best_matches(df.limit(0), df.limit(0)).count() == 0
