"""Web archives as an exact round trip, and embeddings and links against brute force."""

import hashlib
import random

import numpy as np

from sparktab.config import scratch_path
from sparktab.llm import embedding_dedup, warc
from sparktab.llm.components import connected_components


def test_archives_return_every_page(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 2_000_000)  # the longest page counts as large
    page = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 10
    payloads = {5: page, 3: page, 9: page, 1: "short", 2: "short", 4: None, 6: "", 7: "x" * 300_000}
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://a.example/{i} \n", h, "x") for i, h in payloads.items()],
                                  "page_id long, url string, html string, id string")
    path = scratch_path(spark, "warc-test")
    warc.write_captures(pages, path)
    got = {int(r.capture_id): r for r in warc.read_captures(spark, path).collect()}
    assert got.keys() == payloads.keys()
    for i, html in payloads.items():
        data, r = (html or "").encode(), got[i].response
        assert (r.payload_bytes, r.digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.stored_bytes, r.stored_digest) == (len(r.payload), hashlib.sha256(r.payload).hexdigest())
        assert r.type == ("revisit" if i in (5, 9) else "response")
        assert bytes(r.payload) == (b"" if i in (5, 9) else data)
        assert r.refers_to == (got[3].response.record_id if i in (5, 9) else None)
        assert got[i].request is not None
    warc.write_captures(pages.limit(0), path + "-none")
    assert warc.read_captures(spark, path + "-none").count() == 0


def test_components(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(60)] + [(100, 100), (200, 203), (203, 201)] + [(rng.randrange(300, 320), 300) for _ in range(30)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 if i < 100 else i // 100 * 100 for pair in links for i in pair}


def test_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BUCKET_ROWS", 40)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + rng.normal(0, 0.12, 16)).tolist(), i % 2) for i in range(300)]
    rows += [(300 + i, rows[0][1], 0) for i in range(20)]
    fine = len(rows)
    rows += [(400, None, 1), (401, [0.0] * 16, 1), (402, [float("nan")] * 16, 1), (403, [None] * 16, 1), (404, rows[0][1], None), (405, [], 0)]
    x = np.array([r[1] for r in rows[:fine]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:fine]])
    near = (x @ x.T >= 0.98) & (label[:, None] == label)
    root = np.array([r[0] for r in rows[:fine]])
    for _ in range(fine):
        root = np.where(near, root, 10**6).min(axis=1)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    want = {r[0]: (int(n) - 1, int(c)) for r, n, c in zip(rows, near.sum(axis=1), root)} | {i: (0, i) for i in range(400, 406)}
    assert got == want
    assert embedding_dedup.near_duplicate_vectors(table.limit(0)).count() == 0
