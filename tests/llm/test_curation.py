"""Filter audits, page verdicts and hard negatives against brute force, on small invented rows."""

import random
import re
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from sparktab.llm import filter_audit, hard_negatives, queries, url_filter


def test_filter_interactions(spark, tmp_path):
    rng = random.Random(5)
    few, many = "word " * 150, " ".join(f"w{i}" for i in range(210))
    texts = [None, "", few, few + "#", many, many, many + " A&B", "AB " * 300, "é" * 3 + many.upper()]
    docs = [(i, rng.choice(texts), rng.choice(["x", "y", "", None]), "clash") for i in range(200)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 200, 2)]
    spark.createDataFrame(docs, "doc_id long, text string, source string, digest string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    marks, seen, rows = {i: (q == 1, t == 1) for i, q, t in labels}, set(), []
    for i, text, source, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        rows.append((source or "", fails, *marks.get(i, (False, False))))
    want, shapley = {}, {}
    for part in {r[0] for r in rows}:
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            for step, name in enumerate(order, 1):
                gone, failing = [r for r in left if r[1][name]], sum(r[1][name] for r in rows if r[0] == part)
                left = [r for r in left if not r[1][name]]
                alone = sum(r[1][name] and sum(r[1].values()) == 1 for r in rows if r[0] == part)
                want[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), alone, sum(r[2] for r in gone), sum(r[3] for r in gone)]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    got = {tuple(r)[:3]: list(r)[3:] for r in queries.filter_interactions(spark, str(tmp_path)).collect()}
    assert got == {k: v + [shapley[k[0], k[1][k[2] - 1]]] for k, v in want.items()}


def test_filter_audit_of_nothing_and_of_rows_without_ids(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (4, "a"), (4, "a"), (5, "a")], "doc_id long, text string").withColumn("source", F.lit(None))
    failures = filter_audit.document_failures(rows)
    assert sorted((r.id or 0, r.E) for r in failures.collect()) == [(0, False), (0, False), (4, False), (4, False), (5, True)]
    assert filter_audit.audit_filters(failures.limit(0), "ABCDE").count() == 0


def test_page_addresses_and_rules(spark, tmp_path):
    urls = {1: "https://WWW.Example.ORG/es/1?a=/b", 2: "http://example.org/en/17#x", 3: "http://a.org", 4: "http://notexample.org/es/",
            5: "http://a.com/fr/x", 6: "ftp://a.com/de/?", 7: None, 8: "a.org/", 9: "http://a.org/x://y/z", 10: "http://É.net/\nb", 11: ""}
    spark.createDataFrame(list(urls.items()), "page_id long, url string").withColumn("host", F.lit(1)).write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in queries.page_verdicts(spark, str(tmp_path)).collect()}
    assert {i: r[:3] for i, r in got.items()} == {
        1: ("www.example.org", "/es/1", "example.org/es/"), 2: ("example.org", "/en/17", "example.org/en/1"), 3: ("a.org", "", None),
        4: ("notexample.org", "/es/", "org/"), 5: ("a.com", "/fr/x", "com/fr/"), 6: ("a.com", "/de/", "com/de/"), 7: ("", "", None),
        8: ("", "", None), 9: ("a.org", "/x://y/z", "org/"), 10: ("É.net", "/\nb", None), 11: ("", "", None)}
    assert [got[i][3] for i in range(1, 7)] == ["block", "block", "allow", "allow", "allow", "block"]


def test_registered_domains(spark):
    want = {"www.example.co.uk": ("example.co.uk", "co.uk"), "a.b.example.org:8080": ("example.org", "org"), "localhost": ("localhost", "localhost"),
            "10.0.0.1:80": ("10.0.0.1", ""), "example.com": ("example.com", "com"), "": ("", "")}
    domain, suffix = url_filter.split_host(F.col("host"))
    rows = spark.createDataFrame([(h,) for h in want], "host string").select("host", domain.alias("d"), suffix.alias("s"))
    assert {r.host: (r.d, r.s) for r in rows.collect()} == want


def test_reputation_follows_the_host_and_falls_back_to_its_domain(spark):
    """Each domain has its own share of blocked pages; pages below /open/ have no rule and are judged by the host."""
    rows = []
    for site, blocked in (("bad.com", 95), ("good.com", 5), ("mixed.com", 50)):
        for host in range(20):
            rows += [f"http://h{host}.{site}/{'spam' if i < blocked else 'fine'}/{i}" for i in range(100)]
        rows += [f"http://new.{site}/open/1", f"http://h1.{site}/open/1"]
    rows += [f"http://one.good.com/{'spam'}/{i}" for i in range(100)] + ["http://one.good.com/open/1", "http://unknown.net/open/1"]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    rules = [(verdict, f"com/{path}/") for verdict, path in (("block", "spam"), ("allow", "fine"))]
    got = url_filter.judge_pages(pages, rules)
    assert got.count() == len(rows)
    assert {r.host: r.verdict for r in got.where("rule is null").collect()} == {
        "new.bad.com": "block", "h1.bad.com": "block", "new.good.com": "allow", "h1.good.com": "allow", "new.mixed.com": "allow",
        "h1.mixed.com": "allow", "one.good.com": "block", "unknown.net": "allow"}
    assert url_filter.judge_pages(pages.limit(0), rules).count() == 0


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAST_ROWS", 100)
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 0.12, size=(20, 32))
    rows = [(i, (centres[i % 20] + rng.normal(0, 0.03, 32)).astype(np.float32).tolist(), int(rng.integers(0, 4))) for i in range(700)]
    rows += [(700 + i, rows[0][1], i % 4) for i in range(12)]
    good = [r for r in rows]
    rows += [(800, None, 1), (900, [0.1] * 31 + [None], 1), (1000, [float("nan")] * 32, 1), (1100, rows[3][1], None), (1200, [float("-inf")] * 32, 0)]
    x = np.floor(256 * np.array([r[1] for r in good])).astype(int)
    want = set()
    for a in range(0, len(good), 100):
        scored = sorted((-int(x[a] @ x[i]), i) for i in range(len(good)))
        for p, positive in [(-s, i) for s, i in scored if i != a and good[i][2] == good[a][2]][:5]:
            fits = [(-s, i) for s, i in scored if good[i][2] != good[a][2] and 80 * p <= -100 * s <= 100 * p][:5]
            want |= {(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(fits, 1)}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("id", F.lit("clash"))
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 100 == 0).collect()
    assert len(want) > 100 and len(got) == len(want) and {tuple(r) for r in got} == want
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0
