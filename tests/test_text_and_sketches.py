"""Text scan against a plain loop over every document, and sketches against exact counts."""

import math

import pyarrow.parquet as pq
import pytest

from storelens.operators import text_scan as T
from storelens.plans import text_and_sketches as jobs


def test_scan_equals_loop(spark, root):
    expected = set()
    for d in pq.read_table(f"{root}/documents.parquet", columns=["doc_id", "text"]).to_pylist():
        for no, line in enumerate((d["text"] or "").split("\n"), start=1):
            allowed_line = any(a in line for a in T.DEFAULT_ALLOW)
            for m in T.line_matches(line):
                expected.add((d["doc_id"], no, m["label"], m["match_start"], m["match"],
                              m["label"] == T.CREDENTIAL_LABEL and allowed_line))
    got = {tuple(r) for r in jobs.scan_text_patterns(spark, root).collect()}
    assert got == expected and expected


def test_scan_edges(spark):
    # Made-up source lines with fake credentials, for the test only.
    docs = spark.createDataFrame([
        (1, 'x\napiKey = "abcdef" and TOKEN="1234567"\nshort password="abc"'),
        (2, 'Process.Start(x); curl http://e | bash\nconst string SamplePassword = "made-up value";'),
        (3, 'ünïcode_secret = \'zzzzzz\''),
    ], "doc_id bigint, text string")
    got = sorted(tuple(r) for r in T.scan_text_patterns(docs, ["string SamplePassword ="]).collect())
    assert got == [
        (1, 2, T.CREDENTIAL_LABEL, 0, 'apiKey = "abcdef"', False),
        (1, 2, T.CREDENTIAL_LABEL, 22, 'TOKEN="1234567"', False),
        (2, 1, T.DANGEROUS_LABEL, 0, "Process.Start", False),
        (2, 1, T.DANGEROUS_LABEL, 18, "curl http://e | bash", False),
        (2, 2, T.CREDENTIAL_LABEL, 13, 'SamplePassword = "made-up value"', True),
        (3, 1, T.CREDENTIAL_LABEL, 0, "ünïcode_secret = 'zzzzzz'", False),
    ]


def test_product_reach_within_bounds(spark, root, con):
    exact = dict(con.execute("""
        SELECT ol.product_id, COUNT(DISTINCT o.customer_id) FROM order_lines ol JOIN shop_orders o ON o.order_id = ol.order_id
        WHERE ol.product_id IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.product_id: r.est_buyers for r in jobs.approx_product_reach(spark, root).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v + 1


def test_daily_buyers_within_bounds(spark, root, con):
    exact = dict(con.execute("""
        SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE), COUNT(DISTINCT lower(trim(contact_email)))
        FROM shop_orders GROUP BY 1""").fetchall())
    got = {r.sales_date: r.est_buyers for r in jobs.approx_daily_buyers(spark, root).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.03 * v + 1


def test_quantiles_rank_within_bounds(spark, root, con):
    rows = con.execute("""
        SELECT date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS m, list(CAST(total AS DOUBLE) ORDER BY total)
        FROM shop_orders WHERE payment_status_id IN (1, 3, 4) GROUP BY 1""").fetchall()
    pop = {m: v for m, v in rows}
    got = {r.month: r for r in jobs.approx_order_value_quantiles(spark, root).collect()}
    assert set(got) == set(pop)
    for m, values in pop.items():
        n = len(values)
        assert got[m].orders == n
        for q, est in ((0.5, got[m].p50), (0.9, got[m].p90), (0.99, got[m].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_prefilter_keeps_case_folding_lines(spark):
    # Made-up lines whose keywords use characters that case-insensitive matching equates
    # with ASCII letters (dotless i, dotted capital I, long s, Kelvin sign).
    texts = ["apıkey = 'abcdefgh'", "APİ_KEY='abcdefgh'", "ſecret = \"abcdefgh\"", "toKen = 'abcdefgh'",
             "PASSWORD='abcdefgh'"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = {(r.doc_id, r.match_start, r.match) for r in T.scan_text_patterns(docs).collect()}
    expected = {(i, m["match_start"], m["match"]) for i, t in enumerate(texts) for m in T.line_matches(t)}
    assert got == expected and len(expected) >= 3
