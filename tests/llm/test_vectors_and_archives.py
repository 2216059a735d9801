"""Hard negatives, whitening and web archives against plain Python, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketpulse.llm import archives, hard_negatives
from marketpulse.llm.hard_negatives import mine_hard_negatives
from marketpulse.llm.vectors import whole_numbers, whole_vectors
from marketpulse.llm.whitening import bidiagonalise, whitened_vectors
from marketpulse.session import new_store

VECTORS = "vec_id long, vector array<long>, label int, score string"


def expected_negatives(rows, positives=5, negatives=10, window=(30, 90)):
    """All pairs, sorted in full."""
    rows = {(i, tuple(v), y) for i, v, y, _ in rows if None not in (i, v, y) and None not in v}
    out = set()
    for i, v, y in rows:
        if i % 100:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, z) for j, w, z in rows if j != i)
        for score, j, _ in [s for s in scored if s[2] == y][:positives]:
            inside = [s for s in scored if s[2] != y and -window[0] * score <= -100 * s[0] <= -window[1] * score]
            out |= {(i, j, rank, s[1], -score, -s[0]) for rank, s in enumerate(inside[:negatives], 1)}
    return sorted(out)


def test_hard_negatives_equal_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", 64)  # several turns
    random = np.random.default_rng(1)
    rows = [(i, [int(x) for x in random.integers(-3, 4, 4)], int(random.integers(0, 3)), "x") for i in range(450)]
    rows += rows[:120]  # repeated rows, anchors among them
    rows += [(None, [1, 1, 1, 1], 0, "x"), (600, None, 0, "x"), (700, [1, None, 1, 1], 0, "x"), (800, [1, 1, 1, 1], None, "x"), (900, [], 0, "x")]
    got = mine_hard_negatives(spark.createDataFrame(rows, VECTORS).repartition(5), F.col("vec_id") % 100 == 0)
    want = expected_negatives([r for r in rows if r[1] != []])
    assert want and sorted(map(tuple, got.collect())) == want


def test_hard_negatives_of_empty_and_lonely_tables(spark):
    anchor = F.col("vec_id") % 100 == 0
    assert mine_hard_negatives(spark.createDataFrame([], VECTORS), anchor).collect() == []
    assert mine_hard_negatives(spark.createDataFrame([(0, [1], 1, "x"), (1, [1], 2, "x")], VECTORS), anchor).collect() == []


def test_scores_beyond_exact_floating_point(spark):
    big = 2**30
    rows = [(0, [big, 1], 0, ""), (1, [big, 3], 0, ""), (2, [big - 2**27, 5], 1, ""), (3, [big - 2**27, 4], 1, "")]
    got = mine_hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 0).collect()
    assert [(r.negative_id, r.negative_score) for r in got] == [(2, big * (big - 2**27) + 5), (3, big * (big - 2**27) + 4)]


def test_bidiagonalisation_finds_singular_vectors():
    random = np.random.default_rng(2)
    for spread in (np.linspace(1, 3, 40), 0.8 ** np.arange(40), np.r_[np.full(8, 2.0), np.ones(32)], np.r_[np.ones(3), np.zeros(37)]):
        x = random.standard_normal((300, 40)) @ np.diag(spread) @ np.linalg.qr(random.standard_normal((40, 40)))[0]
        vectors, values = bidiagonalise(lambda v: x.T @ (x @ v), 40, 8)
        want = np.linalg.svd(x, compute_uv=False)[:8]
        found = min(8, int((want > 1e-9).sum()))
        assert np.allclose(values[:found], want[:found], rtol=1e-10)
        assert np.allclose(np.linalg.norm(x @ vectors[:, :found], axis=0), want[:found], rtol=1e-10)
        assert np.allclose(vectors[:, :found].T @ vectors[:, :found], np.eye(found), atol=1e-10)


def test_whitened_vectors_have_unit_covariance(spark):
    random = np.random.default_rng(3)
    data = random.standard_normal((400, 12)) * np.arange(1, 13) + 1000
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(None, data[0].tolist()), (7, None), (7, [math.nan] * 12), (7, [math.inf] * 12), (7, [None] * 12), (7, [1.0]), (7, [])]
    df = spark.createDataFrame(rows + odd, "whole_id long, vector array<double>")
    found, model = whitened_vectors(df, components=5)
    assert model.n == 401 and model.identity_error < 1e-9
    white = np.array([r.whitened for r in found.collect()])
    assert white.shape == (401, 5)
    assert np.allclose(white.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(white.T @ white / 401, np.eye(5), atol=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]])
def test_vectors_that_do_not_differ_have_no_components(spark, rows):
    found, _ = whitened_vectors(spark.createDataFrame(rows, "vec_id long, vector array<double>"))
    assert [r.whitened for r in found.collect()] == [[] for r in rows if r[1]]


def test_whole_numbers_round_down(spark):
    df = spark.createDataFrame([([0.5, -0.001],), ([float("nan"), 1.0],)], "v array<float>")
    assert [r.v for r in whole_vectors(df, "v").select(whole_numbers("v", 256, 10).alias("v")).collect()] == [[138, 9]]


PAGES = "page_id long, url string, html string, digest string"


def test_archives_give_back_every_page(spark, monkeypatch):
    monkeypatch.setattr(archives, "SCAN_BYTES", 50)
    monkeypatch.setattr(archives, "READ_BYTES", 2000)
    pages = [
        (1, "http://a/1", "<p>one</p>", "x"), (2, "http://a/2", "<p>one</p>", "x"), (3, None, None, "x"), (4, "http://a/4", "", "x"),
        (5, "http://a/\r\n5", "WARC/1.1\r\n\r\nWARC-Type: none\r\n\r\n", "x"), (6, "http://a/ü", "größe 漢字 " * 500, "x"),
        (7, "http://a/7", "last\r\n\r\n", "x"), (7, "http://a/7", "last\r\n\r\n", "x"), (None, "http://a/8", "<p>one</p>", "x"),
        (None, "http://a/9", "alone", "x"), (None, "http://a/9", "alone", "x"),
    ]
    folder = new_store(spark, "archives-test")
    archives.write_archives(spark.createDataFrame(pages, PAGES).repartition(3), folder)
    got = archives.read_records(archives.index_archives(spark, folder)).collect()
    newest = {}
    for key, _, body, _ in pages:
        newest[body or ""] = max(newest.get(body or "", -1), -1 if key is None else key)
    want = []
    for key, url, body, _ in pages:
        data = (body or "").encode()
        first = newest[body or ""]
        revisit = first != -1 and key != first
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        url = url and url.replace("\r", "%0D").replace("\n", "%0A")
        want.append((f"<urn:page:{'' if key is None else key}>", url, "revisit" if revisit else "response", len(data), digest, None if revisit else data,
                     f"<urn:page:{first}>" if revisit else None))
    rows = [(r.id, r.url, r.type, r.payload_bytes, r.digest, None if r.payload is None else bytes(r.payload), r.refers_to) for r in got]
    assert sorted(rows, key=str) == sorted(want, key=str)


def test_selected_records_share_reads(spark, monkeypatch):
    pages = spark.createDataFrame([(i, "u", f"page {i}" * 10, "") for i in range(200)], PAGES).coalesce(1)
    folder = new_store(spark, "archives-test")
    archives.write_archives(pages, folder)
    index = archives.index_archives(spark, folder)
    picked = archives.read_records(index.where(F.col("id").isin("<urn:page:5>", "<urn:page:6>", "<urn:page:150>")))
    assert sorted(bytes(r.payload) for r in picked.collect()) == sorted(f"page {i}".encode() * 10 for i in (5, 6, 150))


def test_small_payloads_are_always_written_out(spark):
    pages = spark.createDataFrame([(1, "u", "short", ""), (2, "u", "short", ""), (3, "u", "long enough", ""), (4, "u", "long enough", "")], PAGES)
    folder = new_store(spark, "archives-test")
    archives.write_archives(pages, folder, revisit_bytes=8)
    assert sorted((r.id[10:-1], r.type) for r in archives.index_archives(spark, folder).collect()) == [
        ("1", "response"), ("2", "response"), ("3", "revisit"), ("4", "response")
    ]


def test_empty_table_gives_no_records(spark):
    folder = new_store(spark, "archives-test")
    archives.write_archives(spark.createDataFrame([], PAGES), folder)
    assert archives.read_records(archives.index_archives(spark, folder)).collect() == []
