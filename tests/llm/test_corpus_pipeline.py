"""A small table followed through all stages, from raw documents to packed sequences.

Texts, the address in one of them included, are made up for the test.
"""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline
from marketpulse.sources.tables import table_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ADDRESS = "jo.doe@mail.example"


def _prose(seed: int) -> str:
    draw = random.Random(seed)
    nouns = ["".join(draw.choices("abcdefghilmnoprstu", k=draw.randint(3, 9))) for _ in range(80)]
    sentences = [f"The {draw.choice(nouns)} of the {draw.choice(nouns)} is in a {draw.choice(nouns)} and {draw.choice(nouns)}." for _ in range(12)]
    return "\n".join(sentences)


@pytest.fixture(scope="module")
def documents():
    clean = {k: _prose(k) for k in range(1, 9)}
    clean[4] += f"\nWrite to {ADDRESS} and the rest is with that."
    texts = [*clean.items(), (20, clean[1]), (21, clean[1]), (None, clean[2]), (None, _prose(30)), (8, clean[8])]
    texts += [(40, None), (41, ""), (42, " \n "), (43, "too short"), (44, "# $ % & " * 40)]
    return [(key, text, None, [None, "web", "books"][i % 3], None) for i, (key, text) in enumerate(texts)]


def test_every_stage_takes_effect(spark, documents):
    docs, kept = spark.createDataFrame(documents, SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
        kept[name] = docs.collect()
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    good, single, redacted, mixed, pieces = kept.values()
    assert sorted(str(r.doc_id) for r in good) == sorted([*"123456788", "20", "21", "None", "None"])
    # one of each group stays, a clean document without an id included
    assert sorted(str(r.doc_id) for r in single) == [*"12345678", "None"]
    assert len({r.text for r in single}) == len(single)
    assert any(ADDRESS in r.text for r in single) and not any(ADDRESS in r.text for r in redacted)
    unchanged = {r.text for r in single if ADDRESS not in r.text}
    assert unchanged < {r.text for r in redacted} and all(r.n_chars == len(r.text) for r in redacted)
    assert mixed and {r.source for r in mixed} == {r.source for r in redacted}
    filled: dict = {}
    for piece in sorted(pieces, key=lambda p: p.offset):
        assert piece.offset == filled.get(piece.sequence_id, 0)
        filled[piece.sequence_id] = piece.offset + piece.length
    assert max(filled.values()) <= 2048 and {p.doc_id for p in pieces} == {r.doc_id for r in mixed}


def test_the_whole_run_writes_and_rereads_each_stage(spark, documents):
    for rows in (documents, []):
        folder = tempfile.mkdtemp(prefix="documents-", dir="/tmp")
        spark.createDataFrame(rows, SCHEMA).write.parquet(table_path(folder, "documents"))
        assert (corpus_pipeline.run(spark, folder).count() > 0) == bool(rows)
