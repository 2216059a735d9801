"""The language-data operators on small tables that the tests build, against plain Python.

Texts are made up for the tests.  They hold nulls, blanks, repeated rows, long
texts and columns whose names the operators use themselves.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from marketpulse.llm import digests, license_scan, mixing, packing, personal_data, quality_model, quality_rules
from marketpulse.llm import repeated_text, simhash, tokens

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, kept string, id string"


def _texts() -> list[str | None]:
    draw = random.Random(3)
    vocabulary = ["the", "of", "and", "le", "é", "und"] + ["".join(draw.choices("abcdeäñ", k=draw.randint(2, 8))) for _ in range(400)]
    plain = [" ".join(draw.choices(vocabulary, k=draw.randint(20, 120))) for _ in range(30)]
    passage = " ".join(draw.choices(vocabulary, k=40))
    shared = [plain[k] + "\n" + passage + "  " + plain[k + 1] for k in range(5)]
    long = " ".join(draw.choices(vocabulary, k=9000))
    return [None, "", " \n\t", "one", "a b", *plain, *shared, plain[0], plain[0] + " extra", long, "again and again " * 40, "x" * 3000]


@pytest.fixture(scope="module")
def rows():
    sources = ["b", "a", None, "c"]
    return [(i * 3 + 1, t, "en", sources[i % 4], len(t or ""), "mine", "mine", "mine") for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_rule_measures_equal_a_direct_count(docs, rows, empty):
    found = {r.doc_id: r for r in quality_rules.quality_verdicts(docs).collect()}
    for key, text, *_ in rows:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        starts: dict = {}
        for i in range(len(words) - 7):
            starts.setdefault(tuple(words[i : i + 8]), []).append(i)
        covered = {j for s in starts.values() if len(s) > 1 for i in s for j in range(i, i + 8)}
        row = found[key]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)
        )
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    good = quality_rules.keep_good(docs)
    assert good.columns == docs.columns and {r.kept for r in good.collect()} == {"mine"}
    assert quality_rules.keep_good(empty).count() == 0


def test_earlier_passages_are_removed(docs, rows, empty):
    words = {key: WORD.findall(text or "") for key, text, *_ in rows}
    first: dict = {}
    for key in sorted(words):
        for i in range(len(words[key]) - 12):
            first.setdefault(tuple(words[key][i : i + 13]), key)
    found = {r.doc_id: r for r in repeated_text.remove_repeats(docs).collect()}
    assert len(found) == len(rows)
    for key, own in words.items():
        gone = {j for i in range(len(own) - 12) if first[tuple(own[i : i + 13])] < key for j in range(i, i + 13)}
        assert found[key].n_removed == len(gone)
        assert found[key].kept_text == " ".join(w for j, w in enumerate(own) if j not in gone)
    assert repeated_text.remove_repeats(empty).count() == 0


def test_repeats_are_found_in_texts_that_share_an_id(spark):
    passage = " ".join(f"p{k}" for k in range(20))
    other = " ".join(f"q{k}" for k in range(20))
    rows = [(1, passage), (None, f"{passage} end"), (None, f"{other} stop"), (5, f"start {passage}"), (5, other)]
    found = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    left = [(1, passage), (None, "end"), (None, "stop"), (5, "start"), (5, other)]
    assert sorted(((r.doc_id, r.kept_text) for r in found), key=str) == sorted(left, key=str)
    lengths = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), outputs={"n": "length(kept_text)"})
    assert sorted(r.n for r in lengths.collect()) == sorted(len(text) for _, text in left)


def test_edges_around_a_common_passage_are_spread(spark, monkeypatch):
    passage = " ".join(f"p{k}" for k in range(15))
    rows = [(i, " ".join([*(f"a{i}x{k}" for k in range(15)), passage, *(f"b{i}x{k}" for k in range(15))])) for i in range(400)]
    docs = spark.createDataFrame(rows, "id long, text string").selectExpr("id AS doc", "id", "text").repartition(3)
    sizes = [r.n for r in repeated_text._edges(docs, 40).groupBy("bucket").agg({"n_edges": "sum"}).toDF("bucket", "n").collect()]
    assert max(sizes) < 3 * sum(sizes) / 40
    monkeypatch.setattr(repeated_text, "BUCKET_BYTES", 5000)
    found = {r.id: r.n_removed for r in repeated_text.remove_repeats(docs, "id").collect()}
    assert found == {i: 15 if i else 0 for i in range(400)}


def test_near_duplicate_groups(docs, rows, empty):
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {k: r.fingerprint & (2**64 - 1) for k, r in found.items()}
    for key in prints:
        reached, todo = {key}, [key]
        while todo:
            at = todo.pop()
            near = {k for k, p in prints.items() if (p ^ prints[at]).bit_count() <= 3} - reached
            reached |= near
            todo += near
        assert found[key].component_id == min(reached)
    assert len(found) == len(rows)
    assert simhash.keep_one_per_group(docs).columns == docs.columns or set(simhash.keep_one_per_group(docs).columns) == set(docs.columns)
    assert simhash.near_duplicate_groups(empty).count() == 0


@pytest.fixture(scope="module")
def unsure_ids(spark):
    """Two texts without an id, a row that is stored twice, and an id that two texts share."""
    texts = [" ".join(f"{letter}{k}" for k in range(40)) for letter in "abcde"]
    return list(zip([None, None, 7, 7, 8, 8], [*texts[:3], texts[2], *texts[3:]]))


def test_one_row_stays_of_each_group_whatever_its_id(spark, unsure_ids):
    copy_without_id = (None, unsure_ids[4][1])
    docs = spark.createDataFrame([copy_without_id, *unsure_ids], "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in simhash.keep_one_per_group(docs).collect()]
    assert sorted(kept, key=str) == sorted(set(unsure_ids), key=str)


def test_rows_are_mixed_one_by_one_whatever_their_ids(spark, unsure_ids):
    docs = spark.createDataFrame([(*r, "a") for r in unsure_ids], "doc_id long, text string, source string").repartition(3)
    # a single source is taken once as a whole
    mixed = [tuple(r) for r in mixing.mixed_documents(docs, block_words=16).collect()]
    assert sorted(mixed, key=str) == sorted(((*r, "a") for r in unsure_ids), key=str)


def test_token_counts_and_packing_equal_the_library(docs, rows, empty):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    byte_level, word_level = (os.path.join(folder, f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    whole = Tokenizer.from_file(byte_level)
    counts = {r.doc_id: r.n_tokens for r in tokens.token_counts(docs, byte_level).collect()}
    assert counts == {key: len(whole.encode(text or "", add_special_tokens=False)) for key, text, *_ in rows}

    whole = Tokenizer.from_file(word_level)
    limits = packing.Limits(tokens=256, segments=8, loss_tokens=200)
    pieces = packing.pack_examples(docs, word_level, limits=limits).collect()
    ids = {key: np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for key, text, *_ in rows}
    joined: dict = {}
    for piece in sorted(pieces, key=lambda p: p.start):
        assert piece.start * 4 == len(joined.get(piece.doc_id, b""))
        joined[piece.doc_id] = joined.get(piece.doc_id, b"") + bytes(piece.ids)
    assert joined == ids
    sequences: dict = {}
    for piece in sorted(pieces, key=lambda p: p.offset):
        assert piece.offset == sum(sequences.setdefault(piece.sequence_id, []))
        sequences[piece.sequence_id].append(piece.length)
    assert all(sum(s) <= 200 and len(s) <= 8 for s in sequences.values())
    assert packing.pack_examples(empty, word_level).count() == 0
    assert zlib.crc32(ids[1]) == zlib.crc32(np.array([1], "<u4").tobytes())


def test_personal_data_is_found_and_taken_out(spark, empty):
    # invented addresses and numbers
    text = 'é mail a.b@c.example_d@e.example or 300.1.1.1 and 10.0.0.255, +1 (202) 555-0100, 4111 1111 1111 1111; token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"'
    rows = [(k, text, "x") for k in range(12)] + [(100, None, "x"), (101, "nothing here", "x"), (102, "7" * 40000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert [(s.kind, s.value) for s in found[0].spans] == [
        ("email", "a.b@c.example"), ("email", "_d@e.example"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (202) 555-0100"), ("secret", "9f8e7d6c5b4a39281706f5e4d3c2b1a0"),
    ]
    assert all(text[s.start : s.end] == s.value for s in found[0].spans)
    clean = {r.doc_id: r for r in personal_data.redact(docs).collect()}
    assert clean[0].text.startswith("é mail <EMAIL><EMAIL> or 300.1.1.1 and <IP>, <PHONE>, <CARD>; token = \"<SECRET>\"")
    assert (clean[100].text, clean[101].text, clean[101].spans) == (None, "nothing here", "x")
    assert personal_data.redact(empty).count() == 0


def test_mix_meets_its_targets(docs, rows, empty):
    laid, pieces = mixing.mix_sources(docs, block_words=16)
    size = {key: len(WORD.findall(text or "")) for key, text, *_ in rows}
    layout = {r.id: r for r in laid.collect()}
    assert {k: r.size for k, r in layout.items()} == size
    taken: dict = {}
    for piece in pieces.collect():
        taken[piece.id] = taken.get(piece.id, 0) + piece.length
    assert all(n <= 3 * size[k] for k, n in taken.items())
    for source in {r.source for r in layout.values()}:
        inside = [k for k, r in layout.items() if r.source == source]
        assert abs(sum(taken.get(k, 0) for k in inside) - layout[inside[0]].target) <= 16
    mixed = mixing.mixed_documents(docs, block_words=16)
    assert mixed.columns == docs.columns and {r.id for r in mixed.collect()} == {"mine"}
    assert mixing.mix_sources(empty)[1].count() == 0


def test_small_sources_meet_their_targets(spark):
    rows = [(10 * s + k, " ".join(["word"] * (40 + 37 * s)), f"s{s}") for s in range(12) for k in range(4)]
    laid, pieces = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    target = {r.source: r.target for r in laid.select("source", "target").distinct().collect()}
    taken = dict.fromkeys(target, 0)
    for piece in pieces.collect():
        taken[f"s{piece.id // 10}"] += piece.length
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)


def test_targets_are_capped_and_shared():
    assert mixing.source_targets([(None, 100), ("b", 10), ("a", 90)]) == {"b": 30.0, "a": 42.5, None: 127.5}


def test_licences(spark, empty):
    notice = license_scan.NOTICES["gpl"].split()
    edited = " ".join(["Intro", *notice[:12], "really", *notice[12:]])
    docs = spark.createDataFrame(
        [(1, "The MIT-License, mit license"), (2, edited), (3, None), (4, "of the"), (5, "licensed")], "doc_id long, text string"
    )
    found = {r.doc_id: r for r in license_scan.find_licenses(docs).collect()}
    assert sorted((s.label, s.start, s.end) for s in found[1].found) == [("mit", 1, 3), ("mit", 3, 5)]
    assert {s.label for s in found[2].found} == {"gpl"} and any(not s.is_phrase for s in found[2].found)
    assert [(found[k].n_words, found[k].found) for k in (3, 4, 5)] == [(0, []), (2, []), (1, [])]
    assert license_scan.find_licenses(empty).count() == 0


def test_licences_of_rows_that_share_an_id(spark):
    rows = [(1, "the MIT license"), (1, "the MIT license"), (None, "under the MIT license"), (None, "nothing")]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string").repartition(2)).collect()
    spans = [(r.doc_id, r.n_words, [(s.label, s.start, s.end) for s in r.found]) for r in found]
    once = (1, 3, [("mit", 1, 3)])
    assert sorted(spans, key=str) == sorted([once, once, (None, 4, [("mit", 2, 4)]), (None, 1, [])], key=str)


def test_digests_follow_the_next_document(docs, rows, empty, monkeypatch):
    monkeypatch.setattr(digests, "RANGE_DOCUMENTS", 7)
    found = {r.doc_id: r for r in digests.compare_with_edits(docs).collect()}
    ordered = sorted(((k, t or "") for k, t, *_ in rows), reverse=True)
    for (key, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        row = found[key]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row.near_next <= 1 and row.fingerprint == digests.digest(text).hex()
    assert digests.compare_with_edits(empty).count() == 0


def test_short_texts_have_digests_of_their_own():
    texts = ["", "a", "b", "on", "no", "Avec.", "Elle.", "Eell.", "abcdefg", "abcdegf"]
    assert len({digests.digest(t) for t in texts}) == len(texts)
    assert digests.likeness(digests.digest("Avec."), digests.digest("AveEl")) < 1


def test_quality_model_tells_junk_without_seeing_it_marked(spark, empty):
    draw = random.Random(9)
    good = [" ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 9))) for _ in range(60)) + "." for _ in range(300)]
    junk = [" ".join("".join(draw.choices("abcdefgh", k=3)) + "***" for _ in range(60)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(good + junk)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 200)] + [(i, 0) for i in range(300, 340)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_model.score(docs, quality_model.train(docs, labels)).collect()}
    right = sum(scores[i] >= 0.3 for i in range(200, 300)) + sum(scores[i] < 0.3 for i in range(340, 360))
    assert right >= 114
    assert quality_model.train(docs, labels.where("quality = 0")) is None
    assert quality_model.score(empty, None).count() == 0


def test_a_long_text_without_parts_is_hashed_in_stretches(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "PART_EDGES", 7)
    passage = [f"p{k}" for k in range(40)]
    rows = [(1, " ".join(["a", *passage])), (2, " ".join([*[f"x{k}" for k in range(30)], *passage, "end"]))]
    left = {r.doc_id: r.kept_text for r in repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left == {1: rows[0][1], 2: " ".join([*[f"x{k}" for k in range(30)], "end"])}


def test_word_hashes_do_not_depend_on_the_step():
    import pyarrow as pa

    from marketpulse.llm.words import find_words, utf8, word_hashes

    texts = pa.array(["one two three", None, "", "four", " five  six ", "x" * 50, "größe 漢字 one"])
    whole = find_words(*utf8(texts))
    for step in (1, 3, 16, 1000):
        hashes, first = word_hashes(*utf8(texts), step)
        assert (hashes == whole.hashes()).all() and (first == whole.first).all()


def test_many_short_examples_pack_without_padding():
    pieces, rest = packing.pack(np.full(100_000, 3), np.zeros(100_000, np.int64), packing.Limits(), True)
    assert rest == [] and sum(p.length for p in pieces) == 300_000
    assert pieces[-1].sequence + 1 <= 300_000 / 2048 + 6


def test_packing_keeps_all_limits_when_prompts_bear_no_loss():
    random = np.random.default_rng(4)
    lengths = random.integers(1, 900, 600)
    prompts = np.minimum(lengths - 1, random.integers(0, 400, 600))
    limits = packing.Limits(tokens=512, segments=5, loss_tokens=300)
    pieces, rest = packing.pack(lengths, prompts, limits, False)
    placed, sequences = [0] * 600, {}
    for p in pieces:
        assert p.start == placed[p.example]
        placed[p.example] += p.length
        sequences.setdefault(p.sequence, []).append((p.length, 1, max(0, p.start + p.length - max(p.start, prompts[p.example]))))
    assert all((np.sum(s, axis=0) <= limits).all() for s in sequences.values())
    assert dict(rest) == {i: at for i, at in enumerate(placed) if at < lengths[i]}


def test_remembered_pieces_are_bounded_by_bytes(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 10_000)
    memory = tokens.Memory(lambda pieces: [len(p) for p in pieces])
    for k in range(50):
        pieces = {f"{k}-{n}" for n in range(30)} | {f"{k}" * 1000, "often"}
        assert all(memory.learn(pieces)[p] == len(p) for p in pieces)
        assert len(memory.recent) + len(memory.older) < 200
    assert sum(len(p) > tokens.LONG_PIECE for p in [*memory.recent, *memory.older]) == 1


def test_texts_full_of_addresses_take_linear_time(spark):
    text = "é " + " ".join(f"10.{i % 256}.{i // 256 % 256}.7" for i in range(100_000))  # invented addresses
    found = personal_data.redact(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found.text == "é " + " ".join(["<IP>"] * 100_000)


def test_common_word_pairs_make_no_notice(spark):
    found = license_scan.find_licenses(spark.createDataFrame([(1, "of the " * 60)], "doc_id long, text string")).first()
    assert found.found == []


def test_the_class_prior_is_estimated():
    random = np.random.default_rng(5)
    good, bad = random.normal(0, 1, (20_000, 3)), random.normal(3, 1, (20_000, 3))
    for prior in (0.3, 0.6, 0.9):
        mixed = np.vstack([good[: int(8000 * prior)], bad[: 8000 - int(8000 * prior)]])
        assert abs(quality_model.estimate_prior(good[10_000:], random.permutation(mixed)) - prior) < 0.06


def test_rows_without_ids_do_not_fill_the_sample(spark):
    docs = spark.createDataFrame([(None if k % 2 else k, "text") for k in range(100)], "doc_id long, text string")
    assert quality_model._some_rows(docs, "doc_id", 10).count() == 10
