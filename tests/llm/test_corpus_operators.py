"""Corpus operators against plain versions of their rules, on rows made up for the tests."""

import base64
import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardlake.llm import (decontamination, exact_dedup, language_model, mixing, private_data, token_output, toxicity, warc)

TEXTS = [None, "", " \n\t", "one", "One  two", "the cat sat on the mat. " * 40, "x" * 70000, "a b\n c  d ", "être où ça", "the cat sat",
         "the cat sat", "y" * 70000]


@pytest.fixture
def docs(spark):
    """Odd texts, with a source, a column that could clash, and ids that are not in order."""
    rows = [(97 * k % 101, t, None if k == 2 else f"s{k % 3}", k) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row long")


def by_id(df):
    return {r[0]: r for r in df.collect()}


def test_base_score_and_likelihood(spark, docs):
    held_out = F.col("doc_id") % 3 == 0
    found = by_id(language_model.language_model_scores(docs, held_out, states=2, rounds=2))
    counts, texts = collections.Counter(), {r.doc_id: (r.text or "").encode().lower().split() + [None] for r in docs.collect()}
    for key, words in texts.items():
        counts.update(words if key % 3 else [])
    total = sum(counts.values()) + len(counts) + 1
    for key, words in texts.items():
        row = found[key]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), sum(counts.values()))
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / total) for w in words), rel_tol=1e-9)
        assert math.isfinite(row.score) and row.score < 0
    assert language_model.language_model_scores(docs.limit(0), held_out, rounds=1).count() == 0


def test_forward_recursion_is_exact():
    model = language_model.Hmm.start(np.ones(language_model.END + 1), 2)
    text = np.array([5, 6, 5, 9], dtype=np.uint16)
    state, expected = np.array([1.0, 0, 0]), 0.0
    for code in [*text, language_model.END]:
        state = (state @ model.moves) * model.emits[:, code]
        expected += math.log10(state.sum())
        state /= state.sum()
    grid, places = language_model._lanes([text, text[:0], text[:2]])
    first = np.zeros((3, len(grid)))
    first[0] = 1
    _, scales, _ = language_model._forward(model, grid.T, first, None)
    lane, begin = places[0]
    assert math.isclose(np.log10(scales[begin:begin + 5, lane]).sum(), expected, rel_tol=1e-5)


def test_expected_counts_do_not_depend_on_windows(monkeypatch):
    model = language_model.Hmm.start(np.ones(language_model.END + 1), 3)
    text = np.random.default_rng(4).integers(0, 50, 60).astype(np.uint16)
    batch = pa.RecordBatch.from_arrays([pa.array([text.tobytes()], pa.binary())], ["classes"])
    found = []
    for window in (256, 7):
        monkeypatch.setattr(language_model, "WINDOW", window)
        cells = next(language_model._expect(model)(iter([batch]))).to_pydict()
        found.append(np.bincount(cells["cell"], cells["expected"], 4 * (language_model.END + 5)))
    assert np.allclose(*found, atol=1e-3)


def test_toxic_sentences_are_learned_from_documents(spark):
    """Insults stand for toxic content here; the texts are invented."""
    rng = np.random.default_rng(1)
    word = lambda: f"w{rng.integers(4000)}"
    rows = []
    for k in range(400):
        sentences = [" ".join(word() for _ in range(8)) for _ in range(rng.integers(1, 9))]
        if k % 4 == 0:
            sentences[rng.integers(len(sentences))] = f"{word()} {['idiot', 'scum'][k // 4 % 2]} {word()}"
        rows.append((k, ". ".join(sentences) + ".", int(k % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(docs, docs.where("doc_id < 300"))
    found = by_id(toxicity.score_toxicity(docs, model))
    assert sum(found[k].predicted == toxic for k, _, toxic in rows if k >= 300) >= 97
    for k, text, toxic in rows[300:]:
        if toxic and found[k].sentences:
            place = found[k].sentences[0]
            assert re.search("idiot|scum", text[place.begin:place.end])
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "scum")], "doc_id long, text string")
    assert toxicity.score_toxicity(odd, model).count() == 3
    assert toxicity.train_toxicity(docs.limit(0), docs.limit(0)).chance < 0.5


@pytest.mark.parametrize("primes", [exact_dedup.PRIMES, (3, 2)])
def test_exact_groups_even_if_fingerprints_collide(docs, primes):
    found, groups = by_id(exact_dedup.exact_duplicates(docs, primes)), collections.defaultdict(list)
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    for key, text in rows:
        groups[text].append(key)
    for key, text in rows:
        assert tuple(found[key]) == (key, max(groups[text]), len(groups[text]), key == max(groups[text]), hashlib.sha256(text.encode()).hexdigest())


def test_fingerprints_combine():
    data = os.urandom(150_000)
    left, right = data[:70_001], data[70_001:]
    assert exact_dedup.combine(exact_dedup.fingerprint(left), exact_dedup.fingerprint(right), len(right)) == exact_dedup.fingerprint(data)


def test_mixture_meets_targets(spark):
    rows = [(k, "word " * (1 + k % 7), None if k % 10 == 0 else f"s{min(k % 10, 3)}") for k in range(3000)] + [(5000, None, "empty")]
    mixed = mixing.mixture(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    sources, taken, found = {r[0]: r[2] for r in rows}, collections.Counter(), by_id(mixed)
    for key, row in found.items():
        taken[sources[key]] += row.taken
        assert row.taken in (0, row.size, 2 * row.size)
    for key, row in found.items():
        assert abs(taken[sources[key]] - row.target) <= 7 and row.target <= 2 * row.source_size + 1e-6
    assert math.isclose(sum({sources[k]: r.target for k, r in found.items()}.values()), 1.5 * sum(r.size for r in found.values()))
    assert by_id(mixed) == found


def test_tokens_come_back(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = docs.union(spark.createDataFrame([(200, "a <|endoftext|> b<|endoftext|>", "s", 1)], docs.schema))
    token_output.write_tokens(docs, str(tmp_path / "t"), path)
    found, start, tokenizer = by_id(token_output.read_tokens(spark, str(tmp_path / "t"))), 0, Tokenizer.from_file(path)
    for row in sorted(docs.collect()):
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        assert (found[row.doc_id].start, found[row.doc_id].n_tokens, found[row.doc_id].ids) == (start, len(ids), ids)
        start += len(ids)


def test_packed_numbers():
    values = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], dtype=np.uint32)
    assert (token_output.unpack(*token_output.pack(values), len(values)) == values).all()


def test_contamination(spark):
    words = [f"w{k}" for k in range(40)]
    docs = spark.createDataFrame([(1, "x " + " ".join(words[:20]) + " y"), (2, " ".join(reversed(words[:20]))), (3, None), (None, "w1, TINY item")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words[:20])), (8, "tiny item"), (9, ""), (10, None)], "item_id long, text string")
    found = by_id(decontamination.contamination(decontamination.build_index(docs), items))
    assert [(r.n_words, r.n_hit, r.n_items, r.contaminated, r.near_items) for r in map(found.get, (1, 2, 3, None))] == [
        (22, 20, 1, True, ["7"]), (20, 0, 0, False, ["7"]), (0, 0, 0, False, []), (3, 2, 1, True, ["8"])]
    assert found[1].items_sha256 == hashlib.sha256(b"7").hexdigest()


def test_personal_data_by_rule(spark):
    """Addresses and numbers are made up."""
    texts = ["write a.b@c-d.example.org. or +1 (743) 555-3824", "é 10.0.0.255 and 10.0.0.256, 4111 1111 1111 1111", None, "", "1" * 5000, "a@b.c.@d.e"]
    found = by_id(private_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [tuple(found[k])[1:5] for k in range(6)] == [(1, 0, 0, 1), (0, 1, 1, 0), (0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0), (2, 0, 0, 0)]
    assert found[1].base_sha256 == hashlib.sha256(b"ip:2:12,card:29:48").hexdigest()


def test_personal_data_written_otherwise(spark):
    """Addresses and numbers are made up; a tenth is written in ways that no rule knows."""
    rng, rows = np.random.default_rng(2), []
    number = lambda n: "".join(map(str, rng.integers(1, 10, n)))
    for k in range(600):
        phone, harmless = f"1 ({number(3)}) {number(3)}-{number(4)}", [f"{number(3)}.999.{number(2)}.{number(2)}", f"2021-03-1{k % 10}", number(22)][k % 3]
        mail = f"jo{number(2)} (at) host{number(1)} (dot) org" if k % 10 == 0 else f"jo{number(2)}@host{number(1)}.org"
        rows.append((k, f"so call {'' if k % 10 == 0 else '+'}{phone} or write {mail} about {harmless} now"))
    found = by_id(private_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    for k, text in rows:
        spans = [text[int(b):int(e)] for _, b, e in (s.split(":") for s in found[k].spans.split(","))]
        assert len(spans) == 2 and "org" in spans[0] and ") " in spans[1]


def test_long_headers_come_back():
    made = warc.record(1, "http://a.example/" + "x" * 70_000, b"page", None, "2025-01-01T00:00:00Z")
    for data in (made, warc.member(made)):
        assert [r.get("page_id") for r in warc.records(data)] == [1]


def test_records_packed_together_come_back():
    """Made-up pages; one record is deliberately damaged."""
    made = [warc.record(k, "u", f"page {k}".encode(), None, "2025-01-01T00:00:00Z") for k in range(4)]
    assert [r["page_id"] for r in warc.records(warc.member(b"".join(made)))] == [0, 1, 2, 3]
    rows = list(warc.records(warc.member(made[0] + b"????" + made[1][4:] + made[2]) + warc.member(made[3])))
    assert [r.get("page_id") for r in rows] == [0, None, 2, 3] and rows[1]["problem"]


def test_archives_come_back_and_damage_is_skipped(spark, tmp_path):
    pages = [(3, "http://a.example/", "same"), (1, None, "same"), (2, "u v", None), (None, "x", "same"), (9, "y", "é" * 9000)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"))
    found = by_id(warc.read_archives(spark, str(tmp_path / "w")).where("problem is null").select("page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"))
    digest = base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    assert tuple(found[3]) == (3, "revisit", 1, 4, digest) and tuple(found[1]) == (1, "response", None, 4, digest)
    assert found[None].record_type == "response" and found[9].payload_bytes == 18000 and len(found) == 5

    made = [warc.record(k, "u", f"page {k}".encode(), None, "2025-01-01T00:00:00Z") for k in range(5)]  # deliberately damaged below
    for whole in (list(map(warc.member, made)), made):
        broken = whole[1][:60] + b"????" + whole[1][64:]
        rows = list(warc.records(whole[0] + broken + whole[2] + b"junk" + whole[3] + whole[4][:-30]))
        assert [r["page_id"] for r in rows if "page_id" in r][-2:] == [2, 3] and sum(r["length"] for r in rows) == sum(map(len, whole)) + 4 - 30
        assert any(r.get("problem") for r in rows)


def test_more_labelled_texts_never_remove_a_word(spark):
    counts = spark.range(1, 200).crossJoin(spark.range(0, 40).withColumnRenamed("id", "clean"))
    chosen = [{tuple(r) for r in counts.where(toxicity.significantly_toxic(F.col("id") * k, F.col("clean") * k, 0.7)).collect()} for k in (1, 2, 10)]
    assert (10, 0) in chosen[0] and chosen[0] < chosen[1] < chosen[2]


@pytest.mark.parametrize("qualities", [(0.05,), (1,), (1, 1, 1, 1, 0.05), (0.05, 0.05, 0.05, 1), (0.05, 0.3, 1)])
def test_no_bucket_holds_much_of_a_source(spark, qualities):
    quality = F.element_at(F.array(*map(F.lit, qualities)), (F.col("id") % len(qualities) + 1).cast("int"))
    keys = spark.range(200_000).select(F.lit(None).cast("string").alias("source"), (-F.log(F.rand(3)) / quality).alias("key")).cache()
    buckets = mixing.with_buckets(keys, keys.groupBy("source").agg(F.avg("key").alias("mean_key")))
    assert buckets.count() == 200_000 and buckets.groupBy("bucket").count().agg(F.max("count")).first()[0] < 2000
    keys.unpersist()


def test_crc_of_ids_is_that_of_zlib(spark):
    assert spark.range(3).select(F.crc32(F.col("id").cast("string"))).collect()[2][0] == zlib.crc32(b"2")


def test_pieces_encode_as_whole_texts_do():
    """Made-up texts with contractions, odd spaces, accents, digits and every Latin character as a word and beside one."""
    encoder = token_output.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["It's we'll, don't' x's'", "a <|endoftext|> b", "a  b", "a b ", " ", "", "x\ty z\n\nq r\u00a0s \u00a0t", "12ab ab12 a_b -a"]
    texts += [f"{chr(c)} {chr(c)}a a{chr(c)} {chr(c)}" for c in range(0x21, 0x260)]
    plain = [x.ids for x in Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):  # the second time from the pieces seen
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder(texts)] == plain
