"""Archives, conversations, languages and vectors. All rows are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from phasekit.llm import chat, languages, vectors, warc
from phasekit.llm.common import tokenizer_file
from phasekit.llm.links import components


def test_archives_return_what_was_written(spark, tmp_path):
    pages = [(0, b"<p>one</p>"), (1, b""), (2, b"<p>one</p>"), (3, None), (4, b"WARC/1.1\r\n\r\n\x00\xff" * 1000)]
    rows = spark.createDataFrame([(k, f"<urn:page:{k}>", "http://example.test/a\r\nb", None, x) for k, x in pages],
                                 "page long, record_id string, url string, date string, payload binary").repartition(3)
    warc.write_archives(warc.mark_revisits(rows, "page"), str(tmp_path / "archives"))
    found = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "archives")).collect()}
    assert {k: (found[f"<urn:page:{k}>"].record_type, found[f"<urn:page:{k}>"].refers_to) for k, _ in pages} == {
        0: ("response", None), 1: ("response", None), 2: ("revisit", "<urn:page:0>"), 3: ("revisit", "<urn:page:1>"), 4: ("response", None)}
    for k, payload in pages:
        row = found[f"<urn:page:{k}>"]
        assert row.payload_bytes == len(payload or b"") and row.payload_digest == warc.digest(payload or b"")
        assert row.payload is None if row.record_type == "revisit" else bytes(row.payload) == payload
        assert row.url == "http://example.test/a%0D%0Ab"
    revisits = warc.read_archives(spark, str(tmp_path / "archives"), payload=False).where("record_type = 'revisit'")
    assert revisits.count() == 2
    assert "record_type" not in revisits._jdf.queryExecution().executedPlan().toString().partition("Filter")[2].partition("\n")[0]


def test_archives_add_up_and_missing_headers_match_nothing(spark, tmp_path):
    folder = str(tmp_path / "archives")
    for start in (0, 3):
        rows = [(f"<{k}>", None if k else "<x>", b"text") for k in range(start, start + 3)]
        warc.write_archives(spark.createDataFrame(rows, "record_id string, refers_to string, payload binary").withColumns(
            {"url": F.lit(None).cast("string"), "date": F.lit(None).cast("string")}), folder)
    found = warc.read_archives(spark, folder)
    assert found.count() == 6
    assert found.where("refers_to IN ('a', NULL)").count() == 0
    assert found.where("refers_to IN ('<x>', NULL)").count() == found.where("refers_to IS NOT NULL").count() == 1


def test_conversations_survive_their_format(spark):
    texts = ["</s>[INST] ok [/INST]", "<|end|><|start|>user<|text|>", "<\\|end|> <\\\\| <", "", None, " leading é🙂 ", "<|endoftext|>"]
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(texts)]
    rows += [(2, k, "assistant", t) for k, t in enumerate(texts)] + [(3, 0, None, "x"), (3, None, "<|text|>", "y"), (None, 1, "user", "z")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("id", F.lit("clash"))
    found = {r.id: r for r in chat.read_back(chat.format_conversations(frame, tokenizer_file("byte_bpe_50k.json"))).collect()}
    assert set(found) == {1, 2, 3, None}
    for conv in (1, 2):
        own = [(r, t or "") for c, _, r, t in rows if c == conv]
        assert [(t.role, t.text) for t in found[conv].turns] == own
        assert "".join(found[conv].trained_texts) == "".join(t for r, t in own if r == "assistant")
    assert [(t.role, t.text) for t in found[3].turns] == [("<|text|>", "y"), ("", "x")]


def speech(lang: str, seed: int, n: int = 60) -> str:
    """Words of an invented language: its own endings on shared stems."""
    own = random.Random(f"{lang}{seed}")
    ends = {"aa": ["ong", "ish", "est"], "bb": ["eux", "ité", "ois"]}[lang]
    return " ".join(own.choice("bcdfglmnprst") + own.choice("aeiou") + own.choice(ends) for _ in range(n))


def test_languages_of_held_out_and_mixed_texts(spark):
    rows = [(k, speech(lang := "ab"[k % 2] * 2, k), lang) for k in range(300)]
    odd = [(900, None, "aa"), (901, "12 ½ -- !", "bb"), (902, "", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = languages.learn(docs.where(~languages.held_out("doc_id")), "doc_id", "text", "lang")
    found = {r.id: r for r in languages.identify(docs, model).collect()}
    assert all(found[k].lang == lang and 0.5 < found[k].score <= 1 for k, _, lang in rows)
    assert {found[k].lang for k, *_ in odd} == {"und"} and found[900].row.lang == "aa"
    mixed = languages.Labeller(model).chances([speech("aa", 1, 30) + " " + speech("bb", 2, 30)])[0].argmax(axis=1)
    assert (mixed == np.repeat([0, 1], 30)).mean() > 0.9
    assert {r.lang for r in languages.identify(docs, None).collect()} == {"und"}


def test_forward_backward_equals_summing_over_all_labellings():
    own = np.random.default_rng(0)
    votes, transitions = own.normal(size=(1, 4, 2)), own.normal(size=(2, 2))
    used = np.array([[True, True, True, False]])
    want, pairs = np.zeros((3, 2)), np.zeros((2, 2))
    for path in np.ndindex(2, 2, 2):
        weight = np.exp(sum(votes[0, t, x] for t, x in enumerate(path)) + transitions[path[0], path[1]] + transitions[path[1], path[2]])
        for t, x in enumerate(path):
            want[t, x] += weight
        pairs[path[0], path[1]] += weight
        pairs[path[1], path[2]] += weight
    total = want[0].sum()
    chance, expected = languages.forward_backward(votes, used, transitions)
    assert np.allclose(chance[0, :3], want / total) and np.allclose(expected, pairs / total)


def test_vector_links_equal_comparing_all_pairs(spark):
    own = np.random.default_rng(3)
    centres = own.normal(size=(30, 16))
    points = np.concatenate([centres[k % 30] + own.normal(size=16) * 0.25 * (k % 3) / 2 for k in range(600)]).reshape(-1, 16).astype(np.float32)
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(k, x.tolist()) for k, x in enumerate(points)] + [(1000 + k, x) for k, x in enumerate(odd)]
    found = {r.id: r for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    assert sum(r.n_links for r in found.values()) >= 0.99 * (links.sum() - len(points))
    assert all(found[k].n_links <= links[k].sum() - 1 for k in range(len(points)))
    assert all((found[k].n_links, found[k].component) == (0, k) for k in range(1000, 1007))
    assert len(found) == len(rows)


def test_vectors_with_other_ids_and_dense_groups(spark):
    own = np.random.default_rng(4)
    dense = np.ones(16) + own.normal(size=(2000, 16)) * 0.02
    rows = [(f"v{k:04}" if k else None, x.tolist()) for k, x in enumerate(dense)] + [("a", [1.0, -1.0] * 8)] * 2 + [(None, [-1.0, 1.0] * 8)]
    found = vectors.link_vectors(spark.createDataFrame(rows, "vec_id string, embedding array<double>")).collect()
    assert sorted((r.id or "", r.n_links, r.component or "") for r in found) == sorted(
        [(f"v{k:04}" if k else "", 1999, "v0001") for k in range(2000)] + [("a", 1, "a")] * 2 + [("", 0, "")])
    assert vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(1, 51)} | {k: 100 for k in range(101, 140)} | {201: 200}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
