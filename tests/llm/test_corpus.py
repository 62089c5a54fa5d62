"""Packing, sharding, models, leaks, secrets and the pipeline, over small made-up texts."""

import random
import re
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from conftest import data_dir
from corpus_rows import documents
from shoplens.llm import language_id, quality, queries
from shoplens.llm.decontamination import drop_leaks, find_leaks
from shoplens.llm.language_id import fit_models, train_language_models
from shoplens.llm.packing import default_tokenizer, pack_documents, piece_lengths
from shoplens.llm.quality import fit_quality, keep_good
from shoplens.llm.secret_scan import STRONG, find_secrets
from shoplens.llm.sharding import draw_hypergeometric, shuffle_into_shards


def test_piece_lengths():
    assert piece_lengths(5000) == [2048, 2048, 512, 256, 128, 8]
    assert piece_lengths(2048) == [2048] and piece_lengths(1) == [1]


def test_packing_keeps_every_token_once(spark, documents):
    texts = [None, "", "a  b \n\n c", "word " * 3000, "don't stop<|endoftext|> é　x\t ", "Zahl 12,5 %%% \x1c ok"]
    rows = pack_documents(documents(list(enumerate(texts)))).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for i, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist()
        assert all(r.length & (r.length - 1) == 0 and r.offset == 0 and r.doc_tokens == len(ids) for r in own)
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert pack_documents(documents([])).count() == 0


def test_shards_are_exact_and_uniform(spark, documents):
    docs = documents([(i % 90 or None, None if i % 7 else "t") for i in range(403)]).repartition(5)
    rows = shuffle_into_shards(docs, 4, block_rows=30).collect()
    sizes = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert sizes == [list(range(n)) for n in (101, 101, 101, 100)]
    assert shuffle_into_shards(documents([])).count() == 0
    assert shuffle_into_shards(documents([(1, "a")]), 8).collect()[0].slot == 0
    placed = shuffle_into_shards(spark.range(40_000).withColumnRenamed("id", "doc_id"), 4, block_rows=700).toPandas()
    means = placed.groupby("shard").doc_id.mean()
    assert abs(means - 20_000).max() < 6 * 40_000 / 12**0.5 / 100
    assert abs(np.corrcoef(placed.doc_id, placed.slot)[0, 1]) < 0.03


def test_large_hypergeometric_draws():
    rng = np.random.default_rng(1)
    draws = [draw_hypergeometric(3 * 10**9, 10**9, 40_000, rng) for _ in range(400)]
    assert np.mean(draws) == pytest.approx(30_000, abs=20) and np.std(draws) == pytest.approx(86.6, rel=0.15)


def test_languages(spark, documents):
    # Made-up sentences in two languages.
    english, german = "the house and the weather were with them that day ", "das haus und der wetterbericht sind nicht immer richtig "
    models = fit_models([english * 3, german * 3] * 6, ["en", "de"] * 6)
    found = models.predict(["the weather that day", "DAS WETTER IST NICHT RICHTIG", None, "", "123 !?", english * 5000])
    assert found.language.tolist() == ["en", "de", "und", "und", "und", "en"]
    assert found.score.between(0, 1).all() and not found.accepted[2:5].any()
    empty = train_language_models(documents([(1, "text")]))
    assert empty.predict(["text"]).language.tolist() == ["und"]


def test_language_model_probabilities_sum_to_one():
    models = fit_models(["abab abba baab"] * 5, ["x"] * 5)
    from shoplens.llm.characters import gram_hashes

    total = sum(np.exp(models.log_probs(gram_hashes(np.array([97, 98, 97, c]), 4), np.array([3]), 4)[0, 0]) for c in (97, 98, 32))
    unseen = np.exp(models.log_probs(gram_hashes(np.array([97, 98, 97, 122]), 4), np.array([3]), 4)[0, 0])
    assert total + unseen == pytest.approx(1, abs=1e-4)


def test_quality(spark, documents):
    good, bad = "a calm text about many things. ", "BUY!! NOW!! CHEAP!! "
    model = fit_quality([good * 3, bad * 3] * 40, [1, 0] * 40)
    scores = model.score([good, bad, None, "", good * 20_000])
    assert scores[0] > 0.5 > scores[1] and scores[2] == scores[3] and scores[4] > 0.5
    assert {r.doc_id for r in keep_good(documents([(1, good), (2, bad), (None, good)]), model, 0.5).collect()} == {1, None}
    assert fit_quality([], []).score(["x"])[0] == 0.5


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").toPandas().set_index("doc_id")
    found = queries.document_languages(spark, folder).toPandas().set_index("doc_id")
    aside = found[found.held_out]
    assert (aside.lang_pred == docs.lang[aside.index]).mean() > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet").toPandas().set_index("doc_id").quality
    scored = queries.document_quality(spark, folder).toPandas().set_index("doc_id")
    aside = scored[scored.held_out & scored.index.isin(labels.index)]
    assert (aside.predicted == labels[aside.index]).mean() > 0.95


ITEM = "Which of the seven rivers in the northern valley carries water during the driest summer months?"


def test_leaks(spark, documents):
    changed = ITEM.replace("seven", "nine").replace("driest", "hottest").upper()
    docs = documents([(1, f"Intro text. {ITEM} More."), (2, changed), (3, " ".join(ITEM.split()[:9])), (4, None), (5, ""), (None, ITEM)])
    bench = spark.createDataFrame([(10, ITEM), (11, "too short"), (12, None), (10, ITEM)], "item_id long, text string")
    found = {r.doc_id: (r.item_id, round(r.overlap, 3)) for r in find_leaks(docs, bench).collect()}
    assert found == {1: (10, 1.0), 2: (10, 0.875), None: (10, 1.0)}
    kept = drop_leaks(docs, bench)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5]
    assert drop_leaks(docs, bench.limit(0)).count() == 6


def test_long_benchmark_items(spark, documents):
    item = " ".join(f"word{i}" for i in range(5_000))
    docs = documents([(1, f"before {item} after"), (2, " ".join(item.split()[:3_000])), (3, "something else entirely, with more than seven words in it")])
    bench = spark.createDataFrame([(10, item), (11, ITEM)], "item_id long, text string")
    assert [tuple(r) for r in find_leaks(docs, bench).collect()] == [(1, 10, 1.0)]


def test_leaks_of_items_of_any_length(spark, documents):
    draw, vocabulary = random.Random(8), [f"w{i}" for i in range(30)]
    items = {length: [draw.choice(vocabulary) for _ in range(length)] for length in range(1, 19)}
    texts = []
    for length, words in items.items():
        for changes in range(length // 5 + 2):
            spots = draw.sample(range(length), min(changes, length))
            texts.append([*draw.choices(vocabulary, k=5), *["other" if i in spots else w for i, w in enumerate(words)], *draw.choices(vocabulary, k=5)])

    def overlap(text, item):
        places = range(1 - len(item), len(text))
        return max(sum(0 <= at + i < len(text) and text[at + i] == w for i, w in enumerate(item)) for at in places) / len(item)

    expected = {(d, n): overlap(text, item) for d, text in enumerate(texts) for n, item in items.items()}
    bench = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.overlap for r in find_leaks(documents([(d, " ".join(t)) for d, t in enumerate(texts)]), bench).collect()}
    assert found == pytest.approx({pair: share for pair, share in expected.items() if share >= 0.8})


def test_leaks_in_scripts_without_spaces(spark, documents):
    item = "北方山谷的七條河流中哪一條在最乾燥的夏季仍有水"
    docs = documents([(1, f"前言{item}後記"), (2, item.replace("七", "九")), (3, "完全不同的一段文字沒有任何相同的內容在這裡面")])
    found = find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == [1, 2]


def test_training_reads_copies_once(spark, monkeypatch):
    rows = [("the same text", "en", 1)] * 500 + [(f"text number {i}", "en", i % 2) for i in range(20)]
    labelled = spark.createDataFrame(rows, "text string, lang string, quality int")
    read = {}
    monkeypatch.setattr(quality, "fit_quality", lambda texts, labels: read.update(quality=texts))
    monkeypatch.setattr(language_id, "fit_models", lambda texts, languages: read.update(languages=texts))
    quality.train_quality_model(labelled)
    language_id.train_language_models(labelled)
    assert len(read["quality"]) == len(read["languages"]) == 21


def test_copies_do_not_crowd_out_training_texts(spark, monkeypatch):
    rows = [("the same text", "en", 1)] * 6000 + [(f"text number {i}", "en", i % 2) for i in range(700)]
    labelled = spark.createDataFrame(rows, "text string, lang string, quality int")
    read = {}
    monkeypatch.setattr(quality, "fit_quality", lambda texts, labels: read.update(quality=texts))
    monkeypatch.setattr(language_id, "fit_models", lambda texts, languages: read.update(languages=texts))
    quality.train_quality_model(labelled, 600)
    language_id.train_language_models(labelled, 600)
    assert 540 < len(read["quality"]) < 660 and 540 < len(read["languages"]) < 660


def test_secrets(spark, documents):
    # Made-up credentials.
    loose = "Xk29fLmQ8vTz41bNcRw7YpUe"
    texts = [
        None,
        "é API_KEY: 'abcdefgh1' password=short",
        f"see {loose} here",
        f"user = maria\nkey {loose} at https://db.example.org/x",
        "AKIAABCDEFGHIJKL " + "0" * 32 + " AKIASHORT token=secret: abcdefghijk",
        f"user = maria {'word ' * 200} {loose}",
    ]
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in find_secrets(documents(list(enumerate(texts)))).collect()}
    assert found[0] == [] and found[2] == [] and found[5] == []
    assert found[1] == [("assign", "API_KEY: 'abcdefgh1")]
    assert found[3] == [("identifier", "user = maria"), ("random", loose), ("endpoint", "https://db.example.org/x")]
    assert found[4] == [("access", "AKIAABCDEFGHIJKL"), ("hex", "0" * 32)]


def slow_secrets(text):
    """Plain finds of a text, as (start, kind, end)."""
    patterns = [
        ("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        ("access", r"AKIA[A-Z0-9]+", 0, 16),
        ("hex", r"[0-9a-f]+", 0, 32),
    ]
    found = [(m.start(), i, m.end()) for i, (_, pattern, group, least) in enumerate(patterns) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [(start, patterns[i][0], end) for start, i, end in sorted(found)]


def test_plain_secrets_match_a_direct_search(spark, documents):
    # Made-up fragments of credentials, joined at random.
    draw = random.Random(2)
    pieces = ["token", "API_KEY", "passwd", "=", ": ", '"', "'", " ", "\n", "abcdef", "0123456789abcdef", "AKIA", "QWERTY12", "é😀", "secret=", "."]
    texts = ["".join(draw.choices(pieces, k=draw.randint(1, 40))) for _ in range(400)]
    for r in find_secrets(documents(list(enumerate(texts)))).collect():
        assert [(s.start, s.kind, s.end) for s in r.spans if s.kind in STRONG] == slow_secrets(texts[r.doc_id])


def test_secrets_of_very_long_texts_take_linear_time(spark, documents):
    # Made-up texts of about a megabyte each: minified code, one endless word, and many addresses.
    texts = ["a1." * 350_000, "z" * 1_000_000, "x://y " * 60_000, "user " * 200_000, ""]
    began = time.monotonic()
    found = {r.doc_id: len(r.spans) for r in find_secrets(documents(list(enumerate(texts)))).collect()}
    assert found == dict.fromkeys(range(5), 0) and time.monotonic() - began < 60


def test_pipeline_on_odd_rows(spark, tmp_path, documents):
    folder = str(tmp_path)
    documents([(1, f"A text. {ITEM}"), (2, "Fine words\nhere"), (2, "Fine words\nhere"), (None, None), (3, "other")]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, None, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} >= {2, 3}
    assert 1 not in {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
