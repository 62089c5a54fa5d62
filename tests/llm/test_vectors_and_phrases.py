"""Whitening, phrase fingerprints and conversation repair, against NumPy and brute force."""

import random
import re

import numpy as np
import pytest
from corpus_rows import documents

from shoplens.llm.conversation_repair import ASSISTANT, START, cheapest_edits, conversation_edits, repaired_turns
from shoplens.llm.phrases import fingerprints, likeness, phrase_ends, phrase_fingerprint
from shoplens.llm.whitening import fit_whitening, identity_error, usable_vectors, whitened

VECTORS = "id long, embedding array<double>, label int"


def test_whitening_equals_eigenvectors(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12)) + 1e6
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [], 1), (902, [None] * 12, 1), (903, [float("nan")] * 12, 1), (904, [float("inf")] * 12, 1), (905, [1.0], None)]
    vectors = usable_vectors(spark.createDataFrame(rows + odd, VECTORS))
    model = fit_whitening(vectors, components=5)
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    assert model.count == 300 and model.variances == pytest.approx(values[::-1][:5], rel=1e-9)
    assert model.total_variance == pytest.approx(values.sum(), rel=1e-9)
    found = np.array([r[0] for r in vectors.orderBy("id").select(whitened(vectors, model)).collect()])
    assert np.abs(found) == pytest.approx(np.abs(centred @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])), abs=1e-6)
    assert identity_error(vectors, model) < 1e-8


def test_whitening_of_flat_and_missing_vectors(spark):
    plane = [(i, [float(i), float(i % 3), 4.0], None) for i in range(30)]
    assert len(fit_whitening(spark.createDataFrame(plane, VECTORS)).variances) == 2
    copies = fit_whitening(spark.createDataFrame([(1, [1.0, 2.0], None)] * 3, VECTORS))
    assert copies.count == 3 and len(copies.variances) == 0
    empty = spark.createDataFrame([], VECTORS)
    assert fit_whitening(empty).count == 0 and usable_vectors(empty).count() == 0


def test_phrases():
    text = "abababcabcabcd"
    ends = [0, *[e + 1 for e in phrase_ends(text)]]
    assert [text[a:b] for a, b in zip(ends, ends[1:])] == ["a", "b", "ab", "abc", "abca", "bc", "d"]
    assert phrase_ends("aaaa", dictionary_phrases=1) == [0, 1, 2, 3]
    long = "x y" * 600_000
    assert fingerprints([long, "a", long]).to_pylist()[0] == fingerprints([long]).to_pylist()[0]


def test_likeness_estimates_the_shared_phrases(spark, documents):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(900)]
    base = " ".join(draw.choices(words, k=400))
    texts = [base, base[: len(base) * 2 // 3] + " ".join(draw.choices(words, k=130)), base[::-1], None, "", "ab", "é" * 50_000]

    def phrases(text):
        ends = [0, *[e + 1 for e in phrase_ends(text or "")]]
        return {text[a:b] for a, b in zip(ends, ends[1:])}

    docs = documents(list(enumerate(texts))).select("doc_id", phrase_fingerprint("text").alias("f"))
    pairs = docs.alias("a").crossJoin(docs.alias("b")).select("a.doc_id", "b.doc_id", likeness("a.f", "b.f")).collect()
    for a, b, found in pairs:
        both, either = phrases(texts[a]) & phrases(texts[b]), phrases(texts[a]) | phrases(texts[b])
        exact = len(both) / len(either) if either else 1.0
        assert found == pytest.approx(exact, abs=0.2 if len(either) > 64 else 1e-9), (a, b)


def slow_edits(symbols):
    """Cheapest edits of a few turns by trying all."""
    best = (3 * len(symbols), "D" * len(symbols))

    def go(i, roles, cost, edits):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, edits))
        for role in "ua":
            go(i, roles + role, cost + 2, edits + "I")
        if i < len(symbols):
            go(i + 1, roles, cost + 3, edits + "D")
            if symbols[i] != "x":
                cut = symbols[i].isupper()
                go(i + 1, roles + symbols[i].lower(), cost + cut, edits + "K")
                for role in "ua":
                    go(i + 1, roles + role, cost + 2 + cut, edits + "R")

    go(0, "", 0, "")
    return best


def test_edits_are_the_cheapest():
    draw = random.Random(3)
    for _ in range(150):
        symbols = "".join(draw.choices("suuaaaxoSUA", k=draw.randrange(5)))
        edits, _, cost = cheapest_edits(symbols)
        assert (cost, edits) == slow_edits(symbols), symbols
    edits, state, cost = cheapest_edits("u" * 1_000_001 + "a")
    assert state == ASSISTANT and cost == 1_000_000 and cheapest_edits("", state=START) == ("", START, 0)


# Made-up chat turns.
TURNS = [
    (1, 0, "user", "Hello."), (1, 1, "assistant", "Good day!"), (1, 2, "assistant", "Good day!"), (1, 4, "user", "And then?"),
    (2, None, "assistant", " \t"), (3, 1, "user", None), (None, 1, "tool", "Fine?"), (None, 2, "assistant", "Cut off he"),
]
COLUMNS = "conv_id long, turn long, role string, text string"


def test_conversations(spark):
    turns = spark.createDataFrame(TURNS, COLUMNS)
    edits = conversation_edits(turns)
    assert {tuple(r) for r in edits.collect()} == {
        (1, 1, 0, 1, 0, 1, 5, "KKDKI"), (2, 0, 1, 0, 0, 0, 3, "D"), (3, 0, 1, 0, 0, 0, 3, "D"), (None, 0, 0, 0, 1, 1, 3, "RK"),
    }
    assert sorted(map(tuple, repaired_turns(turns, edits).filter("conv_id = 1").collect())) == [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Good day!"), (1, 2, "user", "And then?"), (1, 3, "assistant", ""),
    ]
    assert [r.role for r in repaired_turns(turns, edits).filter("conv_id is null").orderBy("position").collect()] == ["user", "assistant"]
    assert conversation_edits(turns.limit(0)).count() == 0


def test_one_conversation_over_many_partitions(spark):
    draw = random.Random(8)
    rows = [(7, i, draw.choice(["user", "assistant", "assistant", "system"]), f"Text {draw.randrange(150)}" + draw.choice([".", ""])) for i in range(400)]
    settings = {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    found = conversation_edits(spark.createDataFrame(rows, COLUMNS)).collect()
    for name, value in before.items():
        spark.conf.set(name, value)
    seen, symbols = set(), ""
    for _, _, role, text in rows:
        symbols += "x" if (role, text) in seen else role[0] if text[-1] == "." else role[0].upper()
        seen.add((role, text))
    edits, _, cost = cheapest_edits(symbols)
    assert [(r.audit, r.cost) for r in found] == [(edits, cost)]
    assert found[0].illegal == sum(a[2][0] + b[2][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
