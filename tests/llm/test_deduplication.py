"""Operators that remove or group repeated content, over small made-up texts."""

import hashlib
import os
import random
import re
import time

import numpy as np
import xxhash
from corpus_rows import documents
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.exact_dedup import current_digests, exact_duplicates, start_digest_state
from shoplens.llm.line_runs import drop_repeated_lines, repeated_runs
from shoplens.llm.sentence_spans import drop_repeated_passages
from shoplens.llm.simhash import fingerprint_of, keep_first, linked_fingerprints, near_duplicates

ODD = [(None, None), (None, ""), (1, " \n\t"), (1, " \n\t"), (2, "é" * 50_000), (3, "a b"), (3, "c d")]


def slow_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_fingerprints_match_their_definition():
    for text in ("", "One", "one two", "A b C d É\tf g", "x y z " * 40):
        assert fingerprint_of(text.encode()) % 2**64 == slow_fingerprint(text)


def slow_components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_all_links_are_found_in_small_and_split_leaves(spark):
    rng = random.Random(5)
    near = [rng.getrandbits(64) for _ in range(60)]
    near += [f ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for f in near for _ in range(4)]
    fps = sorted({f - 2**64 if f >> 63 else f for f in near} | {0, -1, 7})
    bits = np.array(fps, np.int64).view(np.uint64)
    linked = [(fps[i], fps[j]) for i in range(len(fps)) for j in range(i) if np.bitwise_count(bits[i] ^ bits[j]) <= 3]
    want = slow_components(fps, linked)
    table = spark.createDataFrame([(f,) for f in fps], "fp long")
    for leaf_rows in (2000, 2):
        got = {r.node: r.component for r in connected_components(linked_fingerprints(table, 3, leaf_rows)).collect()}
        assert {f: got.get(f, f) for f in fps} == want


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(chain).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100} | {k: v for k, v in got.items() if k in (0, 100) and k == v}


def test_near_duplicates_of_odd_rows(spark, documents):
    rows = near_duplicates(documents(ODD)).collect()
    assert len(rows) == len(ODD)
    blank = [r for r in rows if not (r.text or "").strip()]
    assert {r.component_id for r in blank} == {1} and sum(r.is_first for r in blank) == 1
    kept = keep_first(documents(ODD))
    assert kept.columns == documents(ODD).columns and kept.count() == 4
    assert near_duplicates(documents([])).count() == 0


def write(docs, path):
    docs.coalesce(1).write.mode("append").parquet(path)
    return path


def test_exact_duplicates(spark, documents, tmp_path):
    texts = ["a  b", "a b", "a\n\tb", None, "", "c", "a b "]
    rows = [(9 - i, t) for i, t in enumerate(texts)] + [(None, "c"), (4, "c")]
    got = exact_duplicates(spark, write(documents(rows), str(tmp_path / "docs"))).collect()
    found = sorted((r.doc_id is None, r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in got)
    assert found == [
        (False, 3, 3, 1, True), (False, 4, 4, 3, False), (False, 4, 4, 3, True), (False, 5, 5, 2, True), (False, 6, 5, 2, False),
        (False, 7, 7, 3, True), (False, 8, 7, 3, False), (False, 9, 7, 3, False), (True, 0, 4, 3, False),
    ]
    assert {r.text_sha256 for r in got if r.keep_id == 7} == {hashlib.sha256(b"a b").hexdigest()}


def test_texts_are_compared_when_digests_collide(spark, documents, tmp_path):
    source = write(documents([(1, "x"), (2, "y"), (3, "x"), (4, "y"), (5, "z")]), str(tmp_path / "docs"))
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_duplicates(spark, source, digest=lambda text: F.lit("same").cast("binary")).collect()}
    assert got == {1: (1, 2), 2: (2, 2), 3: (1, 2), 4: (2, 2), 5: (5, 1)}


def test_state_outlives_the_stream(spark, documents, tmp_path):
    source, target, checkpoint = (str(tmp_path / x) for x in ("docs", "state", "checkpoint"))
    for batch in ([(5, "x"), (6, "y")], [(2, "x")]):
        before = set(os.listdir(source)) if os.path.exists(source) else set()
        write(documents(batch), source)
        if before:
            # Files that are moved in keep their old modification time.
            for name in set(os.listdir(source)) - before:
                os.utime(os.path.join(source, name), (time.time() - 40 * 86_400,) * 2)
        start_digest_state(spark, source, target, checkpoint).awaitTermination()
    assert sorted((r["first"].id, r.documents) for r in current_digests(spark, target).collect()) == [(2, 2), (6, 1)]


def texts_of(df, count):
    return {r.doc_id: (r.text, r[count]) for r in df.collect()}


def test_repeated_lines(spark, documents):
    run = "one line\nanother line\na third"
    docs = documents([(1, f"start\n{run}\nend"), (2, f"{run}\n\nown end"), (3, "start\nother"), (4, run), (5, None), (6, "")]).coalesce(1)
    got = texts_of(drop_repeated_lines(docs), "removed_lines")
    assert got == {1: (f"start\n{run}\nend", 0), 2: ("\nown end", 3), 3: ("start\nother", 0), 4: ("", 3), 5: (None, 0), 6: ("", 0)}
    assert drop_repeated_lines(documents([])).count() == 0


def test_long_lines_that_repeat_alone(spark, documents):
    # Made-up paragraphs of 50 and 49 words, and one without spaces.
    long, short, unspaced = " ".join(f"w{i}" for i in range(50)), " ".join(f"w{i}" for i in range(49)), "天地玄黄宇宙洪荒" * 13
    docs = documents([(i, f"a{i}\n{long}\nb{i}\n{short}\nc{i}\n{unspaced}\nd{i}") for i in range(3)]).coalesce(1)
    got = texts_of(drop_repeated_lines(docs), "removed_lines")
    assert got == {0: (f"a0\n{long}\nb0\n{short}\nc0\n{unspaced}\nd0", 0)} | {i: (f"a{i}\nb{i}\n{short}\nc{i}\nd{i}", 2) for i in (1, 2)}


def test_repeated_runs_cover_what_a_direct_search_finds(spark):
    rng = random.Random(3)
    docs = [[rng.choice("abc") for _ in range(rng.randint(0, 12))] for _ in range(25)]
    rows = spark.createDataFrame([(i, "\n".join(d)) for i, d in enumerate(docs)], "row long, text string")
    got = {(r.row, r.start + i) for r in repeated_runs(rows, "row").filter("lines >= 2").collect() for i in range(r.lines)}
    seen, want = set(), set()
    for n, d in enumerate(docs):
        for i in range(len(d) - 1):
            want |= {(n, i), (n, i + 1)} if (d[i], d[i + 1]) in seen else set()
            seen.add((d[i], d[i + 1]))
    assert got == want


def test_repeated_passages(spark, documents):
    shared = "It rains today. We stay at home! Who wants tea? "
    docs = documents([(1, f"Hello. {shared}Bye."), (2, f"Other start. {shared}Other end."), (3, "It rains today. We go out."), (4, None), (5, shared * 2)])
    got = texts_of(drop_repeated_passages(docs.coalesce(1), words=8), "removed_sentences")
    assert got == {1: (f"Hello. {shared}Bye.", 0), 2: ("Other start. Other end.", 3), 3: ("It rains today. We go out.", 0), 4: (None, 0), 5: ("", 6)}
    assert drop_repeated_passages(documents(ODD)).count() == len(ODD)


def slow_passages(texts, words):
    """What is left of each text, by comparing runs of sentences one by one."""
    cut = [re.findall(r"[^.!?\n。]*[.!?\n。]+\s*|[^.!?\n。]+", text) for text in texts]
    size = lambda s: -(-len(s) // 2) if "。" in s else len(s.split())
    first, covered = {}, [set() for _ in texts]
    for d, sentences in enumerate(cut):
        for start in range(len(sentences)):
            end = start
            while end < len(sentences) and sum(size(s.strip()) for s in sentences[start:end]) < words:
                end += 1
            if sum(size(s.strip()) for s in sentences[start:end]) >= words:
                if first.setdefault(tuple(s.strip() for s in sentences[start:end]), d) != d:
                    covered[d] |= set(range(start, end))
    return ["".join(s for i, s in enumerate(own) if i not in gone) for own, gone in zip(cut, covered)]


def test_repeated_passages_of_any_number_of_sentences(spark, documents):
    draw = random.Random(6)
    invented = lambda n: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))
    passages = [invented(60) + ". ", "".join(invented(9) + "! " for _ in range(7)), "".join(invented(1) + ". " for _ in range(55)), "".join("短句子測試文字內容" * 4 + f"{i}。" for i in range(4))]
    common = ["In the U.S.A. it rains. ", "Yes. No. ", "See above.\n"]
    texts = ["".join(draw.choice([draw.choice(passages), draw.choice(common), invented(12) + ". "]) for _ in range(8)) for _ in range(60)]
    found = texts_of(drop_repeated_passages(documents(list(enumerate(texts))).coalesce(1)), "removed_sentences")
    expected = slow_passages(texts, 25)
    assert [found[i][0] for i in range(60)] == expected
    assert sum(a != b for a, b in zip(texts, expected)) > 20 and "".join(expected).count("U.S.A.") > 20
