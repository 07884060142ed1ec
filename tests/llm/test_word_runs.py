"""Runs of repeated words against a plain search by period. All texts are made up."""

import random

from kiln.llm.word_runs import collapse_runs


def plain_runs(words, min_length):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(min_length, 2 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def invented(rng):
    letters = "abcdefghij"[: rng.choice([1, 2, 3, 10])]
    words = rng.choices(letters, k=rng.randrange(40))
    part = words[: rng.randrange(1, 40)]
    return words[: rng.randrange(40)] + (part * 30)[: rng.randrange(90)] + words[: rng.randrange(40)]


def test_equals_a_plain_search(spark):
    rng = random.Random(4)
    for min_length in (12, 3):
        texts = dict(enumerate([None, "", " \n", "a", "b " * 11, "b " * 12, *(" ".join(invented(rng)) for _ in range(700))]))
        rows = [(i, t, "x") for i, t in texts.items()]
        docs = spark.createDataFrame([*rows, (3, "c\td\n" * 9, "same id")], "doc_id bigint, text string, runs string")
        found = collapse_runs(docs, min_length).collect()
        assert len(found) == len(rows) + 1
        for row in found:
            text = texts[row.doc_id] if row.doc_id != 3 or row.collapsed == "a" else "c d " * 9
            words = (text or "").split()
            expected = plain_runs(words, min_length)
            assert [tuple(r) for r in row.runs] == expected, text
            dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
            assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_long_text_and_unusual_spaces(spark):
    rng = random.Random(5)
    start = [str(rng.random()) for _ in range(30_000)]
    texts = [" ".join(start + start[:20_000]), " ".join(start + start), " ".join(["la"] * 30_000), "x y z " * 12]
    found = collapse_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [[tuple(r) for r in row.runs] for row in found] == [[], [(0, 60_000, 30_000)], [(0, 30_000, 1)], [(0, 12, 1)]]
    assert found[1].collapsed == " ".join(start) and found[2].collapsed == "la"


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id string, text string")).collect() == []
