"""Alignment of two tokenizers against a plain merge of byte offsets. All texts are made up."""

import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from kiln.llm import token_alignment
from kiln.llm.word_ids import ByteTokens, PieceTokens

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")]


def plain_alignments(texts):
    """Rows (n_a, n_b, n_groups, n_links, n_best, count_sum, groups) by comparing every pair of tokens."""
    a, b = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    a_bytes, b_bytes = ByteTokens(PATHS[0]).token_bytes(), PieceTokens(PATHS[1]).token_bytes()
    found = []
    for text in texts:
        ids = [a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        spelled = [b"".join(table[i] for i in side) for table, side in zip((a_bytes, b_bytes), ids)]
        if not text or spelled != [f" {text}".encode()] * 2:
            found.append(([], [], [], ""))
            continue
        ends = [np.cumsum([len(table[i]) for i in side]).tolist() for table, side in zip((a_bytes, b_bytes), ids)]
        spans = [list(zip([0, *e], e)) for e in ends]
        links = [(x, y) for x, (s, e) in zip(ids[0], spans[0]) for y, (t, f) in zip(ids[1], spans[1]) if max(s, t) < min(e, f)]
        groups, last = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids[k], ends[k]) if last < e <= cut) for k in (0, 1)))
            last = cut
        found.append((*ids, links, ";".join(groups)))
    counts = Counter(link for *_, links, _ in found for link in links)
    highest = {}
    for (_, y), n in counts.items():
        highest[y] = max(highest.get(y, 0), n)
    return [
        (len(x), len(y), groups.count(";") + 1 if groups else 0, len(links), sum(counts[k] == highest[k[1]] for k in links), sum(map(counts.get, links)), groups)
        for x, y, links, groups in found
    ]


def test_merge_in_pieces_of_any_size():
    rng = np.random.default_rng(1)
    for steps in (1, 2, 7, 64):
        for n, m in ((1, 1), (5, 40), (300, 200)):
            a, b = (np.r_[np.sort(rng.choice(999, k - 1, replace=False)) + 1, 1000] for k in (n, m))
            links, cuts = token_alignment.merge_ends(a, b, steps)
            spans = [list(zip([0, *e], e)) for e in (a.tolist(), b.tolist())]
            expected = [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if max(s, t) < min(e, f)]
            assert list(zip(*map(np.ndarray.tolist, links))) == expected
            both = sorted(set(a.tolist()) & set(b.tolist()))
            assert list(zip(*map(np.ndarray.tolist, cuts))) == [((a <= x).sum(), (b <= x).sum()) for x in both]


def test_equals_a_plain_alignment(spark, monkeypatch):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdeéñ漢🙂.,'-7", k=rng.randint(1, 9))) for _ in range(150)]
    texts = [None, "", " ", "a", " a", "a ", "a  b", "a\n b\t\tc", "<s> x</s> <|endoftext|>", "under▁score", "\x00 \x1c", "a b", "twice so", "twice so"]
    texts += [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(120)] + [" ".join(words * 2)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, block int").repartition(4)
    found = token_alignment.align_tokens(docs, *PATHS).orderBy("doc_id").collect()
    for row, text, expected in zip(found, texts, plain_alignments(texts), strict=True):
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum, row.groups) == expected, text


def test_empty_tables_and_texts_without_tokens(spark):
    none = spark.createDataFrame([], "doc_id string, text string")
    assert token_alignment.align_tokens(none, *PATHS).collect() == []
    blank = spark.createDataFrame([(None, None), (None, "")], "doc_id string, text string")
    assert [tuple(r) for r in token_alignment.align_tokens(blank, *PATHS).collect()] == [(None, 0, 0, 0, 0, 0, 0, "")] * 2
