"""Files of token ids: every id comes back, whatever the texts hold. All texts are made up."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kiln.llm import token_files
from kiln.llm.word_ids import ByteTokens, WordIds

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = [
    None, "", " ", "a", " a", "a ", "a  b", "a   b", "a \n b", "a\n b", "a\n  b", "a\t\tb \n", "x\n\n\n y", "it's 12.5% Été là",
    "a<|endoftext|> b", "<|endoftext|>", "tab\x1cfile\x1f sep", "  line 　 wide", "日本語 テスト", "🙂 👩‍👩‍👧 ok", "!! ?? ##a", "don't 'LL",
]


@pytest.mark.parametrize("bits", [1, 8])
def test_planes_round_trip(bits):
    rng = np.random.default_rng(1)
    for n in (1, 7, 8, 1000):
        ids = rng.integers(0, 1 << 32, n, dtype=np.uint32)
        planes = token_files.to_planes(ids, bits)
        assert len(planes) == 32 // bits
        assert (token_files.from_planes(planes, n, bits) == ids).all()
    assert token_files.to_planes(np.array([1, 2, 3], "<u4"), 8)[0] == b"\1\2\3"


def test_word_by_word_ids_equal_those_of_whole_texts():
    rng = random.Random(2)
    signs = ["a", "b", "é", "7", ".", "'", "s", " ", " ", " ", "\n", "\t", " ", "\x1d", "▁", "漢"]
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choices(signs, k=rng.randrange(12))) for _ in range(3000)]
    plain = Tokenizer.from_file(PATH)
    for special in (True, False):
        plain.encode_special_tokens = not special
        tokens = ByteTokens(PATH, special)
        found = token_files.text_ids(texts, WordIds(tokens.encode_words), tokens)
        for text, ids in zip(texts, found, strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("bits", [1, 8])
def test_documents_come_back_from_their_files(spark, tmp_path, bits):
    rng = random.Random(3)
    long = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60_000))  # more than one block of ids
    texts = [*ODD_TEXTS, long, "twice", "twice"]
    rows = [(i * 7 % 31, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (5, "same id", "x"), (5, "same id", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string").repartition(5)
    token_files.write_token_files(docs, str(tmp_path / "out"), PATH, bits=bits)
    plain, start = Tokenizer.from_file(PATH), 0
    found = token_files.read_token_files(spark, str(tmp_path / "out")).orderBy("start").collect()
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    assert len(found) == len(expected)
    for got, (doc_id, text, _) in zip(found, expected, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (got.doc_id, got.start, got.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(got.ids, "<u4").tolist() == ids
        start += len(ids)
    path = spark.read.parquet(str(tmp_path / "out" / "files")).orderBy("part").first().file
    file = token_files.TokenFile(path)
    everything = file.ids(0, file.n_ids)
    for a, b in ((0, 0), (0, 1), (file.n_ids - 1, file.n_ids), (file.n_ids // 3, file.n_ids // 2)):
        assert (file.ids(a, b) == everything[a:b]).all()


def test_empty_table_and_text_ids(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id string, text string")
    token_files.write_token_files(docs, str(tmp_path / "none"), PATH)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).collect() == []
    docs = spark.createDataFrame([("b", "two"), ("a", "one")], "doc_id string, text string")
    token_files.write_token_files(docs, str(tmp_path / "named"), PATH)
    assert [r.doc_id for r in token_files.read_token_files(spark, str(tmp_path / "named")).orderBy("start").collect()] == ["a", "b"]


def test_document_ids_of_a_folder(spark, sf0001):
    found = token_files.document_ids(spark, sf0001).orderBy("doc_id").collect()
    plain, start = Tokenizer.from_file(PATH), 0
    for got, doc in zip(found, spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect(), strict=True):
        ids = np.array([*plain.encode(doc.text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(got) == (doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
