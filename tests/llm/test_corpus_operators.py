"""Each operator against a plain version of its rule, on small rows that include odd ones:
null and empty texts, repeated rows, a null id, and an extra column with a clashing name.

All texts, URLs and credentials here are made up for the tests.
"""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from kiln.llm import (
    components,
    decontaminate,
    edit_prints,
    html_text,
    packing,
    quality,
    repeats,
    secret_scan,
    simhash,
    toxicity,
    url_rules,
)

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
SCHEMA = "doc_id bigint, text string, count string"  # `count` is also a name that Spark gives


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in texts], SCHEMA)


def invented(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioubdgklmnst", k=rng.randint(2, 7))) for _ in range(n))


def test_components_equal_reachability(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100 + rng.randrange(60), 100 + rng.randrange(60)) for _ in range(40)]
    root = {x: x for pair in links for x in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = dict(map(tuple, components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == {x: r for x, r in root.items() if x != r}
    assert components.components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_url_rules(spark):
    urls = {
        "https://WWW.Example.com/en/1?q=/es/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://shop.example.com/en/": ("shop.example.com", "/en/", "example.com/en/", "block"),
        "http://a.net/es/2#x": ("a.net", "/es/2", "net/es/", "block"),
        "http://notnet/es/2": ("notnet", "/es/2", None, "allow"),
        "http://bad.org/win/3": ("bad.org", "/win/3", None, "block"),
        "http://good.org/win": ("good.org", "/win", None, "allow"),
        "a.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*urls, None])], "page_id bigint, url string")
    labelled = [(f"http://bad.org/win/{i}", True) for i in range(30)] + [(f"http://good.org/{i}", False) for i in range(60)]
    known = spark.createDataFrame(labelled, "url string, blocked boolean")
    rows = url_rules.filter_urls(pages, known).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [*urls.values(), urls[None]]
    nothing = url_rules.filter_urls(pages, known.limit(0))
    assert nothing.where("verdict = 'block'").count() == 2


def test_as_many_pages_make_a_url_rule_in_large_tables(spark):
    host = F.when(F.col("id") < 20, "bad.org").when(F.col("id") < 39, "rare.org").otherwise("good.org")
    known = spark.range(30_000).select(F.concat(F.lit("http://"), host, F.lit("/"), "id").alias("url"), (F.col("id") < 39).alias("blocked"))
    for labelled in (known, known.where("id < 100")):
        assert [r.rule_tokens for r in url_rules.mine_block_rules(labelled).collect()] == [["host:bad.org", "host:org"]]


def test_benchmark_passages(spark):
    long, short = invented(1, 25), "Only four short words"
    items = spark.createDataFrame([(1, long), (2, short), (3, None), (4, "...")], "item_id bigint, text string")
    docs = documents(spark, [
        (1, invented(2, 30) + ", " + long.upper() + ". " + invented(3, 5)),
        (2, "so: only FOUR-short words! and more"),
        (3, " ".join(long.split()[:9])),
        (4, None), (5, ""), (None, long), (6, invented(4, 50)),
    ])
    found = {r.doc_id: r for r in decontaminate.find_passages(docs, items).withColumn("n", decontaminate.covered_words(F.col("hits"))).collect()}
    assert {k: (r.n_words, r.n, r["items"]) for k, r in found.items()} == {
        1: (60, 25, [1]), 2: (7, 4, [2]), 3: (9, 0, []), 4: (0, 0, []), 5: (0, 0, []), None: (25, 25, [1]), 6: (50, 0, []),
    }
    clean = decontaminate.without_passages(docs, items)
    assert clean.columns == docs.columns
    assert {r.doc_id: r.text for r in clean.collect()}[2] == "so! and more"  # a cut takes the signs before each word
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()} == {3, 4, 5, 6}


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    path = packing.word_tokenizer()
    texts = {i: invented(i, 3 + 29 * i % 700) for i in range(60)} | {100: None, 101: "", 102: "it's <b>42</b>!\x01 \x01 é"}
    pieces = packing.token_pieces(documents(spark, texts.items()), path, capacity=256)
    rows = packing.pack(pieces, capacity=256).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in texts.items():
        ids = b"".join(r.ids for r in rows if r.doc_id == i)
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 256
    assert sum(sequences.values()) > 0.93 * 256 * len(sequences)
    assert packing.pack(pieces.limit(0)).count() == 0


def test_packed_documents_hold_their_tokens(spark, tmp_path):
    docs = documents(spark, [(i, invented(i, 900 * i)) for i in range(4)])
    rows = corpus_pipeline.packed(spark, docs, "").orderBy("doc_id", "start").collect()
    known = packing.WordIds(packing.word_tokenizer())
    for doc in docs.collect():
        ids = np.frombuffer(b"".join(r.ids for r in rows if r.doc_id == doc.doc_id), "<u4")
        assert ids.tolist() == [*known.of(doc.text.split()).tolist(), packing.END_OF_TEXT]
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    sums = packing.packed_sequences(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    assert [r.ids_crc32 for r in sums] == [zlib.crc32(r.ids) for r in rows]


def test_word_ids_are_those_of_the_whole_text():
    known = packing.WordIds(packing.word_tokenizer())
    rng = random.Random(4)
    parts = ["'s", "'", "Don", "ab", "Σ", "e\u0301", "İ", "²", "7", "!?", "中", " ", "\n", "\x1c", "\x01", "\u200b", "\u0120", "\u088f", "<|endoftext|>"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randrange(9)))
        words = packing.split_words(text)
        known.learn(set(words))
        assert known.of(words).tolist() == known.tokenizer.encode(text, add_special_tokens=False).ids


def test_pieces_of_a_text_have_its_ids():
    known = packing.WordIds(packing.word_tokenizer())
    rng = random.Random(6)
    latin = [*map(chr, range(256)), "'s", "'LL", "don", "Été", " "]
    wide = ["\u2019", "Σ", "e\u0301", "İ", "Ⅷ", "中", "\u1c89", "\u088f", "\u200d", "\u2003", "\u0120", "😀", "𝟘", "<|endoftext|>"]
    for parts in (latin, latin[-40:] + wide):
        for _ in range(2000):
            text = "".join(rng.choices(parts, k=rng.randrange(12)))
            pieces = known.split(text)
            known.learn(set(pieces))
            assert known.of(pieces).tolist() == known.tokenizer.encode(text, add_special_tokens=False).ids


def test_a_piece_is_encoded_once_whatever_words_hold_it():
    words = [invented(i, 1) for i in range(30)]
    signs = [a * n for a in "!%&*#" for n in range(1, 9)]
    known = packing.WordIds(packing.word_tokenizer())
    known.learn(set(known.split(" ".join(w + s for w in words for s in signs))))
    assert len(known) == len({*words, *signs})


def test_plan_holds_every_piece_and_wastes_little():
    # Mostly short pieces: of long ones no two fit together, which no plan can help.
    counts = np.random.default_rng(5).integers(0, 500, 64) * np.arange(64, 0, -1) // 64
    plan = packing.plan_sequences(counts)
    assert (sum(p * n for p, n in plan) == counts).all()
    assert all(p @ np.arange(1, 65) <= 64 for p, _ in plan)
    assert sum(n for _, n in plan) <= 1.02 * (counts @ np.arange(1, 65)) / 64 + 2


def test_main_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><form><input><p>Sign in</p></form>
    <article><header><h1>Big &amp; small</h1></header><p>One<br>two <b>three</b>&nbsp;four.<p>Five
    <aside>Related</aside><div class="ad">Buy</div><script>var x = "</p>";</script><p>Six</article>
    <section id="comments"><article><p>First!</p></article></section><footer>&copy; Site</footer>"""
    assert html_text.main_text(page) == "Big & small\n\nOne two three four.\n\nFive\n\nSix"
    story = "It was the best of times and it was the worst of times, as the old man said to us on the way."
    menu = "<ul><li><a>Home</a><li><a>About</a></ul>"
    assert html_text.main_text(f"{menu}<h2>Title</h2><p>{story}</p><p>The end.</p>{menu}") == f"Title\n\n{story}\n\nThe end."
    assert html_text.main_text("") == html_text.main_text("<p></p>") == ""
    assert html_text.main_text("just text") == "just text"


def test_names_of_articles_and_of_the_layout_around_them_do_not_hide_them():
    story = "It was the best of times and it was the worst of times, as the old man said to us on the way."
    comments = "<section id='comments'><article><p>First!</p></article><article><p>Second!</p></article></section>"
    for page in (
        f"<article class='post tag-social'><p>{story}</p></article>",
        f"<main id='search'><p>{story}</p></main>",
        f"<div class='content-sidebar-wrap'><main><article><p>{story}</p></article></main><div class='sidebar'>Links</div></div>",
        f"<div class='social has-sidebar'><article><p>{story}</p></article>{comments}</div>",
        f"<div><p>{story}</p></div><section id='comments'><article><p>First!</p></article></section>",
        f"<div><p>{story}</p></div>{comments}",
    ):
        assert html_text.main_text(f"<body><nav>Home</nav>{page}<footer>Site</footer></body>") == story


def test_secrets(spark):
    texts = [
        'x PASSWORD = "abcdefghijkl" \U0001f600 api_key:short token=secret:abcdefghijklmnop',
        "\U0001f600 AKIAABCDEFGHIJKLMN deadbeefdeadbeef0 AKIAABC",
        None,
        "",
        "passwd: 0123456789abcdef0123",
    ]
    docs = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[1])])
    rows = secret_scan.find_secrets(docs).collect()
    by_text = {r.text: [(s.kind, r.text[s.start : s.end]) for s in r.secrets] for r in rows if r.text}
    assert len(rows) == 7
    assert by_text[texts[0]] == [("assign", 'PASSWORD = "abcdefghijkl')]
    assert by_text[texts[1]] == [("access", "AKIAABCDEFGHIJKLMN"), ("hex", "deadbeefdeadbeef0")]
    assert by_text[texts[4]] == [("assign", texts[4]), ("hex", "0123456789abcdef0123")]
    masked = secret_scan.mask_secrets(docs)
    assert masked.columns == docs.columns
    assert {r.text for r in masked.where("doc_id is null or doc_id = 4").collect()} == {"\U0001f600 [secret] [secret] AKIAABC", "[secret]"}


def test_trigram_queries():
    assert secret_scan.trigram_query("[0-9a-f]+") == []
    assert secret_scan.trigram_query("AKIA[A-Z]+") == [[{"aki", "kia"}]]
    assert secret_scan.trigram_query("x(abc|bcde?)+") == []
    assert secret_scan.trigram_query("(abc|bcde?)[0-9]") == [[{"abc"}, {"bcd"}, {"bcd", "cde"}]]


def test_edit_fingerprints(spark):
    texts = {1: invented(1, 300), 2: invented(1, 300), 3: invented(1, 300)[:-9], 5: None, 6: "", 9: invented(2, 200)}
    rows = {r.doc_id: r for r in edit_prints.compare_with_edits(documents(spark, texts.items())).collect()}
    assert set(rows) == set(texts)
    assert rows[1].fingerprint == rows[2].fingerprint and rows[5].fingerprint == rows[6].fingerprint
    assert rows[1].near_next == 1
    assert rows[2].near_next > 0.8 and rows[9].near_next < 0.3
    assert 0.3 < rows[9].near_edited < 0.8
    groups = edit_prints.similar_groups(edit_prints.fingerprints(documents(spark, texts.items())))
    assert dict(map(tuple, groups.collect())) == {1: 1, 2: 1, 3: 1, 5: 5, 6: 5, 9: 9}


def test_fingerprinted_documents_are_grouped(spark, tmp_path):
    texts = [(1, invented(1, 300)), (4, invented(2, 300)), (7, invented(1, 300)[:-9]), (7, invented(3, 300)), (None, invented(2, 300))]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = edit_prints.fingerprint_documents(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.group_id) for r in rows) == [(0, 4), (1, 1), (4, 4), (7, 1), (7, 7)]


def labelled_texts(n):
    rng = random.Random(11)
    good, bad, rude = "the cat sat on a mat and saw".split(), "win cash now click".split(), "dolt twit".split()
    for i in range(n):
        poor, toxic = i % 3 == 0, i % 4 == 0
        words = rng.choices(bad if poor else good, k=40) + [rng.choice(rude)] * toxic
        rng.shuffle(words)
        yield i, " ".join(words), int(not poor), int(toxic)


def test_learned_scores_hold_on_unseen_documents(spark):
    rows = list(labelled_texts(600))
    docs = documents(spark, [r[:2] for r in rows] + [(1000, None), (1001, ""), (None, rows[1][1])])
    labels = spark.createDataFrame([(i, q, t) for i, _, q, t in rows] + [(None, 1, 0), (1000, None, 0)], "doc_id bigint, quality int, toxic int")
    truth = {i: (q, t) for i, _, q, t in rows}
    scored = quality.quality_scores(docs, quality.learnable(docs, labels, ["quality"])).withColumn("held", quality.held_out(F.col("doc_id"))).collect()
    assert len(scored) == 603 and all(0 <= r.score <= 1 for r in scored)
    unseen = [r for r in scored if r.held and r.doc_id in truth]
    assert len(unseen) > 100 and np.mean([(r.score >= 0.7) == truth[r.doc_id][0] for r in unseen]) > 0.95
    judged = toxicity.toxicity(docs, quality.learnable(docs, labels, ["quality", "toxic"]), ["quality", "toxic"]).collect()
    held = {r.doc_id for r in unseen}
    assert len(judged) == 603
    assert np.mean([(r.toxic >= 0.5) == truth[r.doc_id][1] for r in judged if r.doc_id in held]) > 0.95
    none = quality.quality_scores(docs, docs.select("text", F.lit(1).alias("quality")).limit(0))
    assert {r.score for r in none.collect()} == {0.5}


@pytest.mark.parametrize("length", [12, 60])
def test_repeated_passages(spark, length):
    shared = invented(1, 30)
    texts = [invented(i, 20) + shared[i : 150 - 2 * i] + "é" + invented(50 + i, 20) for i in range(8)]
    texts += ["ab" * 40, texts[0], None, "", shared[:59], "x" * 61]
    rows = repeats.cut_repeats(documents(spark, [*enumerate(texts), (0, texts[0])]), length).collect()
    data = [(t or "").encode() for t in [*texts, texts[0]]]
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    assert len(rows) == len(data)
    for r in rows:
        text = data[r.doc_id]
        gone = {j for i in range(len(text) - length + 1) if count[text[i : i + length]] > 1 for j in range(i, i + length)}
        assert bytes(r.kept) == bytes(b for j, b in enumerate(text) if j not in gone)
        assert sum(s.end - s.start for s in r.removed) == len(gone) and r.n_bytes == len(text)


def test_simhash_groups(spark):
    base = invented(1, 400).split()
    texts = {i: " ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(1, 60)}
    texts |= {i: invented(i, 80) for i in range(100, 130)} | {200: None, 201: " ", 202: "Two words", 203: "two WORDS"}
    prints = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]).encode(), 42) for k in range(max(1, len(words) - 3))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            root[a] = min(root[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 4)
    docs = documents(spark, [*texts.items(), (1, texts[1])])
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in rows} == {i: (prints[i], root[i]) for i in texts}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))


def test_different_texts_with_the_same_or_no_id_stay(spark):
    a, b, c, d = (invented(i, 80) for i in range(4))
    rows = [(1, a), (1, b), (1, a), (None, c), (None, d), (None, d), (None, a), (2, b)]
    kept = simhash.keep_one_of_each(documents(spark, rows)).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(1, a), (1, b), (None, c), (None, d)])
