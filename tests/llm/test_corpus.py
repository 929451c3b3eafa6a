"""The corpus operators against brute force on small texts that the tests make up."""

import gc
import hashlib
import itertools
import math
import random
import re
import tracemalloc
from collections import Counter

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
from hazelake.llm import articles, bpe, decontaminate, jaccard, language, perplexity, quality, repeats, urls, vectors
from pyspark.sql import functions as F

FOLD = {c: c + 32 for c in range(65, 91)}
VOCABULARY = [a + b for a, b in itertools.product(["ka", "lo", "mi", "Ré", "su", "TA"], ["n", "ro", "vi", "sch", ""])]


def made_up(rng, n):
    return [rng.choice(VOCABULARY) + rng.choice(["", "", "", ",", "."]) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    out = [None, "", " \n\t ", "one", "two words", "one", "!!! ***", "x" * 5000, "日本語 テキスト"]
    shared = made_up(rng, 60)
    for _ in range(12):
        words = made_up(rng, rng.randint(5, 160))
        out.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(VOCABULARY)
            out.append("\n".join(copy))
        out.append(" ".join(made_up(rng, 20) + shared + made_up(rng, 20)))
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


@pytest.fixture(scope="module")
def benchmark(spark, texts):
    items = [(0, " ".join(texts[len(texts) - 1].split()[30:50])), (1, "two Words!"), (2, None), (3, ""), (None, "one")]
    return spark.createDataFrame(items, "item_id long, text string")


def words(text):
    return re.findall("[^\x20\x09-\x0d]+", (text or "").translate(FOLD))


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {i: {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if (w := words(t)) else set() for i, t in texts.items()}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    found = {r[0]: (r[1], r[2]) for r in jaccard.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group)


def test_families_in_blocks_link_the_same(docs, monkeypatch):
    whole = sorted(jaccard.near_duplicates(docs).collect())
    monkeypatch.setattr(jaccard, "BLOCK", 150)
    assert sorted(jaccard.near_duplicates(docs).collect()) == whole


@pytest.mark.parametrize("seed", range(20))
def test_overlap_links_connect_what_all_pairs_connect(seed):
    rng = random.Random(seed)
    base = [rng.sample(range(200), rng.randint(1, 30)) for _ in range(3)]
    sets = [set(rng.choice(base)) ^ set(rng.sample(range(200), rng.randint(0, 3))) for _ in range(60)]
    side = np.array([rng.randint(0, 1) for _ in sets])
    for block in (None, side):
        pairs = [
            (a, b)
            for a, b in itertools.combinations(range(len(sets)), 2)
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0 and (block is None or side[a] != side[b])
        ]
        found = jaccard.t_occurrence_links(np.arange(60), [np.array(sorted(x), np.uint64) for x in sets], block)
        assert {tuple(sorted(x)) for x in found} <= set(pairs)
        groups = []
        for links in (found, pairs):
            group = list(range(60))
            for a, b in links:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
            groups.append(group)
        assert groups[0] == groups[1]


def test_repeated_passages_equal_a_dictionary_of_windows(docs, texts):
    seen, expected = set(), []
    for i, text in texts.items():
        own, at = words(text), []
        for start in range(len(own) - 49):
            window = tuple(own[start : start + 50])
            if window in seen:
                if at and start <= at[-1][1]:
                    at[-1][1] = start + 50
                else:
                    at.append([start, start + 50])
            seen.add(window)
        expected += [(i, a, b - a) for a, b in at]
    found = repeats.repeated_passages(docs)
    assert sorted(tuple(r)[:3] for r in found.collect()) == expected and expected
    rest = repeats.without_repeats(docs)
    assert rest.columns == docs.columns and rest.count() == docs.count()
    assert repeats.repeated_passages(rest).isEmpty()


def test_a_short_passage_in_many_texts_is_no_repeat(spark):
    own = "array_join(transform(sequence(1, 30), i -> concat(id, '{}', i)), ' ')"
    shared = " ".join(f"word{i}" for i in range(40))
    text = F.concat_ws(" ", F.expr(own.format("a")), F.lit(shared), F.expr(own.format("b")))
    assert repeats.repeated_passages(spark.range(40_000).select(F.col("id").alias("doc_id"), text.alias("text"))).isEmpty()


def test_suffixes_are_gathered_in_little_memory():
    numbers = np.random.default_rng(1)
    batches = [
        pa.record_batch({"id": np.arange(200) + 200 * k, "text": [" ".join(map(str, x)) for x in numbers.integers(0, 1 << 30, (200, 600))]})
        for k in range(7)
    ]
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in repeats._send("text", 50, 400)(iter(batches))) > 400
        assert tracemalloc.get_traced_memory()[1] < 60_000_000
    finally:
        tracemalloc.stop()


def test_a_common_passage_makes_few_ranges():
    own = lambda i, side: " ".join(f"{side}{i}-{k}" for k in range(30))
    shared = " ".join(f"word{k}" for k in range(400))
    texts = [f"{own(i, 'a')} {shared} {own(i, 'b')}" for i in range(200)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(200)), pa.array(texts)], names=["id", "text"])
    sent = pa.Table.from_batches(repeats._send("text", 50, 8)(iter([batch]))).sort_by("bucket")
    ranges = pa.Table.from_batches(repeats._compare(50)(iter(sent.to_batches())))
    assert set(ranges["id"].to_pylist()) == set(range(1, 200)) and ranges.num_rows <= 4 * 200


@pytest.mark.parametrize("per_pass", [200_000, 3])
def test_benchmark_hits_equal_a_scan(docs, texts, benchmark, monkeypatch, per_pass):
    monkeypatch.setattr(decontaminate, "PHRASES_PER_PASS", per_pass)
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").translate(FOLD))
    phrases = {}
    for item, text in benchmark.collect():
        own = split(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            phrases.setdefault(tuple(own[i : i + 10]), set()).add(item)
    expected = {}
    for i, text in texts.items():
        own, hit, items = split(text), set(), set()
        for start in range(len(own)):
            for phrase, named in phrases.items():
                if tuple(own[start : start + len(phrase)]) == phrase:
                    hit |= {*range(start, start + len(phrase))}
                    items |= {str(x) for x in named if x is not None}
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected[i] = (len(own), len(hit), len(items), digest, bool(hit))
    assert {r[0]: tuple(r)[1:] for r in decontaminate.contamination(docs, benchmark).collect()} == expected
    clean = decontaminate.decontaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == docs.count()


def test_bpe_equals_the_tokenizers_library(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(bpe.vocabulary_path())
    more = ["It's <|endoftext|> We'LL", "Straße ΑΣ ÉTÉ e\u0301", "12 345!?…", "a\x1cb", "𝔘nicode 😀"]
    with open(bpe.vocabulary_path(), encoding="utf-8") as file:
        own = bpe.Encoder(file.read())
    for text in [*texts.values(), *more]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == ids, text
        assert own.decode(own.encode([text])[0]) == library.decode(ids, skip_special_tokens=False)
    rows = bpe.decode(bpe.encode(docs)).select("doc_id", "n_tokens", "decoded").collect()
    assert all(r["n_tokens"] == len(own.encode([texts[r["doc_id"]]])[0]) // 4 for r in rows)


def test_urls(spark):
    pages = [None, "no scheme", "http://ORG/", "https://a.Example.org/es/1?x#y", "http://example.org/en/12", "x://notorg/",
             "http://www.adult-x.example.net/fr/1", "http://example.com", "http://shop.example.com/de/"]  # made up
    found = urls.judge(spark.createDataFrame([(p,) for p in pages], "url string")).collect()
    assert [tuple(r)[1:] for r in found] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("org", "/", "org/", "allow"),
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("notorg", "/", None, "allow"), ("www.adult-x.example.net", "/fr/1", None, "block"),
        ("example.com", "", None, "allow"), ("shop.example.com", "/de/", "com/de/", "block"),
    ]


def test_articles():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Top</header><nav><a href=x>Menu</a></nav>
      <div class="cookie-notice">We use cookies</div><article><h1>Title &amp; more</h1><p>One, two,<br>three.<p><b>Open <i>bold
      text</p><ul><li>Point</ul><form>Mail</form></article><div id="comments"><p>I, too, think, that, this, is, fine.</p></div>
      <aside>Side</aside><footer>End"""  # made up
    assert articles.main_text(page) == "Title & more\nOne, two, three.\nOpen bold text\nPoint"
    assert articles.main_text(None) == articles.main_text("") == articles.main_text("<script>x</script>") == ""
    assert articles.main_text("<div>" * 5000 + "deep") == "deep"


LONG = "A long paragraph, with commas, that tells of many things, one after the other. " * 6


@pytest.mark.parametrize(
    "around",
    [
        '<div class="content-sidebar-wrap"><main>{}</main><div class="sidebar"><p>Side</p></div></div>',
        '<div class="layout with-sidebar"><div class="sidebar"><p>Side</p></div><div>{}</div></div>',
        '<form id="page"><div class="menu">Menu</div><div>{}</div><input name="q"></form>',
        '<div><article><div class="notice-board">{}</div></article><div class="comments"><p>Mine</p></div></div>',
    ],
)
def test_marked_elements_that_enclose_the_article_stay(around):
    assert articles.main_text(around.format(f"<h1>Title</h1><p>{LONG}</p>")) == f"Title\n{LONG.strip()}"


@pytest.mark.parametrize("around", ["<div>{}</div>", "<main><div><div>{}</div></div></main>", "<article><div>{}</div></article>"])
def test_short_sections_stay_with_long_ones(around):
    links = "<ul><li><a href=x>Elsewhere</a></li></ul>"
    page = f"{links}{around.format(f'<h1>Title</h1><section><p>{LONG}</p></section><section><h2>End</h2><p>Short.</p></section>')}"
    assert articles.main_text(page) == f"Title\n{LONG.strip()}\nEnd\nShort."


def test_long_discussions_are_no_article():
    page = f"<div><h1>Title</h1><p>Short, but all there is.</p></div><div id='comments'><p>{LONG}</p></div>"  # made up
    assert articles.main_text(page) == "Title\nShort, but all there is."


@pytest.mark.parametrize(
    "part, text",
    [
        ('<h2 id="related-work">Related work</h2>', "Related work"),
        ('<h2 id="Social_structure">Social structure</h2>', "Social structure"),
        ('<p id="share-prices">Prices rose.</p>', "Prices rose."),
        ('<section id="social-impact"><h2>Impact</h2><p>It was felt.</p></section>', "Impact\nIt was felt."),
        ('<section class="related-work"><p>Others did so too.</p></section>', "Others did so too."),
        ('<div class="share-buttons">Share this</div>', ""),
        ('<div id="related"><a href=x>More of this</a> <a href=y>and that</a></div>', ""),
        ('<div class="cookie-notice">We use cookies</div>', ""),
        ('<div id="newsletter-now"><p>Write to us</p><form><input></form></div>', ""),
    ],
)
@pytest.mark.parametrize("around", ["<article>{}</article>", "<main><div>{}</div></main>", "<div>{}</div>"])
def test_sections_named_like_boilerplate_stay(around, part, text):
    page = around.format(f"<h1>Title</h1><p>{LONG}</p>{part}<p>{LONG}</p>")
    assert articles.main_text(page).split("\n") == ["Title", LONG.strip(), *text.split("\n" if text else None), LONG.strip()]


def test_ids_of_article_sections_may_be_plain_words():
    section = '<section id="notice"><p>Take notice of <a href=x>this</a>, and of the rest.</p></section>'
    page = f"<article><h1>Title</h1><p>{LONG}</p>{section}<p>{LONG}</p></article>"
    assert "Take notice of this, and of the rest." in articles.main_text(page)
    assert "notice" not in articles.main_text(page.replace("article>", "div>"))


def test_unclosed_comments_and_teasers():
    page = f"<article><h1>Title</h1><p>{LONG}</p></article>"
    teaser = "<article><h2>Elsewhere</h2><p>Something else happened, they say.</p></article>"  # made up
    expected = f"Title\n{LONG.strip()}"
    assert articles.main_text(f"{page}<!-- <p>{LONG}</p> <b>") == expected
    assert articles.main_text(f"<script>x = '<!--'</script>{page}") == expected
    assert articles.main_text(f"<main>{page}{teaser}{teaser}</main>") == expected
    assert articles.main_text(f"<div>{teaser}{page}</div>") == expected


def test_vectors_equal_all_products(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 6)).round(1))]
    rows += [(i, [0.5] * 6) for i in range(300, 500)]
    rows += [(500, None), (600, [None] * 6), (700, [float("nan")] * 6), (800, []), (900, [1.0, 2.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vectors.top_k(frame, frame.where("vec_id % 100 = 0")).collect()
    whole = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows[:500]}
    expected = set()
    for q in range(0, 500, 100):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:10]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected


def test_repeated_queries_are_asked_once(spark):
    rows = [(i, [float(i), 1.0], "x") for i in range(20)] + [(0, [0.0, 1.0], "x")] * 2
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    found = vectors.top_k(frame, frame.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(i + 1, i + 1) for i in range(10)]


def test_copies_do_not_fill_the_language_sample(spark):
    rows = [(f"{word} {i} {word}", lang) for i in range(30) for word, lang in (("haus", "de"), ("house", "en"), ("casa", "es"))]
    frame = spark.createDataFrame(rows + [("haus", "de")] * 500, "text string, lang string")
    named = language.identify(frame, language.fit(frame, sample=60))
    assert named.where("lang_pred != lang").isEmpty()


def test_workers_forget_the_encoder(spark, docs):
    def encoders(batches):
        for batch in batches:
            held = sum(isinstance(x, bpe.Encoder) for x in gc.get_objects())
            yield pa.RecordBatch.from_arrays([pa.array([held] * batch.num_rows, pa.int64())], names=["held"])

    assert bpe.encode(docs.repartition(8)).agg(F.sum("n_tokens")).first()[0] > 0
    assert spark.range(64).repartition(8).mapInArrow(encoders, "held long").agg(F.max("held")).first()[0] == 0


def test_probabilities(docs, texts):
    learns = F.col("doc_id") % 3 != 0
    found = {r["doc_id"]: r for r in perplexity.scores(docs, learns).collect()}
    counts = Counter(w for i, t in texts.items() if i % 3 for w in [*words(t), "\n"])
    total, size = sum(counts.values()), math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    for i, text in texts.items():
        own, row = [*words(text), "\n"], found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert row["base_score"] == pytest.approx(sum(math.log10(counts[w] + 0.5) - size for w in own))
        assert row["score"] < 0
    nothing = perplexity.scores(docs, F.lit(False)).first()
    assert nothing["score"] is None and nothing["train_tokens"] == 0


def test_order_of_words_changes_their_probability(spark):
    rows = [(i, "the cat saw a dog") for i in range(30)] + [(i, "a dog saw the cat") for i in range(30, 60)]
    rows += [(100, "the cat saw a dog"), (101, "cat the dog a saw"), (102, ""), (103, "the unheard dog"), (104, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in perplexity.scores(docs, F.col("doc_id") < 100, lang_col=None).collect()}
    assert found[100]["base_score"] == pytest.approx(found[101]["base_score"])
    assert found[101]["score"] + 3 < found[100]["score"] < -0.3  # half of the learnt texts
    assert found[102]["score"] == found[104]["score"] < 0


def test_successors_of_a_word_add_up_to_one():
    logs = np.log10([[0.5], [0.3], [0.2]])  # words 0 and 1, and the edge
    pair = lambda before, after: (1 << perplexity.NUMBER | before) << perplexity.NUMBER | after
    counts = {pair(0, 1): 6, pair(0, 2): 2, pair(0, 3): 10, pair(1, 3): 4}
    learnt = perplexity.Successors.learn(np.array(list(counts)), np.array(list(counts.values())), logs, [1])
    for before in (0, 1, 2):
        gains = learnt.of(np.full(3, before), np.arange(3))
        assert float((10.0 ** (logs + gains)).sum()) == pytest.approx(1)
    assert 10.0 ** (logs[1] + learnt.of(np.array([0]), np.array([1]))[0]) == pytest.approx((6 + 4 * 0.3) / 12)


def test_suffix_tree_gives_a_distribution(spark):
    frame = spark.createDataFrame([(1, "ab ab a b abb"), (2, "ba b")], "doc_id long, text string")
    kept = {}
    original = perplexity.grow
    try:
        perplexity.grow = lambda *a: kept.setdefault("tree", original(*a))
        perplexity.scores(frame, F.lit(True), lang_col=None)
    finally:
        perplexity.grow = original
    following = [bytes([b]) for b in range(256)]
    total = 0.0
    for length in (1, 2):  # every word of one or two symbols, weighed by what remains
        first = [b for b in following if b != b" "]
        rows = [b"".join(x) for x in itertools.product(first, repeat=length)]
        letters, sizes = np.frombuffer(b"".join(rows), np.uint8), np.full(len(rows), length)
        total += float((10.0 ** kept["tree"].probabilities(letters, sizes, 1)).sum())
    assert 0.3 < total <= 1.0


def test_language_and_quality_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.col("doc_id") % 4 == 1
    named = language.identify(docs.where(held_out), language.fit(docs.where(~held_out)))
    assert named.where("lang_pred = lang").count() >= 0.98 * named.count()
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = quality.scored(docs.where(held_out), quality.fit(docs.where(~held_out), labels)).join(labels, "doc_id")
    right = judged.where((F.col("score") >= quality.ACCEPTED).cast("int") == F.col("quality")).count()
    assert right >= 0.93 * judged.count()


def test_language_of_odd_texts(docs):
    found = {r["doc_id"]: r for r in language.identify(docs, language.fit(docs)).collect()}
    assert [found[i]["lang_pred"] for i in (0, 1, 2, 3, 6)] == ["und", "und", "und", "en", "und"]
    empty = language.fit(docs.where("false"))
    assert {r["lang_pred"] for r in language.identify(docs, empty).collect()} == {"und"}


def test_empty_tables(docs, benchmark):
    none = docs.where("false")
    assert jaccard.near_duplicates(none).isEmpty() and repeats.without_repeats(none).isEmpty()
    assert decontaminate.contamination(docs, benchmark.where("false")).where("contaminated").isEmpty()
    assert perplexity.scores(none, F.lit(True)).isEmpty() and bpe.encode(none).isEmpty()
    labels = none.select("doc_id", F.lit(1).alias("quality"))
    assert {r["score"] for r in quality.scored(docs, quality.fit(docs, labels)).collect()} != set()


OPERATORS = {
    "near copies": lambda d, b: jaccard.near_duplicates(d),
    "repeats": lambda d, b: repeats.without_repeats(d),
    "repeated passages": lambda d, b: repeats.repeated_passages(d),
    "contamination": lambda d, b: decontaminate.contamination(d, b),
    "decontaminated": lambda d, b: decontaminate.decontaminated(d, b),
    "tokens": lambda d, b: bpe.encode(d, decoded=True),
    "addresses": lambda d, b: urls.judge(d.withColumnRenamed("text", "url")),
    "articles": lambda d, b: articles.extract(d.withColumnRenamed("text", "html")),
    "quality": lambda d, b: quality.scored(d, quality.fit(d, d.select("doc_id", F.lit(1).alias("quality")))),
    "probabilities": lambda d, b: perplexity.scores(d, F.lit(True)),
    "languages": lambda d, b: language.identify(d, language.fit(d)),
}
CLASHES = "score text lang_pred token_ids n_tokens decoded n_words n_hit component_id host path rule verdict n learns value start".split()


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_clashing_columns(docs, benchmark, name):
    docs = docs.drop("n_chars").where("doc_id < 30")
    assert OPERATORS[name](docs.where("false"), benchmark).isEmpty()
    clashing = docs.withColumns({c: F.lit("mine") for c in CLASHES if c != "text"})
    assert OPERATORS[name](clashing, benchmark).count() == OPERATORS[name](docs, benchmark).count()


def test_pipeline_keeps_columns_named_like_its_own(spark, data_root, scratch):
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        if name == "documents":
            table = table.withColumn("score", F.concat(F.lit("mine "), "doc_id"))
        table.write.parquet(f"{scratch}/{name}.parquet")
    tokens = corpus_pipeline.run(spark, scratch)
    assert tokens.where("score = concat('mine ', doc_id)").count() == tokens.count() > 0


def test_pipeline(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.columns == [*docs.columns, "token_ids", "n_tokens"]
    assert 0.5 * docs.count() < tokens.count() < docs.count()
    assert jaccard.near_duplicates(tokens.where("n_chars > 200")).where("doc_id != component_id").isEmpty()
