"""Each corpus job against a plain version, an exact round trip or held-out accuracy, with odd rows."""

import hashlib
import os
import random
import sys
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).resolve().parent))
import plain

import corpus_pipeline
from panelguard.llm import decontamination, language, main_text, near_duplicates, packing, personal_data, quality_rules, repeated_text, token_matrices, web_archives
from panelguard.llm.components import connected_components
from panelguard.llm.tokens import Encoder, tokenizer_definition
from panelguard.session import scratch_dir, ship_code

DOCUMENT = "doc_id bigint, text string, lang string, n_words string, row string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented texts: near copies, shared passages, blank, short, long and repeated ones."""
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(400)]
    say = lambda n: " ".join(draw.choices(vocabulary, k=n))
    out: list[str | None] = [None, "", " \n\t", "one", "One", "one two three", say(20000), "ab " * 300, "x" * 900, "日本 語 é  ü"]
    for _ in range(12):
        base = say(120).split(" ")
        for _ in range(6):
            copy = base.copy()
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            out.append(" ".join(copy))
    passage = say(60)
    out += [f"{say(30)}\n{passage} {say(9)}\n{passage}" for _ in range(5)]
    return out + out[20:24]


@pytest.fixture(scope="module")
def docs(spark, texts):
    ship_code(spark)
    rows = [(i, t, "en" if i % 2 else None, None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(3)


def empty(docs):
    return docs.limit(0)


def test_near_duplicates(docs, texts):
    want = plain.near_groups(dict(enumerate(texts)))
    got = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (g, i == g) for i, g in want.items()}
    kept = near_duplicates.without_near_duplicates(docs.union(docs.where("doc_id in (6, 30)")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values())) and kept.columns == docs.columns
    assert near_duplicates.near_duplicates(empty(docs)).count() == 0


def test_pipeline_drops_copies_from_four_fifths_on(spark, docs, texts):
    want = set(plain.near_groups(dict(enumerate(texts)), 80).values())
    assert len(want) < len(set(plain.near_groups(dict(enumerate(texts))).values()))
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == want


@pytest.mark.parametrize("percent", [50, 80, 85, 95, 100])
def test_bands_miss_few_pairs_at_the_threshold(percent):
    bands, length = near_duplicates.banding(percent)
    assert bands * length <= near_duplicates.BUCKETS and (1 - (percent / 100) ** length) ** bands <= 1 / 20_000


def test_links_across_blocks(docs, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 2)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == plain.near_groups(dict(enumerate(texts)))


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 80), (None, 3)], "a int, b int")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {80: 80, 90: 80}


def test_benchmark_hits(spark, docs, texts):
    items = [(1, " ".join(texts[12].split(" ")[5:40])), (2, "One, two!"), (2, "One, two!"), (3, None), (4, "..."), (None, texts[30]), (5, texts[12][:200])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.items) for r in decontamination.benchmark_hits(docs, benchmark).collect()}
    want = {i: plain.benchmark_hits(t, items) for i, t in enumerate(texts)}
    assert got == {i: (n, h, [x for x in found if x != "None"]) for i, (n, h, found) in want.items()}
    clean = decontamination.without_benchmarks(docs, benchmark)
    assert {r.doc_id for r in clean.collect()} == {i for i, w in want.items() if not w[1]} and clean.columns == docs.columns
    assert decontamination.benchmark_hits(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_benchmark_in_blocks(spark, docs, texts, monkeypatch):
    benchmark = spark.createDataFrame([(i, texts[i]) for i in range(10, 40, 5)], "item_id bigint, text string")
    whole = sorted(decontamination.benchmark_hits(docs, benchmark).collect())
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 1000)
    assert [r[:5] for r in sorted(decontamination.benchmark_hits(docs, benchmark).collect())] == [r[:5] for r in whole]


def test_personal_data(spark):
    """All addresses, numbers and secrets here are made up for the test."""
    draw = random.Random(1)
    texts = ["".join(draw.choices("0011223456789..@@+-- ()abZ_é", k=draw.randint(0, 40))) for _ in range(4000)]
    texts += ["card 4111 1111 1111 1111.", "a.b@c.example, 10.0.0.1 and +1 (555) 010-7788", 'token = "a1b2c3d4e5f6"', "http://joe:pw@host.example/x", "IBAN DE89 3704 0044 0532 0130 00"]
    for text in texts:
        found = personal_data.find_personal_data(text)
        assert {k: found[k] for k in plain.PERSONAL} == plain.personal_spans(text), text
    assert [len(personal_data.find_personal_data(t)[k]) for t, k in zip(texts[-3:], ("secret", "address", "account"))] == [1, 1, 1]
    docs = spark.createDataFrame([(1, texts[-4], "x"), (2, None, "y")], "doc_id bigint, text string, email string")
    assert [tuple(r) for r in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()] == [(1, "[email], [ip] and [phone]", "x"), (2, None, "y")]
    assert personal_data.personal_data(docs).where("doc_id = 2").first().email == []


def test_personal_data_is_listed_by_kind(spark, tmp_path):
    """All addresses and numbers here are made up for the test."""
    texts = ["a.b@c.example, c@d.example, 10.0.0.1 and +1 (555) 010-7788", None, "0" * 5000 + "1.2.3.4"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = personal_data.document_personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    listed = ["email:0:13,email:15:26,ip:28:36,phone:41:58", "", "ip:0:5007"]
    assert [r.spans for r in rows] == listed
    assert [r.base_sha256 for r in rows] == [hashlib.sha256(t.encode()).hexdigest() for t in listed]


def test_languages_held_out(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = language.document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    right, n = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right > 0.97
    odd = spark.createDataFrame([(1, None, 5), (2, "12 !", 5), (3, "", 5)], "doc_id bigint, text string, score int")
    model = language.Model({"germanic": ["en"]}, [])
    assert {(r.lang_pred, r.score) for r in language.predict_languages(odd, model).collect()} == {("und", 0.0)}


def test_unlabelled_documents_stay(spark, docs, texts):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string")).union(docs.limit(1).selectExpr("-1L", "'12 !'", "null", "null", "null"))
    kept = corpus_pipeline.keep_languages(spark, unlabelled, "")
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, t in enumerate(texts) if t and t.strip()] and kept.columns == docs.columns


def test_tokens_equal_the_tokenizer(texts):
    from tokenizers import Tokenizer

    definition, draw = tokenizer_definition(), random.Random(2)
    odd = ["".join(draw.choices([" ", " ", "a", "B", "é", "\n", " ", "　", "1", "'s", "!", "\t", "語", "\x1f", "\x85", "«"], k=12)) for _ in range(800)]
    named = ["".join(draw.choices(["<|endoftext|>", "<|endo", "ftext|>", " ", "  ", "a", "é", "\n", "1", "!", "\u3000"], k=8)) for _ in range(800)]
    column = [t or "" for t in texts] + odd + ["<|endoftext|> a", "<|endo", "ftext|>", "<|endoftext|>"] + named
    want = [e.ids for e in Tokenizer.from_str(definition).encode_batch(column, add_special_tokens=False)]
    assert [50256] in want
    assert [r.ids[a:b].tolist() for r in Encoder(definition).encode(pa.array(column)) for a, b in zip(r.offsets, r.offsets[1:])] == want


def test_bins_equal_best_fit_decreasing():
    draw = random.Random(0)
    for _ in range(600):
        capacity = draw.choice([10, 37, 64])
        counts = {draw.randint(1, capacity): draw.randint(1, 9) for _ in range(8)}
        rooms: list[int] = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fits = [i for i, room in enumerate(rooms) if room >= length]
                if fits:
                    rooms[min(fits, key=rooms.__getitem__)] -= length
                else:
                    rooms.append(capacity - length)
        used = {b + k for _, _, n, b, _ in packing.plan_bins(counts, capacity) for k in range(n)}
        assert used == set(range(len(rooms)))


def test_packed_pieces_are_lossless(docs, texts, monkeypatch):
    monkeypatch.setattr(packing, "CHUNK_PIECES", 20)
    definition = tokenizer_definition()
    ids = {i: [*r.ids[a:b].tolist(), 2] for r in Encoder(definition).encode(pa.array(texts)) for i, a, b in zip(range(r.first_row, 10**6), r.offsets, r.offsets[1:])}
    pieces, places = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, definition).collect():
        assert zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes()) == r.ids_crc32
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        places[r.sequence_id].append((r.offset, r.length))
    for i, found in pieces.items():
        assert [p for p, _, _ in sorted(found)] == list(range(len(found))) and all(n == 1024 for _, _, n in sorted(found)[1:])
        assert sum(n for _, _, n in found) == len(ids[i])
    for found in places.values():
        ends = np.cumsum([n for _, n in sorted(found)])
        assert [o for o, _ in sorted(found)] == [0, *ends[:-1]] and ends[-1] <= 1024
    rebuilt = defaultdict(dict)
    for r in token_matrices.token_matrices(docs, definition).collect():
        row = np.frombuffer(r.ids, "<u4")
        assert r.resets == r.lengths[:-1] and len(row) == 1024
        for doc, start, a, b in zip(r.doc_ids, r.starts, r.lengths, r.lengths[1:]):
            rebuilt[doc][start] = row[a:b].tolist()
    assert {i: [x for s in sorted(p) for x in p[s]] for i, p in rebuilt.items()} == ids
    assert packing.pack_documents(empty(docs), definition).count() == 0


@pytest.mark.parametrize("group", [20_000, 2])
def test_repeated_passages(docs, texts, monkeypatch, group):
    monkeypatch.setattr(repeated_text, "GROUP_PHRASES", group)
    for length in (200, 40):
        got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_text.remove_repeats(docs, length).collect()}
        assert got == dict(enumerate(plain.without_repeats(texts, length)))
    assert repeated_text.remove_repeats(empty(docs)).count() == 0


def test_text_statistics(docs, texts):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = {r.doc_id: tuple(r[n] for n in names) for r in quality_rules.text_statistics(docs).collect()}
    assert got == {i: plain.quality_counts(t) for i, t in enumerate(texts)}


def test_rules_on_other_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    statistics = quality_rules.text_statistics(docs)
    rules = quality_rules.learn_rules(statistics, labels.where("doc_id % 2 = 0"))
    judged = statistics.withColumn("keep", quality_rules.verdict(rules)).join(labels.where("doc_id % 2 = 1"), "doc_id")
    good = judged.where("quality = 1").agg(F.avg(F.col("keep").cast("int"))).first()[0]
    bad = judged.where("quality = 0 and n_words >= 20").agg(F.avg(F.col("keep").cast("int"))).first()[0]
    assert good > 0.97 and bad < 0.5
    assert quality_rules.learn_rules(statistics, labels.limit(0)) == []


def test_archives(spark):
    pages = [(1, "http://a.example/ x", "<p>é</p>"), (2, None, None), (3, "u", "<p>é</p>"), (4, "u", ""), (5, "v", "Content-Length: 3\r\n\r\n"), (5, "v", "z" * 5000)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    ship_code(spark)
    sums = []
    for _ in range(2):
        folder = scratch_dir(spark, "archive-test")
        manifest = web_archives.write_archives(table, folder, shard_bytes=2000, file_bytes=300)
        sums.append({(r.name, r.sha256) for r in manifest.collect()})
        rows = {(r.page_id, r.payload_bytes, r.record_type, r.refers_to, r.payload and bytes(r.payload)) for r in web_archives.read_archives(manifest, folder).collect()}
        assert rows == {
            (1, 9, "revisit", 3, None), (3, 9, "response", None, "<p>é</p>".encode()), (2, 0, "revisit", 4, None), (4, 0, "response", None, b""),
            (5, 21, "response", None, b"Content-Length: 3\r\n\r\n"), (5, 5000, "response", None, b"z" * 5000)}
    assert sums[0] == sums[1] and len(sums[0]) > 1
    small = web_archives.write_archives(table, folder + "-small", min_bytes=10)
    assert web_archives.read_archives(small, folder + "-small").where("record_type = 'revisit'").count() == 0
    none = web_archives.write_archives(table.limit(0), folder + "-empty")
    assert web_archives.read_archives(none, folder + "-empty").count() == 0


def test_main_text(spark, sf001):
    field = main_text.learn_field(spark.read.parquet(f"{sf001}/pages.parquet"))
    story = "<h1>Title</h1><p>A long paragraph of the story,\n which goes on for &amp; on for quite a while.</p>{}<p>Another long <b>par</b>agraph that goes on for quite a while.</p>"
    around = '<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>{}<script>var t="</p>";</script><footer>(c)</footer></body></html>'
    aside = '<aside class="sidebar"><p>Other news that you may like to read, from all over the place.</p></aside>'
    want = "Title\nA long paragraph of the story, which goes on for & on for quite a while.\nAnother long paragraph that goes on for quite a while."
    pages = [around.format(f"<article>{story.format('')}</article>"), around.format(f'<div class="post-content">{story.format(aside)}</div>'), None, "", "<", "<nav>x</nav>"]
    table = spark.createDataFrame([(i, None, p) for i, p in enumerate(pages)], "page_id bigint, url string, html string")
    got = [r.text for r in main_text.main_texts(table, field).orderBy("page_id").collect()]
    assert got == [want, want, "", "", "", ""] or got[:4] == [want, want, "", ""] and got[5] == ""


@pytest.mark.parametrize("raw", [
    "<script>for(i=0;i<n;i++){go(i)}</script>", "<SCRIPT type='a'>if (a<b) x = \"</p>'\";</Script >", "<script><!-- go(i)</script>", "<style>a::before{content:'<b'}</style>",
    "<title>When i<n</title>", "<svg><style>a<b</style></svg>", "<script src='x'/>", "<template><script>i<n</script></template>"])
def test_scripts_end_at_their_end_tag(raw):
    page = f"<html><head>{raw}</head><body><article><p>One.</p>{raw}<p>Two.</p></article></body></html>"
    assert [(b.text, b.within) for b in main_text.page_blocks(page)] == [("One.", 1), ("Two.", 1)]
    assert main_text.page_blocks("<p>One.</p><script>i<n") == main_text.page_blocks("<p>One.</p>")


@pytest.mark.parametrize("opening", [
    '<article class="post category-social">', '<article class="has-sidebar">', '<main class="content share">', '<div class="layout has-comments"><article class="promo">',
    '<form id="page"><article>', '<main><article class="post social">', '<div class="sidebar-right"><article>'])
def test_class_words_leave_the_article(opening):
    assert [b.within for b in main_text.page_blocks(f"<body>{opening}<p>Text.</p>")] == [1]


@pytest.mark.parametrize("around", ['<section id="comments">', '<div class="post-comments">', "<aside>", '<div class="related-posts">', '<div class="sidebar">', '<article class="comment">'])
@pytest.mark.parametrize("inner", ["<article>", '<div class="post">', "<main>"])
def test_no_article_begins_in_comments_or_asides(around, inner):
    end = lambda tag: f"</{tag[1:-1].split()[0]}>"
    page = f"<body><article><p>Text.</p>{around}<div>{inner}<p>Other.</p>{end(inner)}</div>{end(around)}<p>More.</p></article>"
    assert [(b.text, b.within) for b in main_text.page_blocks(page)] == [("Text.", 1), ("Other.", -1), ("More.", 1)]
