"""The corpus pipeline as a whole, on small invented documents and benchmark items."""

import random
import time

import pytest

import corpus_pipeline
from panelguard.session import scratch_dir

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(6)
    tongues = {"en": "the and of with from that this have".split(), "de": "der und nicht für über schön wird auch".split()}
    say = lambda lang: " ".join(draw.choice(tongues[lang]) + draw.choice(["", "er", "en", "ly"]) for _ in range(60))
    made = [(i, say(lang), lang if i % 5 else None, "web", 0, "mine") for i, lang in enumerate(["en", "de"] * 60)]
    copy, passage = made[7][1] + " end", " ".join(made[8][1].split()[10:30])
    mail = say("en") + " write to jo.doe@mail.example today"
    return made + [(200, copy, "en", None, 1, None), (201, None, None, None, None, None), (202, "123 !?", "en", None, 6, None), (203, mail, None, None, 9, None)], passage


def test_run_keeps_clean_documents(spark, rows):
    documents, passage = rows
    folder = scratch_dir(spark, "corpus")
    spark.createDataFrame(documents, DOCUMENT).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, folder)
    # Gone: one of two near copies, the document with a benchmark passage, and those without letters.
    gone = {200, 8, 201, 202}
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {d[0] for d in documents} - gone
    spans = sorted((r.sequence_id, r.offset, r.length) for r in packed.collect())
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) for a, b in zip(spans, spans[1:])) and max(s[1] + s[2] for s in spans) <= 1024


def test_languages_fill_gaps_and_keep_columns(spark, rows):
    docs = spark.createDataFrame(rows[0], DOCUMENT)
    kept = corpus_pipeline.keep_languages(spark, docs, "")
    assert kept.schema.simpleString() == docs.schema.simpleString()
    got = {r.doc_id: r for r in kept.collect()}
    assert all(got[i].lang == ("en", "de")[i % 2] and got[i].score == "mine" for i in range(120))
    assert got[203].lang == "en" and not {201, 202} & set(got)


def test_personal_data_is_hidden(spark, rows):
    docs = spark.createDataFrame(rows[0], DOCUMENT)
    hidden = corpus_pipeline.hide_personal_data(spark, docs, "").where("doc_id = 203").first()
    assert "jo.doe" not in hidden.text and hidden.n_chars == len(hidden.text)


def test_no_documents(spark):
    folder = scratch_dir(spark, "nothing")
    spark.createDataFrame([], DOCUMENT).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_white_space_after_a_cue_takes_linear_time():
    from panelguard.llm.personal_data import ACCOUNT_VALUE

    start = time.process_time()
    assert ACCOUNT_VALUE.match(" " * 2_000_000) is None
    assert time.process_time() - start < 5
    assert ACCOUNT_VALUE.match(" no. : 12 34-56 78")[1] == "12 34-56 78"
