"""Stages of the corpus pipeline on made-up rows."""

import random

import pytest

import corpus_pipeline

# Columns beyond those of a document table, named like ones that the stages use inside.
EXTRA = "id long, use int, _row string, size long, lang_pred string"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 9))) for _ in range(words))


def documents(spark, texts: dict[int, str | None]):
    rows = [(i, t, "en", f"source{i % 2}", len(t or ""), 7, 7, "x", 7, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {EXTRA}")


def test_documents_stay_when_no_language_is_labelled(spark):
    texts = ["the cat", "日本", "", None, "12 _ ! ①"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    rows = corpus_pipeline.identify_language(spark, docs, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(0, "the cat", None), (1, "日本", None)]


def test_one_document_of_each_group_of_near_copies_stays(spark):
    copy = prose(1, 300)
    docs = documents(spark, {4: copy, 2: copy, 9: copy + " end", 3: prose(2, 300), 5: None})
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [2, 3, 5]


def test_the_first_copy_of_a_passage_stays(spark):
    passage, own = prose(3, 51), {i: prose(10 + i, 90) for i in range(5)}
    clean = "\ufffd é " + prose(4, 200)
    docs = documents(spark, {0: clean, 1: f"{own[1]} {passage} {own[0]}", 2: f"é{passage}é {own[2]}", 3: passage, 4: None, 5: own[3]})
    result = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    rows = {r.doc_id: r for r in result.collect()}
    assert result.columns == docs.columns and all(r.n_chars == len(r.text) for r in rows.values())
    assert rows[0].text == clean and passage in rows[1].text and rows[5].text == own[3]
    assert rows[2].text == f"éé {own[2]}" and 3 not in rows


def test_every_mixed_text_is_a_continuous_part_of_its_document(spark):
    texts = {i: prose(i, 40 + 60 * i) for i in range(12)}
    docs = documents(spark, texts | {20: None, 21: " "})
    result = corpus_pipeline.mix_sources(spark, docs, "")
    rows = result.collect()
    assert result.columns == docs.columns and all(r.text in texts[r.doc_id] for r in rows)
    total = sum(len(t.split()) for t in texts.values())
    assert sum(len(r.text.split()) for r in rows) == pytest.approx(1.5 * total, rel=0.1)


def test_tokens_decode_to_the_text(spark):
    texts = {1: "the cat sat on the mat", 2: "", 3: prose(5, 4000)}
    rows = {r.doc_id: r for r in corpus_pipeline.encode_tokens(spark, documents(spark, texts), "").collect()}
    # The tokenizer marks the ends of words and sets a blank between tokens.
    assert {i: "".join(r.text.split()).replace("</w>", " ").split() for i, r in rows.items()} == {i: t.split() for i, t in texts.items()}
    assert all(len(r.ids) == 4 * r.n_tokens for r in rows.values())
