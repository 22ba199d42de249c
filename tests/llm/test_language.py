"""Test language identification against naive Bayes on unhashed n-grams, and check held-out accuracy."""

import math
import re
import zlib
from collections import Counter

import pytest

from forecourt.llm import queries
from forecourt.llm.language import (
    NgramHasher,
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from forecourt.llm.recipe import read_table
from tests.helpers import assert_rows_equal, data_dir, make_df, collect_sorted_rows
from tests.llm.corpora import (
    collect_by_id,
    make_empty_documents,
    generate_text,
    make_dirty_documents,
)

LABELLED_TEXTS = [
    (generate_text(n, 12, lang), lang)
    for n, lang in enumerate(["en", "en", "de", "fr"] * 2)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "xx"), (generate_text("unlabelled", 50), None)]
    return train_language_model(
        make_df(spark, LABELLED_TEXTS + invalid_rows, "text string, lang string"),
        NgramHasher(3, 22),
    )


def extract_ngrams(text: str) -> list[str]:
    padded = " " + re.sub(r"[\W\d_]", " ", text.lower()) + "  "
    return [
        gram
        for start in range(len(text) + 1)
        for n in (1, 2, 3)
        if (gram := padded[start : start + n]).strip()
    ]


def reference_naive_bayes(text: str) -> tuple[str, float]:
    scores = {}
    for lang, doc_count in Counter(lang for _, lang in LABELLED_TEXTS).items():
        counts = Counter(
            gram
            for example, label in LABELLED_TEXTS
            if label == lang
            for gram in extract_ngrams(example)
        )
        log_likelihood = sum(
            math.log(0.99 * counts[gram] / counts.total() + 0.01 / 2**22)
            for gram in extract_ngrams(text)
        )
        scores[lang] = doc_count * math.exp(log_likelihood / 3)
    return max(scores, key=scores.get), max(scores.values()) / sum(scores.values())


def test_scores_match_naive_bayes_posterior(spark, model):
    texts = make_df(
        spark, zip(["n", "E", "in", "t, 12 e!", "nt", "ung é", "x"]), "text string"
    )
    for text, lang, score in collect_sorted_rows(identify_language(texts, model)):
        expected_lang, posterior = reference_naive_bayes(text)
        assert (lang, score) == (expected_lang, pytest.approx(posterior, rel=1e-4))


def test_handles_dirty_rows_and_scores_long_text_in_full(spark, model):
    mostly_german = (
        generate_text(1, 20_000, "en") + " " + generate_text(2, 60_000, "de")
    )
    docs, _ = make_dirty_documents(
        spark, [generate_text(3, 9, "fr").upper(), mostly_german, "12 + 3 😀"]
    )
    predictions_df = identify_language(docs, model).select("text", "lang_pred", "score")
    predictions = {
        text: prediction for text, *prediction in collect_sorted_rows(predictions_df)
    }
    assert (
        predictions[mostly_german] == ["de", 1.0]
        and predictions[generate_text(3, 9, "fr").upper()][0] == "fr"
    )
    assert all(
        predictions[text] == ["und", 0.0] for text in (None, "", " \t\n", "12 + 3 😀")
    )

    filtered_docs = filter_by_language_score(docs, model, min_score=0.9)
    expected = [
        row
        for row in collect_sorted_rows(docs.select("text", "doc_id", "score"))
        if predictions[row[0]][1] >= 0.9
    ]
    assert (
        filtered_docs.columns == docs.columns
        and collect_sorted_rows(filtered_docs.select("text", "doc_id", "score"))
        == expected
    )


def test_filter_keeps_alphabetic_texts_when_corpus_is_unlabelled(spark, caplog):
    docs = make_df(
        spark,
        enumerate([generate_text(1, 20), "é", None, "", "1 2 3"]),
        "doc_id long, text string, lang string",
    )
    assert_rows_equal(
        filter_by_language_score(docs, train_language_model(docs)).select("doc_id"),
        [(0,), (1,)],
    )
    assert "no language" in caplog.text


def test_breaks_ties_alphabetically_by_language(spark):
    tied_docs = make_df(
        spark, [("same", "b"), ("same", "a")], "text string, lang string"
    )
    assert_rows_equal(
        identify_language(tied_docs, train_language_model(tied_docs)).select(
            "lang_pred", "score"
        ),
        [("a", 0.5)] * 2,
    )


def test_handles_empty_corpus_and_empty_training_set(spark, model):
    assert identify_language(make_empty_documents(spark), model).isEmpty()
    empty_model = train_language_model(make_empty_documents(spark))
    assert_rows_equal(
        identify_language(make_df(spark, [("text",)], "text string"), empty_model),
        [("text", "und", 0.0)],
    )


def test_held_out_accuracy_meets_threshold(spark):
    folder = data_dir("sf0.01")
    labels = dict(
        collect_sorted_rows(
            read_table(spark, folder, "documents").select("doc_id", "lang")
        )
    )
    rows = collect_by_id(queries.language_predictions(spark, folder))
    held_out = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    assert held_out == [doc_id for doc_id in labels if rows[doc_id]["held_out"]]
    assert sum(
        rows[doc_id]["lang_pred"] == labels[doc_id] for doc_id in held_out
    ) >= 0.95 * len(held_out)
