"""Test language identification on held-out documents and two synthetic languages."""

import random
import zlib

import pytest

from stewardry.llm.language import LanguageModel, train_language_model
from stewardry.llm.queries import document_languages
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_df,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, sample_dir

LABELLED_SCHEMA = "doc_id long, text string, lang string"
VOCABULARY = {
    "hi": random_text(1, 300, "eistkp").split(),
    "lo": random_text(2, 300, "aoümbdg").split(),
}


def say(lang, num_words, seed=0):
    return " ".join(random.Random(seed).choices(VOCABULARY[lang], k=num_words))


def predict_languages(spark, model, texts, **options):
    predictions = make_df(spark, enumerate(texts)).select(
        "doc_id", model.identify(**options)
    )
    return [
        (prediction.lang, prediction.rejected)
        for _, prediction in sorted(predictions.collect())
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = [(n, say("lo", 60, n), "lo") for n in range(300)]
    docs += [(None, say("hi", 200, n), "hi") for n in range(6)] * 2
    docs += [(1, None, "void"), (2, "12 34", "digits"), (3, say("hi", 50), None)]
    train_df = with_conflicting_columns(make_df(spark, docs, LABELLED_SCHEMA))
    return train_language_model(train_df, sample_docs=20, dictionary_bytes=1500)


def test_dictionaries_respect_size_limit_and_skip_languages_without_words(model):
    assert list(model.dictionaries) == ["lo", "hi"]
    for lang, dictionary in model.dictionaries.items():
        assert len(dictionary) <= 1501 and set(dictionary.decode().split()) <= set(
            VOCABULARY[lang]
        )


def test_prediction_uses_full_text_and_ignores_case_and_punctuation(spark, model):
    mostly_hi = f"{say('lo', 2000)} {say('hi', 60_000)}"
    texts = [say("hi", 6, 99), say("lo", 6, 99).upper().replace(" ", "!! "), mostly_hi]
    assert predict_languages(spark, model, texts) == [
        ("hi", False),
        ("lo", False),
        ("hi", False),
    ]


def test_non_alphabetic_text_is_undetermined_and_unknown_language_is_rejected(
    spark, model
):
    texts = [None, "", " 12 + ½ 🙂", "совсем другой язык"]
    assert predict_languages(spark, model, texts) == [("und", True)] * 3 + [
        ("lo", True)
    ]


def test_rejects_tied_scores_and_accepts_single_language(spark, model):
    dictionary = model.dictionaries["hi"]
    tied_model = LanguageModel({"b": dictionary, "a": dictionary})
    monolingual_model = LanguageModel({"hi": dictionary})
    assert predict_languages(spark, tied_model, [say("hi", 40)]) == [("b", True)]
    assert predict_languages(spark, monolingual_model, [say("hi", 40)]) == [
        ("hi", False)
    ]


def test_rejects_mixed_language_text_only_when_keep_mixed_is_false(spark, model):
    mixed_texts = [
        f"{say('hi', 150)}\n\n{say('lo', num_words)}" for num_words in range(50, 400, 5)
    ]
    strict_predictions = predict_languages(spark, model, mixed_texts, keep_mixed=False)
    assert (strict_predictions[0], strict_predictions[-1]) == (
        ("hi", False),
        ("lo", False),
    )
    assert any(rejected for _, rejected in strict_predictions)
    assert predict_languages(spark, model, mixed_texts) == [
        (lang, False) for lang, _ in strict_predictions
    ]


def test_rejects_multiline_text_in_unknown_language(spark, model):
    texts = ["\n".join(random_text(seed, 8) for seed in range(50)), "ª\n\n"]
    assert [rejected for _, rejected in predict_languages(spark, model, texts)] == [
        True,
        True,
    ]


def test_drop_rejected_preserves_duplicate_rows_and_all_columns(spark, model):
    valid_docs = [(1, say("hi", 30)), (1, say("hi", 30)), (None, say("lo", 30))]
    df = with_conflicting_columns(make_df(spark, [*valid_docs, (2, None), (3, "...")]))
    assert to_multiset(model.drop_rejected(df)) == to_multiset(
        (*doc, *CONFLICTING_COLUMNS) for doc in valid_docs
    )


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = train_language_model(make_df(spark, [], LABELLED_SCHEMA))
    assert (
        predict_languages(spark, model, ["word"]) == [("und", True)]
        and predict_languages(spark, model, []) == []
    )


def test_query_has_high_held_out_accuracy_and_low_rejection_rate(spark):
    labels = dict(read_sample_rows("documents", "doc_id", "lang"))
    rows = document_languages(spark, sample_dir("sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) >= 0.99 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert sum(row.rejected for row in rows) <= 0.01 * len(rows)


def test_query_excludes_held_out_documents_from_training(spark, tmp_path):
    labels = ["hi" if zlib.crc32(b"%d" % n) % 4 == 2 else "lo" for n in range(40)]
    docs = make_df(
        spark,
        [(n, say(lang, 50, n), lang) for n, lang in enumerate(labels)],
        LABELLED_SCHEMA,
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert set(to_multiset(document_languages(spark, str(tmp_path)), "lang_pred")) == {
        ("lo",)
    }
