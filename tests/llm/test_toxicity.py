"""Test toxicity scoring on held-out documents. The insults and group names are synthetic."""

import random
import zlib

import pytest

from stewardry.llm.queries import toxicity_scores
from stewardry.llm.toxicity import train_toxicity_model
from tests.llm.corpus import (
    make_edge_case_docs,
    make_df,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import sample_dir

LABELS_SCHEMA = "doc_id long, toxic int"
FILLER = random_text(0, 300).split()


def make_labelled_docs(phrase_labels, count):
    """Return documents of harmless filler words followed by a random phrase, and their labels."""
    rng = random.Random(0)
    sampled_phrases = rng.choices(list(phrase_labels), k=count)
    docs = [
        (n, " ".join([*rng.sample(FILLER, 12), phrase]))
        for n, phrase in enumerate(sampled_phrases)
    ]
    return docs, [
        (n, phrase_labels[phrase]) for n, phrase in enumerate(sampled_phrases)
    ]


def scores(spark, model, texts):
    scored_df = make_df(spark, enumerate(texts)).select("doc_id", model.score())
    return [score for _, score in sorted(scored_df.collect())]


@pytest.mark.parametrize(
    "phrases",
    [
        {"vermin zorbs": 1, "vermin barns": 0, "kind zorbs": 0, "kind barns": 0},
        {"vermin zorbs": 1, "vermin barns": 0, "warm zorbs": 0, "warm barns": 1},
        {"vermin vermin": 1, "vermin": 0, "barns": 0, "barns barns": 0},
    ],
    ids=["insult with group", "no additive weights exist", "a word with itself"],
)
def test_model_learns_word_pairs(spark, phrases):
    docs, labels = make_labelled_docs(phrases, 1200)
    model = train_toxicity_model(
        make_df(spark, docs), make_df(spark, labels[:1000], LABELS_SCHEMA)
    )
    held_out_scores = scores(spark, model, [text for _, text in docs[1000:]])
    assert (
        sum(
            (score > 0.5) == label
            for score, (_, label) in zip(held_out_scores, labels[1000:])
        )
        >= 196
    )


def test_detects_insult_at_end_of_long_text_with_small_sample_and_edge_case_rows(spark):
    docs, labels = make_labelled_docs(
        {"blockhead": 1, "friend": 0, "tree": 0, "cloud": 0}, 900
    )
    labels += [(None, 1), (3, None), (5000, 1), labels[20], labels[20]]
    docs_df = with_conflicting_columns(
        make_df(spark, docs[10:] + make_edge_case_docs())
    )
    model = train_toxicity_model(
        docs_df,
        make_df(spark, labels, LABELS_SCHEMA),
        sample_docs=150,
        sample_terms=10**6,
    )
    long_text = " ".join(FILLER * 100)
    clean_score, toxic_score, null_score, empty_score = scores(
        spark, model, [long_text, f"{long_text} “BLOCKHEAD!”", None, ""]
    )
    assert (
        clean_score < 0.1 and toxic_score > 0.5 and 0 < null_score == empty_score < 0.1
    )


def test_empty_training_set_gives_constant_low_score(spark):
    model = train_toxicity_model(make_df(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert scores(spark, model, ["anything", None]) == pytest.approx([0.1, 0.1])
    assert scores(spark, model, []) == []


def test_query_meets_per_class_recall_on_held_out_documents(spark):
    rows_by_id = {
        row.doc_id: row for row in toxicity_scores(spark, sample_dir("sf0.1")).collect()
    }
    assert len(rows_by_id) == len(
        read_sample_rows("documents", "doc_id", scale="sf0.1")
    )
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = read_sample_rows("labels", "doc_id", "toxic", scale="sf0.1")
    for label, min_recall in ((1, 0.9), (0, 0.995)):
        predictions = [
            rows_by_id[n].predicted
            for n, toxic in labels
            if toxic == label and rows_by_id[n].held_out
        ]
        assert predictions.count(label) / len(predictions) >= min_recall


def test_query_excludes_held_out_labels_from_training(spark, tmp_path):
    docs, labels = make_labelled_docs({"blockhead": 1, "friend": 0}, 400)
    held_out_labels = [
        label for label in labels if zlib.crc32(b"%d" % label[0]) % 4 == 2
    ]
    make_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, held_out_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert toxicity_scores(spark, str(tmp_path)).select("score").distinct().count() == 1
