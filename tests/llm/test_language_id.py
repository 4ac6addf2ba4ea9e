import numpy as np
import pytest

from quern.llm.language_id import (
    drop_unidentified,
    fit_language_model,
    identify_language,
    ngram_presence_matrix,
)
from quern.llm.queries import predicted_languages
from tests.llm.support import DOCS_SCHEMA, generate_text, stored
from tests.support import assert_rows, rows_of

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "aa": "ka lo mi ne su",
    "bb": "sch ung er ie tz",
    "cc": "при вет мир да ко",
    "dd": "eau qu ou é ch",
}


@pytest.fixture(scope="module")
def labelled(table):
    rows = [
        (n, generate_text(n, 40, SYLLABLES[lang]), lang)
        for n, lang in enumerate(["aa"] * 300 + [*SYLLABLES] * 4)
    ]
    return table(
        LABELLED_SCHEMA,
        *rows,
        (None, "no label", None),
        (None, None, "ee"),
        (None, "123", "ff"),
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, sample_rows=80, landmarks=24)


def test_kernel_counts_shared_ngrams():
    texts = ["A cat sat", "the CAT", "x", ""]
    padded = [f" {text.lower()} " for text in texts]
    ngrams = [
        {text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}
        for text in padded
    ]
    matrix = ngram_presence_matrix(texts).astype(int)
    assert (matrix @ matrix.T).tolist() == [
        [len(a & b) for b in ngrams] for a in ngrams
    ]


def test_model_is_independent_of_partitioning(labelled, model):
    refitted = fit_language_model(labelled.repartition(5), sample_rows=80, landmarks=24)
    assert model.languages == refitted.languages == list(SYLLABLES)
    assert np.allclose(model.weights, refitted.weights, atol=1e-5)


def test_classifies_edge_cases_and_uses_end_of_long_text(table, model):
    long_text = "1 " * 300_000 + generate_text(1, 200, SYLLABLES["cc"])
    expected = {
        None: "und",
        "": "und",
        "12 ?! 🙂": "und",
        "Tzieschung": "bb",
        long_text: "cc",
    }
    rows = rows_of(
        identify_language(
            table(DOCS_SCHEMA, *((None, text) for text in [*expected, ""])), model
        )
    )
    assert [(text, lang) for _, text, lang, _ in rows] == [
        *expected.items(),
        ("", "und"),
    ]
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1 for *_, lang, score in rows
    )


def test_drops_undetermined_and_mixed_language_texts(table, model):
    monolingual_rows = [(1, generate_text(1, 9, SYLLABLES["dd"]))] * 2
    mixed_text = " ".join(
        generate_text(1, 40, syllables) for syllables in SYLLABLES.values()
    )
    assert_rows(
        drop_unidentified(
            table(
                DOCS_SCHEMA, *monolingual_rows, (2, None), (3, "404"), (4, mixed_text)
            ),
            model,
        ),
        monolingual_rows,
    )


def test_predicts_undetermined_without_training_labels(table):
    docs = table(LABELLED_SCHEMA, (1, "some words", None))
    assert_rows(
        identify_language(docs, fit_language_model(docs)),
        [(1, "some words", None, "und", 0.0)],
    )


def test_held_out_accuracy(spark, data_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in stored(data_dir, "documents")}
    rows = rows_of(predicted_languages(spark, data_dir))
    is_correct = [
        lang == labels[doc_id] for doc_id, held_out, lang, _ in rows if held_out
    ]
    assert len(rows) == len(labels) and 0.15 < len(is_correct) / len(rows) < 0.25
    assert np.mean(is_correct) >= 0.98
