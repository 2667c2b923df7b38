from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from featureyard.llm import jobs
from featureyard.llm.language import Encoder, fit_language_model
from featureyard.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    table,
    very_long_text,
)
from tests.support import collect_column, rows


def fit_model(spark, examples):
    return fit_language_model(table(spark, examples, "text string, lang string"))


def predict_languages(model, docs):
    return docs.select("doc_id", model.identify("text").alias("guess")).select(
        "doc_id", "guess.*"
    )


def test_held_out_accuracy(spark, medium_dir):
    predictions = jobs.identify_languages(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    held_out = rows(predictions.filter("held_out"), "lang", "lang_pred", "score")
    assert len(held_out) > 200 and all(0 <= score <= 1 for *_, score in held_out)
    assert sum(lang == predicted for lang, predicted, _ in held_out) >= 0.98 * len(
        held_out
    )


def test_profile_is_sum_of_products_of_rotated_letter_vectors():
    encoder = Encoder(dimensions=128)
    letters = "\0abab\0abab\0ébab\0"

    def encode_char(char, rotations):
        return np.roll(encoder.bind(np.array([[ord(char)]]))[0], 8 * rotations)

    trigrams = Counter(zip(letters, letters[1:], letters[2:]))
    expected = sum(
        n.bit_length() * encode_char(a, 2) * encode_char(b, 1) * encode_char(c, 0)
        for (a, b, c), n in trigrams.items()
    )
    profiles = encoder.profiles(
        pa.array(["12", "Abab, abab... ÉBAB", None]), np.arange(3), 3
    )
    assert np.array_equal(profiles, [0 * expected, expected, 0 * expected])


def test_scores_match_cosine_similarity_to_language_prototypes(spark):
    def build_profile(text):
        letters = f" {' '.join(text.split())} ".replace(" ", "\0")
        trigrams = Counter(zip(letters, letters[1:], letters[2:]))
        return sum(
            n.bit_length() * Encoder().bind(np.array([list(map(ord, trigram))]))[0]
            for trigram, n in trigrams.items()
        )

    def cosine_similarity(a, b):
        return float(a @ b / np.linalg.norm(a) / np.linalg.norm(b))

    alphabets = {"aa": "aeiou", "bb": "tnsrl", "cc": "aeitnxy"}
    examples = [
        (generate_text(seed, 40, letters), lang)
        for lang, letters in alphabets.items()
        for seed in range(4)
    ]
    prototypes = {
        lang: sum(build_profile(text) for text, label in examples if label == lang)
        for lang in alphabets
    }
    texts = [
        *[generate_text(9, 25, letters) for letters in ("aeio", "nsr", "atx")],
        very_long_text(),
    ]
    best_matches = [
        max(
            (cosine_similarity(profile, vector), lang)
            for lang, vector in prototypes.items()
        )
        for profile in map(build_profile, texts)
    ]
    assert rows(
        predict_languages(fit_model(spark, examples), create_documents_df(spark, texts))
    ) == [
        (doc_id, lang, pytest.approx(score, abs=1e-5))
        for doc_id, (score, lang) in enumerate(best_matches)
    ]


def test_handles_edge_case_texts_and_training_rows(spark):
    model = fit_model(
        spark,
        [
            (generate_text(0, 300), "aa"),
            (generate_text(1, 300, "語言文字"), "zz"),
            (None, "nn"),
            ("1", "nn"),
            ("q", None),
        ],
    )
    assert model.languages == ("aa", "zz")
    texts = [*EDGE_CASE_TEXTS, "123 !?", "a", generate_text(2, 9, "語言文字")]
    predictions = rows(predict_languages(model, create_documents_df(spark, texts)))
    assert [lang == "und" for _, lang, _ in predictions] == [
        not any(map(str.isalpha, text or "")) for text in texts
    ]
    assert predictions[0] == (0, "und", 0.0) and predictions[-1][1] == "zz"


def test_breaks_ties_alphabetically_and_preserves_duplicate_rows(spark):
    model = fit_model(spark, [("same text", "bb"), ("same text", "aa")])
    predictions = predict_languages(
        model, table(spark, [(1, "same text"), (1, "same text"), (None, "SAME TEXT")])
    )
    assert collect_column(predictions, "lang_pred") == ["aa"] * 3 and collect_column(
        predictions, "score"
    ) == pytest.approx([1] * 3)


def test_handles_empty_input(spark):
    model = fit_model(spark, [])
    assert rows(predict_languages(model, create_documents_df(spark, ["text"]))) == [
        (0, "und", 0.0)
    ]
    assert predict_languages(model, create_documents_df(spark, [])).isEmpty()
