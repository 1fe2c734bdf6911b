"""Test language identification on held-out synthetic text, including within a language family."""

import random
import zlib

from bedledger.llm import queries
from bedledger.llm.language_id import fit_language_model, identify_languages
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpus import create_documents_df

SYLLABLES = {
    "da": "en er de til sk og af æ",
    "nb-NO": "en er de til sk og av kj",
    "sv": "en er de till sk och av ä",
    "pt": "de os as ção nh que lh ã",
    "es": "de os as ción ñ que ll í",
    "xx": "ка ни то ра",
}


def generate_text(language: str, seed: int) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(25)
    )


def test_held_out_accuracy_on_sample_corpus(spark, corpus_folder):
    docs_df = queries.read(spark, corpus_folder).select("doc_id", "lang")
    rows = queries.languages(spark, corpus_folder).join(docs_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out_matches = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(held_out_matches) >= 0.98 * len(held_out_matches) > 200


def test_distinguishes_languages_within_a_family(spark):
    def generate_rows(seeds: range) -> list[tuple]:
        samples = (
            (generate_text(lang, seed), lang) for lang in SYLLABLES for seed in seeds
        )
        return [(doc_id, *sample) for doc_id, sample in enumerate(samples)]

    model = fit_language_model(
        create_documents_df(spark, generate_rows(range(200))), rows_per_language=60
    )
    assert model.families.candidates == ("(xx)", "germanic", "romance")
    assert {
        family: len(classifier.weights)
        for family, classifier in model.languages.items()
    } == {
        "germanic": 3,
        "romance": 1,
        "(xx)": 0,
    }
    held_out_rows = generate_rows(range(200, 240))
    unlabelled_df = create_documents_df(
        spark, [(doc_id, text) for doc_id, text, _ in held_out_rows]
    )
    predictions_df = identify_languages(unlabelled_df, model).select(
        "doc_id", "lang_pred"
    )
    assert_same_rows(
        predictions_df, [(doc_id, lang) for doc_id, _, lang in held_out_rows]
    )


def test_predicts_sole_training_language_or_undetermined_without_labels(spark):
    docs_df = create_documents_df(
        spark, [(1, "some words", "en"), (2, "andere Wörter", None)]
    )
    for train_df, expected in (
        (docs_df, ("en", 1.0)),
        (docs_df.filter("lang IS NULL"), ("und", 0.0)),
    ):
        predictions_df = identify_languages(docs_df, fit_language_model(train_df))
        assert collect_tuples(predictions_df, "lang_pred", "score") == [expected] * 2


def test_duplicate_training_rows_do_not_affect_predictions(spark):
    rows = [(None, generate_text(lang, 0), lang) for lang in ("da", "sv", "pt")]
    model = fit_language_model(
        create_documents_df(spark, rows * 2000), rows_per_language=5
    )
    predictions_df = identify_languages(create_documents_df(spark, rows), model)
    assert collect_tuples(predictions_df, "lang_pred") == [("da",), ("sv",), ("pt",)]


def test_handles_edge_case_rows(odd_docs, odd_rows):
    predictions = identify_languages(odd_docs, fit_language_model(odd_docs)).collect()
    for row, (doc_id, text, *_) in zip(predictions, odd_rows, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert row.doc_id == doc_id
        assert row.lang_pred in (("de", "en", "zh") if has_letter else ("und",))
        assert 0 <= row.score <= has_letter
