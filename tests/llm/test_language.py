"""Tests that compression-based language identification classifies unseen texts and rejects unknown languages."""

from __future__ import annotations

import re

import pytest
import zstandard
from pyspark.sql import functions as F

from tests.llm.corpora import SYLLABLES, create_documents_df, generate_text
from tests.support import frame, collect_sorted_tuples
from touchmark.llm.language import (
    LanguageModel,
    drop_unidentified,
    identify_language,
    train_language_id_model,
)
from touchmark.llm.queries import document_languages, read_table


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(seed, 200, lang), lang)
        for lang in SYLLABLES
        for seed in range(100, 130)
    ]
    rows += [("123", "digits"), (None, "nothing"), ("words", None)]
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_id_model(labelled)


def predict_languages(spark, model, texts) -> list[tuple]:
    predictions_df = identify_language(
        create_documents_df(spark, texts).coalesce(1), model
    )
    return [
        row[1:]
        for row in collect_sorted_tuples(
            predictions_df, "doc_id", "language.lang", "language.rejected"
        )
    ]


def test_held_out_accuracy(spark, sample):
    predictions = frame(
        document_languages(spark, sample).join(
            read_table(spark, sample, "documents"), "doc_id"
        )
    )
    held_out = predictions[predictions.held_out]
    assert (
        predictions.score.between(0, 1).all()
        and 0.2 < predictions.held_out.mean() < 0.3
    )
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() > 0.98 and held_out.rejected.mean() < 0.02


def reference_compressed_size(text: str, dictionary_content: bytes) -> int:
    """Return the number of bytes that a short text's letters add to a zstandard frame using the given dictionary."""
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_content.rjust(8) + b" ", zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters.from_level(
        5, source_size=4096, dict_size=len(dictionary), min_match=4
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    padding = bytes(24)
    normalized_text = re.sub(r"[\W\d_]+", " ", text.lower())
    return len(compress(f" {normalized_text} ".encode() + padding)) - len(
        compress(b" " + padding)
    )


def test_predictions_match_zstandard_reference(spark, model):
    texts = [
        generate_text(seed, 1 + seed, lang).title()
        for seed in range(40)
        for lang in SYLLABLES
    ]
    texts += [
        f"{generate_text(1, 40)} {generate_text(2, n_words, 'south')}"
        for n_words in range(30, 90, 5)
    ] + ["qwxz pqhd 77 bbqz"]
    predictions_df = identify_language(
        create_documents_df(spark, texts).coalesce(1), model
    )
    for (_, *prediction), text in zip(
        collect_sorted_tuples(predictions_df, "doc_id", "language.*"),
        texts,
        strict=True,
    ):
        sizes = {
            lang: reference_compressed_size(text, content)
            for lang, content in model.dictionaries.items()
        }
        best, runner_up, _ = sorted(sizes.values())
        margin = 1 - best / runner_up
        gain = max(1 - best / reference_compressed_size(text, b""), 0)
        assert prediction == pytest.approx(
            [min(sizes, key=sizes.get), margin, gain, max(margin, gain) < 0.02]
        )


@pytest.mark.parametrize("every", [50, 2])
def test_merges_label_aliases_without_dropping_documents(spark, sample, every):
    docs = read_table(spark, sample, "documents")
    relabelled_df = docs.withColumn(
        "lang", F.expr(f"if(lang = 'en' AND doc_id % {every} = 0, 'EN', lang)")
    )
    merged_model = train_language_id_model(relabelled_df)
    assert [{*pair} for pair in merged_model.aliases.items()] == [{"en", "EN"}] and len(
        merged_model.dictionaries
    ) == 4
    english_df = docs.filter("lang = 'en'")
    assert (
        drop_unidentified(english_df, merged_model).count() >= 0.99 * english_df.count()
    )


def test_prediction_uses_full_text(spark, model):
    mixed_text = (
        generate_text(1, 1000, "north") + " " + generate_text(2, 20_000, "south")
    )
    assert predict_languages(
        spark, model, [generate_text(3, 12, "east").upper(), mixed_text]
    ) == [("east", False), ("south", False)]


def test_rejects_texts_in_unknown_languages(spark, model):
    assert list(model.dictionaries) == ["east", "north", "south"]
    texts = [None, "", "12 + 3 \u0301", "αυτό δεν το έμαθε ποτέ κανείς εδώ"]
    assert predict_languages(spark, model, texts) == [
        ("und", True),
        ("und", True),
        ("und", True),
        ("east", True),
    ]


def test_single_language_and_empty_models(spark, model, no_docs):
    single_language_model = LanguageModel({"south": model.dictionaries["south"]})
    texts = [generate_text(1, 50, "south"), generate_text(1, 50, "east")]
    assert predict_languages(spark, single_language_model, texts) == [
        ("south", False),
        ("south", True),
    ]
    assert (
        predict_languages(spark, train_language_id_model(no_docs), texts)
        == [("und", True)] * 2
    )


def test_sampling_is_deterministic_and_covers_all_languages(labelled):
    small_model = train_language_id_model(
        labelled, sample_bytes=1, dictionary_bytes=300
    )
    assert small_model == train_language_id_model(
        labelled.repartition(3), sample_bytes=1, dictionary_bytes=300
    )
    assert len(small_model.dictionaries) == 3 and all(
        250 < len(content) <= 300 for content in small_model.dictionaries.values()
    )


def test_handles_edge_case_rows(odd_docs, no_docs, model):
    identified_df = drop_unidentified(odd_docs, model)
    assert identified_df.columns == odd_docs.columns
    assert collect_sorted_tuples(identified_df, "doc_id", "language") == [
        (doc_id, "mine") for doc_id in (None, 1, 1, 2, 2, 6)
    ]
    assert drop_unidentified(no_docs, model).isEmpty()


def test_keeps_all_rows_when_no_labels_exist(odd_docs):
    unlabelled_df = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    assert collect_sorted_tuples(
        drop_unidentified(unlabelled_df, train_language_id_model(unlabelled_df))
    ) == collect_sorted_tuples(unlabelled_df)
