"""Held-out accuracy and odd texts, on languages made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import language_id

# Endings that mark each language; two families of two languages each.
ENDINGS = {"de": "ung heit lich", "en": "ing ness ly", "es": "ción dad mente", "fr": "tion eux ment", None: "ung heit lich"}


@pytest.fixture(scope="module")
def spoken(spark):
    """Invented words with the endings of each language; some rows do not state theirs."""
    dice, rows = np.random.default_rng(8), []
    stems = ["".join(dice.choice(list("aeioulnrst"), 4)) for _ in range(200)]
    for key in range(1000):
        lang = list(ENDINGS)[key % 5]
        words = [dice.choice(stems) + dice.choice(ENDINGS[lang].split()) for _ in range(dice.integers(5, 40))]
        rows.append((key, " ".join(words), lang, "x"))
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score string").cache()


def test_held_out_texts(spoken):
    found = language_id.add_language(spoken, language_id.fit(spoken, per_language=100))
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    unseen = found.where(language_id.held_out(F.col("doc_id"))).collect()
    right = [row["lang_pred"] == (row["lang"] or "de") for row in unseen]
    assert len(right) > 150 and np.mean(right) > 0.97
    assert all(0 <= row["score"] <= 1 for row in unseen)


def test_predictions_depend_on_the_text_only(spoken):
    contests = language_id.fit(spoken)
    moved = spoken.select((F.col("doc_id") + 5000).alias("doc_id"), F.lit("zz").alias("lang"), "text")
    one = language_id.add_language(spoken, contests).groupBy("lang_pred").count().collect()
    other = language_id.add_language(moved, contests).groupBy("lang_pred").count().collect()
    assert sorted(one) == sorted(other)


def test_each_letter_run_is_found_in_any_company():
    texts = ["A.", None, "", " 12 !", "é", "Straße, x", "\n\n", "a" * 3_000_000]
    together = list(language_id.ngrams(texts))
    assert [len(one) > 0 for one in together] == [True, False, False, False, True, True, False, True]
    for text, found in zip(texts, together):
        assert np.array_equal(found, next(language_id.ngrams([text])))
    assert len(together[0]) == 3 + 2 + 1  # " a "


def test_odd_texts_and_no_rows(spoken, docs, no_docs, rows):
    contests = language_id.fit(spoken)
    found = language_id.add_language(docs, contests).collect()
    assert len(found) == len(rows)
    for row in found:
        spoken_text = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] == "und") == (not spoken_text)
        assert row["score"] == 0 if not spoken_text else 0 < row["score"] <= 1
    assert language_id.add_language(no_docs, contests).count() == 0
    untaught = language_id.fit(no_docs)
    assert language_id.add_language(docs, untaught).where("lang_pred <> 'und'").isEmpty()
    one_language = language_id.fit(spoken.where("lang = 'fr'"))
    assert language_id.add_language(spoken, one_language).where("lang_pred <> 'fr'").isEmpty()
