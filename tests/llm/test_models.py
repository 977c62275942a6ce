"""Held-out accuracy of the models, on texts made up for the tests."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import domain_score, quality, set_trie, toxicity


@pytest.fixture(scope="module")
def judged(spark):
    """Clean texts, texts with one of three invented insults, and texts of symbols."""
    dice = np.random.default_rng(4)
    words = ["".join(dice.choice(list("aeioulnrst"), 5)) for _ in range(300)]
    rows = []
    for key in range(900):
        text = list(dice.choice(words, 40))
        if key % 3 == 1:
            text[7] = ["grumbuck", "zwackel", "pfuimp"][key % 9 // 3]
        if key % 3 == 2:
            text = [f"{word}%%%" for word in text]
        rows.append((key, " ".join(text), int(key % 3 != 2), int(key % 3 == 1)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, quality int, toxic int").cache()


def test_toxicity_on_held_out_texts(judged, docs, no_docs, rows):
    model = toxicity.fit(judged, judged)
    unseen = toxicity.add_toxicity(judged, model).where(toxicity.held_out(F.col("doc_id"))).collect()
    right = [(row["score"] >= toxicity.THRESHOLD) == bool(row["toxic"]) for row in unseen]
    assert len(right) > 150 and np.mean(right) > 0.97
    scores = [row["score"] for row in toxicity.add_toxicity(docs, model).collect()]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    untaught = toxicity.fit(no_docs, judged)
    assert toxicity.add_toxicity(docs, untaught).agg(F.max("score")).first()[0] < 0.01


def test_quality_on_held_out_texts(judged, docs, rows):
    model = quality.fit(judged, quality.grades(judged))
    assert list(model.thresholds) == sorted(model.thresholds)
    unseen = quality.add_quality(judged, model).where(toxicity.held_out(F.col("doc_id"))).collect()
    assert np.mean([(row["reaches"][0] >= 0.5) == bool(row["quality"]) for row in unseen]) > 0.97
    assert all(row["reaches"][0] >= row["reaches"][1] for row in unseen)
    assert quality.add_quality(docs, model).count() == len(rows)
    assert quality.good_documents(docs, model).columns == docs.columns


def test_domain_score_prefers_the_target(judged, docs, no_docs, rows):
    target = judged.where("quality = 0 AND doc_id % 2 = 0")
    scored = domain_score.score_documents(judged, target).join(judged, "doc_id").where("doc_id % 2 = 1")
    means = {row["quality"]: row["mean"] for row in scored.groupBy("quality").agg(F.avg("difference").alias("mean")).collect()}
    assert means[0] < means[1]
    odd = domain_score.score_documents(docs, docs.where("doc_id < 3"))
    assert odd.count() == len(rows) and odd.where("isnan(difference) OR difference IS NULL").isEmpty()
    assert domain_score.score_documents(no_docs, no_docs).count() == 0


def test_domain_score_counts_every_word_and_pair(docs, rows):
    space = " \t\n\x0b\x0c\r"
    texts = [(key, "".join(" " if one in space else one for one in (text or "").lower()).split(" ")) for key, text, *_ in rows]
    texts = [(key, [word for word in words if word]) for key, words in texts]
    models = []
    for members in ([words for key, words in texts if key in (1, 7, 12)], [words for _, words in texts]):
        models.append((Counter(word for words in members for word in words), Counter(pair for words in members for pair in zip(words, words[1:]))))
    distinct, expected = len(models[1][0]), []
    for key, words in texts:
        means = []
        for (singles, pairs), own in zip(models, (key in (1, 7, 12), 1)):
            loss = 0.0
            for before, word in zip([None, *words], words):
                alone = (max(singles[word] - own, 0) + 0.1) / (singles.total() + 0.1 * distinct)
                context = max(singles[before] - own, 0) if before else 0
                together = min(max(pairs[before, word] - own, 0), context)
                loss -= math.log((together + 20 * alone) / (context + 20))
            means.append(loss / max(len(words), 1))
        expected.append((key or 0, len(words), *means))
    found = domain_score.score_documents(docs, docs.where("doc_id IN (1, 7, 12)")).collect()
    found = sorted((row["doc_id"] or 0, row["n_words"], row["target_loss"], row["background_loss"]) for row in found)
    assert np.allclose(found, sorted(expected))


def test_trie_connects_what_pairs_connect():
    dice = np.random.default_rng(2)
    sets = []
    for _ in range(12):
        base = dice.integers(0, 500, dice.integers(1, 50))
        for _ in range(5):
            changed = base.copy()
            count = dice.integers(0, len(base) // 4 + 1)
            changed[:count] = dice.integers(0, 500, count)
            sets.append(np.unique(changed))
    trie = set_trie.SetTrie(sets, [len(one) for one in sets])
    groups = list(range(len(sets)))
    for number, one in enumerate(sets):
        trie.search(number)
        trie.add(number)
        for other in range(number):
            common = len(np.intersect1d(one, sets[other]))
            if 100 * common >= 80 * (len(one) + len(sets[other]) - common):
                old, new = groups[number], groups[other]
                groups = [new if group == old else group for group in groups]
    for one in range(len(sets)):
        for other in range(one):
            assert (groups[one] == groups[other]) == (trie.find(one) == trie.find(other))
