"""Tests for deobfuscation and toxicity scoring. All insults and texts are synthetic."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from logtally.llm.corpus import read_corpus_table
from logtally.llm.deobfuscation import train_character_model
from logtally.llm.queries import toxicity_scores
from logtally.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpora import collect_by_id, make_corpus, empty_corpus, random_text
from tests.support import create_df, collect_rows

INSULTS = ["dolt", "oafish", "nitwit", "lummox"]
LABEL_SCHEMA = "doc_id long, toxic int"
OBFUSCATION_CASES = {
    "D0LT": "dolt",
    "d o l t": "dolt",
    "d.o.l.t!": "dolt!",
    "dooooolt": "dolt",
    "0@f1$h": "oafish",
    "n!tw1t,": "nitwit,",
    "nit-wit": "nitwit",
    "n 1 t w 1 7": "nitwit",
    "lummmmmox": "lummox",
    "l*mmox": "lummox",
    "o @ f i $ h": "oafish",
    "d\N{CYRILLIC SMALL LETTER O}lt": "dolt",
    "ｄｏｌｔ": "dolt",
    "d\u200bo\u200bl\u200bt": "dolt",
}
OBFUSCATORS = {
    "leetspeak": lambda word: word[0]
    + word[1:].translate(str.maketrans("aeiost", "431057")),
    "spaces": " ".join,
    "dots": ".".join,
    "stretching": lambda word: re.sub(
        "[aeiou]", lambda vowel: vowel[0] * 4, word, count=1
    ),
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        f"{random_text(rng, 20)} {rng.choice(INSULTS) * (doc_id % 3 == 0)} {random_text(rng, 20)}"
        for doc_id in range(600)
    ]
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(500)]
    labels += [labels[0], (501, None), (None, 1), (9999, 1), (-1, 0)]
    return train_toxicity(
        make_corpus(spark, texts)[0], create_df(spark, labels, LABEL_SCHEMA)
    )


@pytest.mark.parametrize("disguise", OBFUSCATION_CASES)
def test_restores_obfuscated_words(model, disguise):
    restored = model.characters.restore(pa.array([f"Bade {disguise}\ngohu"]))
    assert restored.to_pylist() == [f"bade {OBFUSCATION_CASES[disguise]} gohu"]


def test_restores_leetspeak_at_word_end_and_in_words_without_letters(spark, model):
    assert model.characters.restore(pa.array(["nitwi+ dol+"])).to_pylist() == [
        "nitwit dolt"
    ]
    char_model = train_character_model(make_corpus(spark, ["you sot"] * 50)[0])
    assert char_model.restore(pa.array(["you $0+"])).to_pylist() == ["you sot"]


def test_sample_corpus_model_restores_low_frequency_words(spark, medium_dir):
    documents = read_corpus_table(spark, medium_dir, "documents")
    char_model = train_character_model(documents)
    word_counts = Counter(
        word
        for (text,) in collect_rows(documents.select("text"))
        for word in text.split()
    )
    rare_words = [
        word
        for word in word_counts
        if re.fullmatch("[a-z]{5,}", word) and 10 <= word_counts[word] <= 40
    ]
    assert len(rare_words) > 100
    for name, obfuscate in OBFUSCATORS.items():
        restored = char_model.restore(pa.array(map(obfuscate, rare_words))).to_pylist()
        assert np.mean(np.array(restored) == rare_words) >= 0.9, name


def test_restores_word_after_very_long_symbol_run(model):
    (restored,) = model.characters.restore(
        pa.array(["*1*!" * 2000 + "a d0lt"])
    ).to_pylist()
    assert restored.endswith(" dolt")


def test_preserves_unobfuscated_text(model):
    texts = [
        random_text(random.Random(2), 500),
        "bade, gohu! (2024) 3.5",
        "",
        "星紡 зорвик \U0001f600",
    ]
    assert model.characters.restore(pa.array(texts)).to_pylist() == texts


@pytest.mark.parametrize("texts", [["bade d o ", "l gohu"], ["bade d", " o l gohu"]])
def test_restores_texts_in_batch_independently(model, texts):
    restored_individually = [
        model.characters.restore(pa.array([text]))[0].as_py() for text in texts
    ]
    assert (
        model.characters.restore(pa.array(texts)).to_pylist() == restored_individually
    )


def test_obfuscated_and_plain_insults_score_equally(spark, model):
    clean_text = random_text(random.Random(3), 40)
    texts = [
        f"{clean_text} {word}" for pair in OBFUSCATION_CASES.items() for word in pair
    ]
    documents, texts_by_id = make_corpus(
        spark, [*texts, clean_text, f"{clean_text} " * 15_000]
    )
    scores = dict(collect_rows(score_toxicity(documents, model)))
    assert scores.keys() == texts_by_id.keys()
    assert {doc_id for doc_id in scores if scores[doc_id] >= 0.5} == set(
        range(len(texts))
    )
    for doc_id in range(0, len(texts), 2):
        assert scores[doc_id] == pytest.approx(scores[doc_id + 1])


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    insults = ["".join(letters) for letters in permutations("cjqxyz")]
    toxic_texts = [
        f"{word} {word} {word} {filler}" for word in insults for filler in ("ba", "de")
    ]
    rng = random.Random(4)
    texts = [*toxic_texts, *(random_text(rng, 4) for _ in range(10_000))]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    trained_model = train_toxicity(
        make_corpus(spark, texts)[0], create_df(spark, labels, LABEL_SCHEMA)
    )
    assert {f"{word} " for word in insults} <= set(trained_model.cues.to_pylist())
    assert list(trained_model.scores(pa.array(texts)) >= 0.5) == [
        toxic for _, toxic in labels
    ]


def test_predicts_non_toxic_without_training_labels(spark):
    untrained_model = train_toxicity(
        empty_corpus(spark), create_df(spark, [], LABEL_SCHEMA)
    )
    scores = collect_by_id(
        score_toxicity(make_corpus(spark, INSULTS)[0], untrained_model)
    )
    assert all(0 <= row["score"] < 0.5 for row in scores.values())
    assert score_toxicity(empty_corpus(spark), untrained_model).isEmpty()


def test_held_out_accuracy(spark, medium_dir):
    scores = toxicity_scores(spark, medium_dir).filter("held_out")
    labelled_rows = scores.join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted for row in labelled_rows if row.toxic]) >= 0.7
    assert np.mean([row.predicted for row in labelled_rows if not row.toxic]) <= 0.02
