from collections import Counter

import pytest
import regex

from tallyworks.llm import language_id, queries
from tallyworks.llm.language_id import fit_profiles, identify_language
from tests.llm.corpus import TEXTS_SCHEMA, stored
from tests.support import collect_sorted_rows

TRAINING_SAMPLES = [
    (
        "en",
        "The weather was fine, and the children played in the garden all through the morning.",
    ),
    ("en", "There is nothing that they would rather do."),
    (
        "de",
        "Das Wetter war schön, und die Kinder spielten den ganzen Morgen über im Garten.",
    ),
    ("ru", "Погода была хорошая, и дети всё утро играли в саду."),
    ("ru", None),
    (None, "zzz zzz zzz"),
]


def build_ngram_profile(texts, size):
    joined = " ".join(text or "" for text in texts).lower()
    words = [f" {word} " for word in regex.findall(r"\p{L}+", joined)]
    ngrams = (
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    counts = Counter(ngram for ngram in ngrams if ngram != " ")
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def compute_profile_similarity(doc_profile, lang_profile, size):
    rank_distances = [
        abs(lang_profile.index(g) - rank) if g in lang_profile else size
        for rank, g in enumerate(doc_profile)
    ]
    return 1 - sum(rank_distances) / (len(doc_profile) * size)


@pytest.mark.parametrize("stretch", [language_id.STRETCH, 37])
def test_profiles_and_scores_match_reference_implementation(
    frame, monkeypatch, stretch
):
    monkeypatch.setattr(language_id, "STRETCH", stretch)
    profiles = fit_profiles(
        frame("lang string, text string", TRAINING_SAMPLES), size=60
    )
    assert profiles == {
        name: build_ngram_profile(
            [text for lang, text in TRAINING_SAMPLES if lang == name], 60
        )
        for name in ("de", "en", "ru")
    }
    long_text = "the " * 50 + "und " * 9000
    texts = [
        "the other thing",
        "Die Kinder und der Garten",
        "ДЕТИ играли",
        "𠀀",
        long_text,
    ]
    predictions = collect_sorted_rows(
        identify_language(frame(TEXTS_SCHEMA, list(enumerate(texts))), profiles)
    )
    assert [row[2] for row in predictions[:3]] == ["en", "de", "ru"]
    for _, text, lang, score, margin in predictions:
        similarities = {
            name: compute_profile_similarity(
                build_ngram_profile([text], 60), profiles[name], 60
            )
            for name in profiles
        }
        *_, second_best, best = sorted(similarities.values())
        assert lang == max(sorted(similarities), key=similarities.get)
        assert (score, margin) == pytest.approx((best, best - second_best))


def test_predicts_und_for_text_without_letters_or_empty_model(frame):
    docs = frame(TEXTS_SCHEMA, list(enumerate([None, "", "12 ?! 🙂 ①", "a"])))
    predictions_df = identify_language(docs, {"en": ["a"]}).select(
        "doc_id", "lang_pred", "score"
    )
    assert collect_sorted_rows(predictions_df)[:3] == [
        (0, "und", 0.0),
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert collect_sorted_rows(predictions_df)[3][1] == "en"
    assert {row.lang_pred for row in identify_language(docs, {}).collect()} == {"und"}


def test_short_texts_in_large_batch_are_classified_independently(spark):
    docs = spark.range(3000, numPartitions=1).selectExpr(
        "id", "if(id % 2 = 0, 'a', 'b') AS text"
    )
    predictions_df = identify_language(
        docs, {"a": build_ngram_profile(["a"], 4), "b": build_ngram_profile(["b"], 4)}
    )
    assert predictions_df.filter("lang_pred = text AND score = 1").count() == 3000


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    true_labels = dict(stored(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.languages(spark, sample_dir).filter("held_out").collect()
    assert (
        sum(row.lang_pred == true_labels[row.doc_id] for row in rows)
        >= 0.98 * len(rows)
        > 0
    )
