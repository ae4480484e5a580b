"""Tests for toxicity scoring. All abusive examples are synthetic."""

import random
from dataclasses import replace
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import queries
from tallyworks.llm.fuzzy_lexicon import FuzzyLexicon
from tallyworks.llm.ragged import code_points
from tallyworks.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    documents,
    generate_text,
    stored,
    write_corpus,
)
from tests.support import collect_sorted_rows

WORD_LIST_MODEL = ToxicityModel.from_words(["nitwit", "blockhead"])
LABELS_SCHEMA = "doc_id bigint, label int"
WORDS = st.text("abcé", min_size=1, max_size=7) | st.text("a", min_size=27, max_size=29)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@settings(max_examples=200, deadline=None)
@given(
    terms=st.lists(st.tuples(WORDS, st.integers(0, 2)), max_size=8),
    words=st.lists(
        WORDS | st.text("a", min_size=30, max_size=40), min_size=1, max_size=20
    ),
)
def test_fuzzy_lexicon_matches_brute_force_edit_distance(terms, words):
    matches = FuzzyLexicon(terms).matches(code_points(pa.array(words)))
    assert sorted(matches.tolist()) == [
        [word_index, term_index, edit_distance(word, term)]
        for word_index, word in enumerate(words)
        for term_index, (term, max_edits) in enumerate(terms)
        if edit_distance(word, term) <= max_edits
    ]


def scores(frame, *texts, model=WORD_LIST_MODEL):
    scored_df = score_toxicity(
        frame(TEXTS_SCHEMA, list(enumerate(texts))).coalesce(1), model
    )
    return [
        score for _, score in collect_sorted_rows(scored_df.select("doc_id", "score"))
    ]


def test_detects_misspelled_abuse_even_at_end_of_long_text(frame):
    long_text = generate_text(0, 200_000) + " nitwit"
    abusive = ["you n1twit", "You BLOKHED!", "you nit*it", "you xitwit", long_text]
    assert min(scores(frame, *abusive)) > 0.5
    misspelled = long_text.replace("nitwit", "you n1twit")
    assert (
        scores(frame, misspelled, model=replace(WORD_LIST_MODEL, typical_words=100))[0]
        > 0.5
    )
    assert max(scores(frame, None, "", "you knit with wit", "blockchain")) < 0.1


def test_quoted_abuse_scores_below_direct_abuse(frame):
    second_person, baseline, *quoted = scores(
        frame,
        "you are a nitwit",
        "what a nitwit",
        'The note read "you are a nitwit" and was removed.',
        "Auf dem Zettel stand „du nitwit“, sonst nichts.",
        "On y lisait « tu es un nitwit » hier.",
        "The word nitwit is old.",
    )
    assert second_person > baseline > 0.5 > max(quoted)


def test_context_does_not_cross_quote_or_document_boundaries(frame):
    baseline, between_quotes, between_apostrophes, _, between_docs, _ = scores(
        frame,
        "nitwit",
        '"yes" nitwit "no"',
        "it's nitwit, isn't it",
        'you "said',
        "nitwit",
        'you" too',
    )
    assert baseline == between_quotes == between_apostrophes == between_docs


def test_fit_learns_toxic_terms_and_harmless_near_matches(frame):
    suffixes = ["dunce dunce", "blockhead blockhead", "dance", "", "", ""]
    docs = [(n, f"{generate_text(n, 30)} {suffixes[n % 6]}") for n in range(240)]
    near_duplicates = [
        (1000 + n, f"{generate_text(999, 200)} zeppelin blockhead {n}")
        for n in range(40)
    ]
    labels = [(n, int(n % 6 < 2 or n >= 1000)) for n, _ in docs + near_duplicates]
    model = fit_toxicity(
        frame(TEXTS_SCHEMA, docs + near_duplicates),
        frame(LABELS_SCHEMA, labels),
        min_share=0.1,
    )
    assert {term.word for term in model.terms} == {"blockhead", "dunce"}
    assert "dance" in model.harmless
    misspelled, harmless = scores(
        frame, "dunse, dunse", "dance, dance on the zeppelin", model=model
    )
    assert misspelled > 0.5 > harmless


def test_fit_retains_all_predictive_terms(frame):
    insults = [f"oaf{n}" for n in range(2100)]
    toxic_texts = [
        " ".join(random.Random(n).sample(insults[n % 70 :: 70], 30))
        for n in range(1400)
    ]
    docs = list(enumerate(toxic_texts + [generate_text(n, 40) for n in range(4000)]))
    model = fit_toxicity(
        frame(TEXTS_SCHEMA, docs),
        frame(LABELS_SCHEMA, [(n, int(n < 1400)) for n, _ in docs]),
    )
    assert {term.word for term in model.terms} >= set(insults)


def test_fit_retains_all_harmless_near_matches(frame):
    letters = [chr(0x4E00 + n) for n in range(225)]
    near_matches = [
        f"blockhe{first}{second}" for first, second in product(letters, repeat=2)
    ]
    toxic_texts = [f"{generate_text(n, 5)} blockhead" for n in range(20)]
    clean_texts = [
        " ".join(near_matches[n::step]) for step in (100, 101) for n in range(step)
    ]
    docs = list(enumerate(toxic_texts + clean_texts))
    model = fit_toxicity(
        frame(TEXTS_SCHEMA, docs),
        frame(LABELS_SCHEMA, [(n, int(n < 20)) for n, _ in docs]),
    )
    assert len(set(model.harmless) & set(near_matches)) == len(near_matches)


def test_fit_learns_rare_terms_only_from_short_toxic_texts(frame):
    short_texts = [f"{generate_text(n, 5)} blockhead" for n in range(3)]
    long_texts = [
        " ".join(f"item{n}x{i}" for i in range(3000)) + " zeppelin" for n in range(3)
    ]
    docs = list(
        enumerate(
            short_texts + long_texts + [generate_text(100 + n, 30) for n in range(300)]
        )
    )
    model = fit_toxicity(
        frame(TEXTS_SCHEMA, docs),
        frame(LABELS_SCHEMA, [(n, int(n < 6)) for n, _ in docs]),
    )
    assert [term.word for term in model.terms] == ["blockhead"]


def test_text_length_does_not_dilute_fuzzy_or_exact_matches(frame):
    model = replace(WORD_LIST_MODEL, typical_words=100)
    filler = generate_text(0, 20_000)
    texts = ["what a nitwik", f"{filler} nitwik", "what a nitwit", f"{filler} nitwit"]
    fuzzy, fuzzy_in_long_text, exact, exact_in_long_text = scores(
        frame, *texts, model=model
    )
    assert exact == exact_in_long_text > fuzzy > 0.5
    assert fuzzy_in_long_text == pytest.approx(fuzzy)


def test_distant_or_cross_document_fuzzy_matches_do_not_accumulate(frame):
    model = replace(WORD_LIST_MODEL, typical_words=100)
    filler = generate_text(0, 2000)
    texts = ["nitwik", f"{filler} nitwik " * 3, f"nitwik {filler}", "nitwit " * 3]
    fuzzy_single, fuzzy_scattered, fuzzy_next_doc, exact_adjacent, exact_scattered = (
        scores(frame, *texts, f"{filler} nitwit " * 3, model=model)
    )
    assert fuzzy_scattered == fuzzy_next_doc == pytest.approx(fuzzy_single)
    assert exact_scattered == exact_adjacent


def test_fitted_model_detects_misspelled_passage_in_long_text(frame):
    suffixes = ["dunce dunce", "blockhead blockhead", "", "", "", ""]
    docs = [(n, f"{generate_text(n, 30)} {suffixes[n % 6]}") for n in range(240)]
    model = fit_toxicity(
        frame(TEXTS_SCHEMA, docs),
        frame(LABELS_SCHEMA, [(n, int(n % 6 < 2)) for n, _ in docs]),
    )
    passage = "a dunse and a blokhead and a blockhed"
    filler = generate_text(0, 10_000)
    texts = [passage, f"{filler} {passage} {filler}", f"{filler} {filler}"]
    standalone, embedded, clean = scores(frame, *texts, model=model)
    assert embedded == pytest.approx(standalone) and embedded > 0.5 > clean


def test_held_out_recall_and_false_positive_rate_meet_thresholds(
    spark, large_sample_dir
):
    true_labels = dict(stored(large_sample_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, large_sample_dir).filter("held_out").collect()
    toxic_preds, clean_preds = (
        [r.predicted for r in rows if true_labels.get(r.doc_id) == label]
        for label in (1, 0)
    )
    assert sum(toxic_preds) >= 0.9 * len(toxic_preds) and sum(
        clean_preds
    ) <= 0.01 * len(clean_preds)


def test_held_out_labels_do_not_change_any_score(spark, sample_dir, tmp_path):
    baseline = collect_sorted_rows(queries.toxicity_scores(spark, sample_dir))
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in baseline if is_held_out}
    labels = stored(sample_dir, "labels", "doc_id", "toxic")
    flipped_labels_dir = write_corpus(
        tmp_path,
        documents=documents(stored(sample_dir, "documents", "doc_id", "text")),
        labels=[
            (doc_id, None, toxic ^ (doc_id in held_out_ids)) for doc_id, toxic in labels
        ],
    )
    assert (
        collect_sorted_rows(queries.toxicity_scores(spark, flipped_labels_dir))
        == baseline
    )
