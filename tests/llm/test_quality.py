import pytest

from tallyworks.llm import queries
from tallyworks.llm.quality import shrink_by_site
from tests.llm.corpus import stored

SCORED_DOCS_SCHEMA = "doc_id string, host string, path string, text_score double"


def make_section_rows(host, path, num_good, num_bad):
    return [(None, host, path, 0.95)] * num_good + [(None, host, path, 0.05)] * num_bad


def scores(frame, rows):
    return {
        row.doc_id: row.score
        for row in shrink_by_site(frame(SCORED_DOCS_SCHEMA, rows)).collect()
    }


def test_uncertain_score_shrinks_toward_path_and_host_priors(frame):
    background_rows = [
        *make_section_rows("good", "news", 95, 5),
        *make_section_rows("good", "forum", 10, 40),
        *make_section_rows("bad", "ads", 5, 95),
        *make_section_rows("sparse", "ads", 0, 1),
        *make_section_rows("fine", "blog", 90, 10),
    ]
    sections = [
        "good/news",
        "good/new",
        "good/forum",
        "bad/ads",
        "sparse/ads",
        "unseen/page",
    ]
    uncertain_rows = [(section, *section.split("/"), 0.5) for section in sections]
    actual = scores(
        frame, [*background_rows, *uncertain_rows, ("certain", "bad", "ads", 0.9999)]
    )
    assert actual["good/news"] > actual["good/new"] > 0.5 > actual["good/forum"]
    assert (
        actual["bad/ads"]
        < actual["sparse/ads"]
        < actual["unseen/page"]
        == pytest.approx(0.5)
    )
    assert actual["certain"] > 0.9


def test_no_shrinkage_when_site_differences_are_within_sampling_noise(frame):
    background_rows = [
        row
        for n in range(10)
        for row in make_section_rows(f"host{n}", "", 15 + n % 2, 5)
    ]
    assert scores(frame, [*background_rows, ("x", "host0", "", 0.3)])[
        "x"
    ] == pytest.approx(0.3, abs=1e-4)


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, sample_dir):
    true_labels = dict(stored(sample_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, sample_dir).filter("held_out").collect()
    good_preds, poor_preds = (
        [row.keep for row in rows if true_labels.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert sum(good_preds) >= 0.97 * len(good_preds) and sum(poor_preds) <= 0.1 * len(
        poor_preds
    )


def test_texts_without_words_score_zero(spark, odd_corpus_dir):
    blank_df = queries.quality_scores(spark, odd_corpus_dir).filter(
        "doc_id BETWEEN 0 AND 3"
    )
    assert [(row.score, row.keep) for row in blank_df.collect()] == [(0.0, False)] * 4
