import pytest
import regex

from tallyworks.llm import licenses, queries
from tallyworks.llm.license_templates import Template, standard_templates
from tallyworks.llm.licenses import bands_needed, scan_licenses
from tests.llm.corpus import TEXTS_SCHEMA, generate_text, stored
from tests.support import get_physical_plan, collect_sorted_rows


def extract_shingles(text):
    words = regex.findall(licenses.WORD, (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def test_detects_every_template_regardless_of_window_alignment(frame):
    cases = [
        (template, offset) for template in standard_templates() for offset in range(7)
    ]
    docs = [
        (
            n,
            f"{generate_text(n, offset)} {template.text.upper()}\n{generate_text(-n, n % 3 * 10)}",
        )
        for n, (template, offset) in enumerate(cases)
    ]
    result = scan_licenses(frame(TEXTS_SCHEMA, docs)).selectExpr(
        "doc_id", "licenses", "containment", "matches[0].first_word"
    )
    assert collect_sorted_rows(result) == [
        (n, [template.license], 1.0, offset)
        for n, (template, offset) in enumerate(cases)
    ]


def test_containment_is_computed_exactly_within_window(frame, monkeypatch):
    monkeypatch.setattr(licenses, "BLOCK_WORDS", 22)
    words = [f"w{n}" for n in range(22)]
    texts = [
        words[:18],
        words[:17],
        [*words[:10], "changed", *words[11:]],
        [*words[:12], generate_text(0, 200), *words[10:]],
        [generate_text(1, 100_000), "do", "not", "copy"],
    ]
    templates = [Template("Long", " ".join(words)), Template("Short", "Do not copy")]
    result = scan_licenses(
        frame(TEXTS_SCHEMA, [(n, " ".join(t)) for n, t in enumerate(texts)]), templates
    )
    assert collect_sorted_rows(result.select("doc_id", "license", "containment")) == [
        (0, "Long", 0.8),
        (1, None, 0.0),
        (2, "Long", 0.85),
        (3, None, 0.0),
        (4, "Short", 1.0),
    ]


def test_template_outscored_at_one_position_still_matches_elsewhere(frame):
    header = "General Public License as published by the Free Software Foundation, either version"
    exact = f"GNU {header} 3"
    inexact = f"GNV {header} 2"
    filler = generate_text(0, 200)
    texts = [inexact, f"{exact} {filler} {inexact}", f"{exact} {filler} {exact}"]
    result = scan_licenses(frame(TEXTS_SCHEMA, list(enumerate(texts))))
    assert collect_sorted_rows(
        result.select("doc_id", "licenses", "matches.first_word")
    ) == [
        (0, ["GPL-2.0"], [1]),
        (1, ["GPL-2.0", "GPL-3.0"], [0, 215]),
        (2, ["GPL-3.0"], [0]),
    ]


def test_repeated_notice_in_long_text_is_reported_once(frame):
    result = scan_licenses(
        frame(TEXTS_SCHEMA, [(1, "Intro. " + "All rights reserved. " * 50_000)])
    )
    assert [tuple(match) for match in result.first().matches] == [
        ("LicenseRef-All-Rights-Reserved", 1.0, 1, 3)
    ]


def test_corpus_scan_matches_brute_force(spark, sample_dir):
    template_shingles = [
        (template.license, extract_shingles(template.text))
        for template in standard_templates()
    ]
    expected = []
    for doc_id, text in stored(sample_dir, "documents", "doc_id", "text"):
        doc_shingles = extract_shingles(text)
        names = {
            name
            for name, shingles in template_shingles
            if len(shingles & doc_shingles) >= 0.8 * len(shingles)
        }
        expected.append((doc_id, ",".join(sorted(names))))
    result = queries.license_scan(spark, sample_dir)
    assert collect_sorted_rows(result.select("doc_id", "licenses")) == sorted(expected)
    assert not regex.search("Python|Arrow|ExistingRDD", get_physical_plan(result))


@pytest.mark.parametrize("words, similarity", [(3, 1 / 8), (4, 2 / 8), (5, 3 / 8)])
def test_band_count_is_minimal_for_false_negative_bound(words, similarity):
    bands = bands_needed(words, 0.8, 1e-4)
    assert (1 - similarity) ** bands <= 1e-4 < (1 - similarity) ** (bands - 1)


def test_rejects_template_shorter_than_shingle(frame):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(frame(TEXTS_SCHEMA, []), [Template("MIT", "MIT License")])
