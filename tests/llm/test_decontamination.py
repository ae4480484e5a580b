import random
from itertools import combinations

import pytest

from tallyworks.llm.decontamination import find_contamination, search_index, write_index
from tests.llm.corpus import TEXTS_SCHEMA
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"
NUMBER_WORDS_TEXT = "one two three four five six seven eight nine ten eleven twelve"


def test_reports_spans_for_exact_and_near_matches(frame):
    docs = [
        (1, f"Intro: {NUMBER_WORDS_TEXT.upper()}!"),
        (2, "one two three four five six seven eight nine"),
        (3, "ten eleven, and one two three four five EXTRA six seven eight nine ten"),
        (4, "Short item; short, item"),
    ]
    result = find_contamination(
        frame(TEXTS_SCHEMA, docs),
        frame(ITEMS_SCHEMA, [(7, NUMBER_WORDS_TEXT), (8, "short item")]),
    )
    assert [
        (*row[:4], [tuple(span.values()) for span in row[4]])
        for row in collect_sorted_rows(result)
    ] == [
        (1, 13, 12, [7], [(1, 13, 7, True)]),
        (2, 9, 0, [], []),
        (3, 14, 0, [], [(3, 14, 7, False)]),
        (4, 4, 4, [8], [(0, 2, 8, True), (2, 4, 8, True)]),
    ]


def find_covered_positions_brute_force(words, items, width, slop):
    """Return ``(item_id, exact, position)`` for each word in the shortest match from every start."""
    covered = set()
    for item_id, text in items:
        terms = text.split()
        for ngram in (
            terms[i : i + width] for i in range(max(len(terms) - width, 0) + 1)
        ):
            for start in (
                position for position, word in enumerate(words) if word == ngram[0]
            ):
                search_range = range(
                    start + 1, min(start + len(ngram) + slop, len(words))
                )
                ends = [
                    (start, *rest)[-1]
                    for rest in combinations(search_range, len(ngram) - 1)
                    if [words[position] for position in rest] == ngram[1:]
                ]
                if ends:
                    positions = range(start, min(ends) + 1)
                    covered.update(
                        (item_id, len(positions) == len(ngram), position)
                        for position in positions
                    )
    return covered


@pytest.mark.parametrize(
    "width, slop, block_bytes", [(4, 0, 10_000), (4, 2, 150), (1, 1, 10_000)]
)
def test_index_search_matches_brute_force(frame, tmp_path, width, slop, block_bytes):
    rng = random.Random(width + slop)

    def generate_text(max_words):
        return " ".join(
            rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.randint(1, max_words))
        )

    docs = [(n, generate_text(40)) for n in range(60)]
    items = [(n, generate_text(7)) for n in range(15)]
    index = write_index(frame(TEXTS_SCHEMA, docs), str(tmp_path / "index"))
    actual = collect_sorted_rows(
        search_index(index, frame(ITEMS_SCHEMA, items), width, slop, block_bytes)
    )
    for (_, text), (_, _, n_hit, item_ids, spans) in zip(docs, actual, strict=True):
        expected = find_covered_positions_brute_force(text.split(), items, width, slop)
        assert expected == {
            (span["item_id"], span["exact"], position)
            for span in spans
            for position in range(span["start"], span["end"])
        }
        assert n_hit == len({position for _, exact, position in expected if exact})
        assert item_ids == sorted({item_id for item_id, exact, _ in expected if exact})


def test_repeated_word_matches_merge_into_one_span_per_item(frame):
    items = frame(ITEMS_SCHEMA, [(n, "la " * 30) for n in range(50)])
    [row] = find_contamination(
        frame(TEXTS_SCHEMA, [(1, "la " * 100_000)]), items
    ).collect()
    assert (row.n_hit, len(row.item_ids), len(row.spans)) == (100_000, 50, 50)
