from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyworks.functions import stemming
from tallyworks.plans.rentals import queries, search
from tallyworks.sources.catalog import read_table
from tests.support import get_physical_plan, collect_sorted_rows

TEXTS = [
    ("FATE, of India's", None),
    ("Ill-fated", "Indias"),
    ("fates", "Indiana"),
    ("India", "word " * 20_000 + "fate"),
    (None, None),
    ("Fat India", "Doings of a dying fateful sky"),
    ("fa", "te india, doing"),
]

STEMS = """
    caresses:caress ponies:poni ties:tie cries:cri gas:gas gaps:gap kiwis:kiwi agreed:agre feed:feed hopping:hop
    hoping:hope luxuriated:luxuri falling:fall cry:cri by:by say:say saying:say youth:youth happy:happi
    relational:relat conditional:condit rational:ration generously:generous communism:communism analogies:analog
    consignment:consign consolatory:consolatori conspiracy:conspiraci knackeries:knackeri knightly:knight
    knives:knive sensibility:sensibl hopefulness:hope formative:format adoption:adopt opinion:opinion
    controlling:control succeeding:succeed proceeds:proceed innings:inning skies:sky news:news 2nds:2nds
"""


@pytest.fixture
def film(frame):
    return frame(
        "film",
        [
            (film_id, *texts, [], 3, Decimal("1.00"))
            for film_id, texts in enumerate(TEXTS)
        ],
    )


def ids(films_df):
    return [row[0] for row in collect_sorted_rows(films_df.select("film_id"))]


@pytest.mark.parametrize("terms", ["fate&india", " INDIA & Fate&fate"])
def test_search_matches_whole_words_in_title_or_description(film, terms):
    assert ids(search.search_films(film, terms)) == [0, 3]


@pytest.mark.parametrize("terms", ["", "&", "fate|india", "!fate", "fat:*"])
def test_search_rejects_empty_terms_and_unsupported_operators(film, terms):
    with pytest.raises(ValueError):
        search.search_films(film, terms)


@pytest.mark.parametrize(
    ("terms", "expected"),
    [
        ("fate&india", [0, 1, 3, 5]),
        ("the&Fates&india", [0, 1, 3, 5]),
        ("died&skies", [5]),
        ("doings", [5]),
        ("of&a", []),
    ],
)
def test_stemmed_search_matches_word_forms_and_ignores_stop_words(
    film, tmp_path, terms, expected
):
    assert ids(search.search_films_stemmed(film, terms)) == expected
    index_df = search.build_index(film, f"{tmp_path}/index").read()
    stem_index_df = search.build_stem_index(index_df, f"{tmp_path}/forms").read()
    assert ids(search.search_stem_index(index_df, stem_index_df, terms)) == expected


def test_stem_index_lookup_matches_full_scan(spark, data_dir):
    result = queries.fulltext_stemmed_lookup(spark, data_dir)
    assert ids(result) == ids(queries.fulltext_stemmed_search(spark, data_dir))
    assert "description" not in get_physical_plan(
        result
    ) and "Python" not in get_physical_plan(result)


def test_index_lookup_matches_full_scan_and_pushes_down_term_filter(
    spark, sample_dir, tmp_path
):
    film = read_table(spark, sample_dir, "film")
    result = search.search_index(
        search.build_index(film, str(tmp_path)).read(), "fate&india"
    )
    assert ids(result) == ids(search.search_films(film, "fate&india")) != []
    assert "In(term, [fate,india])" in get_physical_plan(result)


def test_stemmer_returns_expected_stems():
    expected = dict(pair.split(":") for pair in STEMS.split())
    assert {word: stemming.stem(word) for word in expected} == expected


SUFFIXES = st.sampled_from(
    [
        "s",
        "ies",
        "ed",
        "ing",
        "ly",
        "y",
        "e",
        *stemming.STEP_2_SUFFIXES,
        *stemming.STEP_3_SUFFIXES,
    ]
)


@given(
    st.sampled_from(list(stemming.IRREGULAR_STEMS))
    | st.text("abeilnoty", min_size=1, max_size=6),
    st.lists(SUFFIXES, max_size=3),
)
def test_word_starts_with_search_prefix_of_its_stem(root, suffixes):
    word = root + "".join(suffixes)
    assert word.startswith(stemming.common_prefix(stemming.stem(word)))
