"""Test term analyses that cannot be expressed in SQL against brute-force implementations."""

import pytest

from searchtide.terms.journeys import term_eventual_conversion
from searchtide.terms.spelling import misspelled_term_matches, term_spelling_groups
from tests import brute_force
from tests.support import query_expected_rows


@pytest.fixture(params=["sample", "awkward without broadcasts"])
def folder(request):
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    request.getfixturevalue("no_broadcast")
    return request.getfixturevalue("awkward_dir")


def count_sessions_by_term(folder, condition):
    rows = query_expected_rows(folder, "search_volume_bucket", condition)
    return {row["search_term"]: row["search_sessions"] for row in rows}


def get_most_searched_term(terms, session_counts):
    return min(terms, key=lambda term: (-session_counts[term], term))


def test_misspelled_terms_match_brute_force(spark, folder):
    is_long = "length(search_term) >= 4"
    is_popular = "volume_bucket IN ('head', 'torso')"
    popular_counts = count_sessions_by_term(folder, f"{is_long} AND {is_popular}")
    expected = []
    for term, session_count in count_sessions_by_term(
        folder, f"{is_long} AND NOT {is_popular}"
    ).items():
        if neighbours := [
            other
            for other in popular_counts
            if brute_force.is_one_edit_apart(term, other)
        ]:
            best_match = get_most_searched_term(neighbours, popular_counts)
            expected.append(
                (term, session_count, best_match, popular_counts[best_match])
            )
    assert expected
    assert sorted(misspelled_term_matches(spark, folder).collect()) == sorted(expected)


def test_spelling_groups_match_brute_force(spark, folder):
    session_counts = count_sessions_by_term(folder, "search_term IS NOT NULL")
    edges = brute_force.find_one_edit_pairs(
        [term for term in session_counts if 6 <= len(term) <= 60]
    )
    expected = [
        (
            term,
            get_most_searched_term(group, session_counts),
            len(group),
            sum(map(session_counts.get, group)),
        )
        for group in brute_force.find_connected_components(session_counts, edges)
        for term in group
    ]
    assert edges
    assert sorted(term_spelling_groups(spark, folder).collect()) == sorted(expected)


def test_eventual_conversion_matches_brute_force(spark, folder):
    expected = brute_force.compute_eventual_rates(
        query_expected_rows(folder, "session_steps")
    )
    rows = term_eventual_conversion(spark, folder).collect()
    assert sorted(row.search_term for row in rows) == sorted(expected)
    for row in rows:
        assert row[1:] == pytest.approx(expected[row.search_term], rel=1e-9)
        assert row.direct_rate <= row.eventual_rate <= 1
