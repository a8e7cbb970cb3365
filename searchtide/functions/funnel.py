"""Search funnel steps, defined as SQL predicates on rows of the search base."""

CLICKED = "is_search_clicked = 1"
CONVERTED = "is_search_converted = 1"
STORE_SEARCH = "search_type = 'store_search'"
NO_RESULTS = "coalesce(num_store_results, 0) = 0"
STORE_SEARCH_WITHOUT_RESULTS = f"{STORE_SEARCH} AND {NO_RESULTS}"

# Output column -> predicate that selects the search ids to count.
ALL_SESSIONS = {"search_sessions": "true"}
BASIC_FUNNEL = {
    **ALL_SESSIONS,
    "search_clicked_sessions": CLICKED,
    "search_converted_sessions": CONVERTED,
    "search_null_sessions": NO_RESULTS,
}
FULL_FUNNEL = {
    **ALL_SESSIONS,
    "search_clicked_sessions": CLICKED,
    "search_converted_sessions": CONVERTED,
    "store_search_sessions": STORE_SEARCH,
    "store_search_null_sessions": STORE_SEARCH_WITHOUT_RESULTS,
    "search_null_sessions": NO_RESULTS,
}

# Output column -> position expression whose distinct values are summed. Two clicks at position 3
# contribute 3, not 6; use `click_position_stats` for true averages.
POSITION_SUMS = {
    "first_clicked_position_sum": f"if({CLICKED}, first_clicked_position, NULL)",
    "first_converted_position_sum": f"if({CONVERTED}, first_converted_position, NULL)",
}
