-- uses: session_steps
SELECT
    search_term AS from_term,
    next_term AS to_term,
    count(*) AS transitions,
    count(*) FILTER (next_converted) AS converted_transitions
FROM session_steps
WHERE search_term <> next_term
GROUP BY ALL
