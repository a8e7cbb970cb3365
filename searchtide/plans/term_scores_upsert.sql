SELECT * REPLACE (lower(search_term) AS search_term)
FROM term_scores
WHERE search_term IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY lower(search_term)
    ORDER BY
        loaded_at DESC, item_score DESC NULLS LAST, rx_score DESC NULLS LAST,
        convenience_score DESC NULLS LAST, grocery_score DESC NULLS LAST,
        alcohol_score DESC NULLS LAST, pet_score DESC NULLS LAST,
        other_vertical_score DESC NULLS LAST
) = 1
