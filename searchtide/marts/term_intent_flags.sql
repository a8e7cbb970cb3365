-- uses: search_base
SELECT DISTINCT
    terms.search_term,
    if(item_score > 0.7, 'item', 'store') AS item_store_intention,
    if(rx_score > 0.005, 1, 0) AS is_rx_intention,
    if(1 - rx_score >= 0.005, 1, 0) AS is_non_rx_intention,
    if(convenience_score >= 0.005, 1, 0) AS is_conv_intention,
    if(grocery_score >= 0.005, 1, 0) AS is_groc_intention,
    if(alcohol_score >= 0.005, 1, 0) AS is_alc_intention,
    if(pet_score >= 0.005, 1, 0) AS is_pet_intention,
    if(other_vertical_score >= 0.005, 1, 0) AS is_other_vertical_intention
FROM (SELECT DISTINCT search_term FROM search_base) AS terms
LEFT JOIN term_scores ON terms.search_term = lower(term_scores.search_term)
