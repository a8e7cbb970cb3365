-- uses: term_intent_flags
SELECT DISTINCT search_term, intent
FROM (
    SELECT
        search_term,
        unnest([
            item_store_intention,
            if(is_rx_intention = 1, 'rx', NULL),
            if(is_non_rx_intention = 1, 'non_rx', NULL),
            if(is_conv_intention = 1, 'conv', NULL),
            if(is_groc_intention = 1, 'groc', NULL),
            if(is_alc_intention = 1, 'alc', NULL),
            if(is_pet_intention = 1, 'pet', NULL),
            if(is_other_vertical_intention = 1, 'other_vertical', NULL)
        ]) AS intent
    FROM term_intent_flags
)
WHERE intent IS NOT NULL
