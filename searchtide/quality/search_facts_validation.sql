WITH checked AS (
    SELECT
        search_event_id,
        loaded_at,
        concat_ws(
            ',',
            if(search_event_start_ts <= loaded_at, NULL, 'bad_time'),
            if(is_search_clicked IN (0, 1) AND is_search_converted IN (0, 1), NULL, 'bad_flag'),
            if(is_search_converted = 1 AND is_search_clicked = 0, 'converted_without_click', NULL),
            if(
                is_search_clicked = 1 AND first_clicked_card_vertical_position IS NULL
                    OR is_search_converted = 1 AND first_converted_vertical_position IS NULL,
                'missing_position',
                NULL
            ),
            if(
                is_search_clicked = 0 AND first_clicked_card_vertical_position IS NOT NULL
                    OR is_search_converted = 0 AND first_converted_vertical_position IS NOT NULL,
                'stray_position',
                NULL
            ),
            if(num_results_on_submission < 0, 'negative_results', NULL),
            if(
                district_id IS NOT NULL AND district_id NOT IN (SELECT district_id FROM districts),
                'unknown_district',
                NULL
            )
        ) AS reasons
    FROM search_facts
)
SELECT * FROM checked WHERE reasons <> ''
