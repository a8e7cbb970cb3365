-- uses: reported_searches
SELECT
    search_event_id,
    search_event_start_ts::DATE AS dte,
    lower(trim(coalesce(parent_term, search_query, search_term), ' ')) AS search_term,
    if(
        search_type = 'core_search',
        'store_search',
        if(suggestion_type = 'cuisine_filter', suggestion_type, search_type)
    ) AS search_type,
    search_id,
    search_event_start_ts,
    device_id,
    session_id,
    is_search_converted,
    first_converted_vertical_position AS first_converted_position,
    is_search_clicked,
    first_clicked_card_vertical_position AS first_clicked_position,
    num_results_on_submission AS num_store_results,
    platform,
    district_name,
    search_origin AS origin,
    country_name,
    submarket_name,
    region_name,
    experience,
    is_user_id_null,
    search_date
FROM reported_searches
LEFT JOIN districts USING (district_id)
