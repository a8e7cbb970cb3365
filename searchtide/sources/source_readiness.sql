SELECT table_name, if(has_rows, 0, -1) AS return_code, table_name = 'term_scores' AS is_gate
FROM (VALUES
    ('search_facts', EXISTS (FROM search_facts)),
    ('districts', EXISTS (FROM districts)),
    ('term_scores', EXISTS (FROM term_scores)),
    ('daily_visitors', EXISTS (FROM daily_visitors)),
    ('attribution_events', EXISTS (FROM attribution_events)),
    ('deliveries', EXISTS (FROM deliveries)),
    ('vertical_stores', EXISTS (FROM vertical_stores)),
    ('usage_archive', EXISTS (FROM usage_archive)),
    ('dashboard_archive', EXISTS (FROM dashboard_archive))
) AS checks (table_name, has_rows)
