-- Listings of vertical stores under a reported business line.
SELECT * FROM vertical_stores WHERE business_line NOT IN ('Packages', 'Cannabis')
