-- The two focus reports as one table.
SELECT 'agency' AS report, * FROM (${agency_focus_report})
UNION ALL BY NAME
SELECT 'sector' AS report, * FROM (${sector_focus_report})
