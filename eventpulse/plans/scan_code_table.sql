-- Reference SQL (DuckDB) for scan_code_table: all code tables with one value per code
SELECT code_table, code, min(value) AS value FROM (
    SELECT kind AS code_table, code, label AS value FROM actor_code_tables
    UNION ALL SELECT 'cameo_codes', cameo_code, description FROM cameo_codes
    UNION ALL SELECT 'cameo_scores', cameo_code, CAST(goldstein AS VARCHAR) FROM cameo_scores)
GROUP BY code_table, code
