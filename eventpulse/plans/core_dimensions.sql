-- Reference SQL (DuckDB) for core_dimensions: the three summary dictionaries in one table
SELECT 'geo_countries' AS dictionary, code, label FROM geo_countries
UNION ALL SELECT 'actor_types', code, label FROM actor_types
UNION ALL SELECT 'root_actions', code, label FROM root_actions
