-- Reference SQL (DuckDB) for dimension_label_collisions: dictionary labels shared by several codes
SELECT 'geo_countries' AS dictionary, label, list_sort(list(code)) AS codes, CAST(count(*) AS INTEGER) AS n FROM geo_countries GROUP BY label HAVING count(*) >= 2
UNION ALL
SELECT 'actor_types' AS dictionary, label, list_sort(list(code)) AS codes, CAST(count(*) AS INTEGER) AS n FROM actor_types GROUP BY label HAVING count(*) >= 2
UNION ALL
SELECT 'root_actions' AS dictionary, label, list_sort(list(code)) AS codes, CAST(count(*) AS INTEGER) AS n FROM root_actions GROUP BY label HAVING count(*) >= 2
