-- Reference SQL (DuckDB) for code_table_dedup: one label per kind and code of the actor code lists
SELECT kind, code, min(label) AS label, CAST(count(*) AS INTEGER) AS listed FROM actor_code_tables GROUP BY kind, code
