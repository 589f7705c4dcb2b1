-- Reference SQL (DuckDB) for convert_to_parquet: the event table copied unchanged
SELECT * FROM news_events
