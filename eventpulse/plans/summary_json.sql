-- Reference SQL (DuckDB) for summary_json: each stored summary without its total as JSON text
SELECT grain, country, date,
    CAST(to_json(map_from_entries(list_filter(map_entries(events), lambda x: x.key <> 'event_count'))) AS VARCHAR) AS json
FROM served_summaries
