-- Reference SQL (DuckDB) for unpack_summary: stored summaries flattened to one row per category
SELECT grain, country, date, e.key AS category, e.value['Mentions'] AS mentions,
    e.value['avg_score'] AS avg_score, e.value['avg_tone'] AS avg_tone, total
FROM (SELECT grain, country, date, unnest(list_filter(map_entries(events), lambda x: x.key <> 'event_count')) AS e,
             events['event_count']['total'] AS total FROM served_summaries)
