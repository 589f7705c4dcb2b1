-- Reference SQL (DuckDB) for served_summary_audit: shape faults of every stored summary
WITH c AS (
    SELECT grain, country, date, events,
        list_filter(map_entries(events), lambda x: x.key <> 'event_count') AS cats
    FROM served_summaries
), m AS (
    SELECT grain, country, date,
        CAST(len(cats) AS INTEGER) AS categories,
        coalesce(list_contains(map_keys(events['event_count']), 'total'), false) AS has_total,
        events['event_count']['total'] AS total,
        coalesce(list_sum(list_transform(cats, lambda x: coalesce(x.value['Mentions'], 0.0))), 0.0) AS sum_mentions,
        CAST(len(list_filter(cats, lambda x: NOT (list_contains(map_keys(x.value), 'Mentions')
            AND list_contains(map_keys(x.value), 'avg_score') AND list_contains(map_keys(x.value), 'avg_tone')))) AS INTEGER) AS incomplete
    FROM c
)
SELECT *, (categories > 10 OR NOT has_total OR incomplete > 0 OR coalesce(total < sum_mentions, false)) AS faulty FROM m
