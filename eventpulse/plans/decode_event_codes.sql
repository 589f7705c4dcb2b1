-- Reference SQL (DuckDB) for decode_event_codes: descriptions and nominal score of each event's codes
SELECT e.GLOBALEVENTID AS event_id, c1.description AS event_desc, c2.description AS base_desc,
    c3.description AS root_desc, s.goldstein AS nominal_goldstein
FROM news_events e
LEFT JOIN cameo_codes c1 ON c1.cameo_code = e.EventCode
LEFT JOIN cameo_codes c2 ON c2.cameo_code = e.EventBaseCode
LEFT JOIN cameo_codes c3 ON c3.cameo_code = e.EventRootCode
LEFT JOIN cameo_scores s ON s.cameo_code = e.EventCode
