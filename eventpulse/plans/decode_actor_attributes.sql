-- Reference SQL (DuckDB) for decode_actor_attributes: both actors' attributes decoded with the code tables
WITH codes AS (SELECT kind, code, min(label) AS label FROM actor_code_tables GROUP BY kind, code)
SELECT e.GLOBALEVENTID AS event_id, a1_country.label AS a1_country, a1_group.label AS a1_group, a1_ethnic.label AS a1_ethnic, a1_religion1.label AS a1_religion1, a1_religion2.label AS a1_religion2, a1_type1.label AS a1_type1, a1_type2.label AS a1_type2, a1_type3.label AS a1_type3, a2_country.label AS a2_country, a2_group.label AS a2_group, a2_ethnic.label AS a2_ethnic, a2_religion1.label AS a2_religion1, a2_religion2.label AS a2_religion2, a2_type1.label AS a2_type1, a2_type2.label AS a2_type2, a2_type3.label AS a2_type3
FROM news_events e
LEFT JOIN codes a1_country ON a1_country.kind = 'country' AND a1_country.code = e.Actor1CountryCode
LEFT JOIN codes a1_group ON a1_group.kind = 'knowngroup' AND a1_group.code = e.Actor1KnownGroupCode
LEFT JOIN codes a1_ethnic ON a1_ethnic.kind = 'ethnic' AND a1_ethnic.code = e.Actor1EthnicCode
LEFT JOIN codes a1_religion1 ON a1_religion1.kind = 'religion' AND a1_religion1.code = e.Actor1Religion1Code
LEFT JOIN codes a1_religion2 ON a1_religion2.kind = 'religion' AND a1_religion2.code = e.Actor1Religion2Code
LEFT JOIN codes a1_type1 ON a1_type1.kind = 'type' AND a1_type1.code = e.Actor1Type1Code
LEFT JOIN codes a1_type2 ON a1_type2.kind = 'type' AND a1_type2.code = e.Actor1Type2Code
LEFT JOIN codes a1_type3 ON a1_type3.kind = 'type' AND a1_type3.code = e.Actor1Type3Code
LEFT JOIN codes a2_country ON a2_country.kind = 'country' AND a2_country.code = e.Actor2CountryCode
LEFT JOIN codes a2_group ON a2_group.kind = 'knowngroup' AND a2_group.code = e.Actor2KnownGroupCode
LEFT JOIN codes a2_ethnic ON a2_ethnic.kind = 'ethnic' AND a2_ethnic.code = e.Actor2EthnicCode
LEFT JOIN codes a2_religion1 ON a2_religion1.kind = 'religion' AND a2_religion1.code = e.Actor2Religion1Code
LEFT JOIN codes a2_religion2 ON a2_religion2.kind = 'religion' AND a2_religion2.code = e.Actor2Religion2Code
LEFT JOIN codes a2_type1 ON a2_type1.kind = 'type' AND a2_type1.code = e.Actor2Type1Code
LEFT JOIN codes a2_type2 ON a2_type2.kind = 'type' AND a2_type2.code = e.Actor2Type2Code
LEFT JOIN codes a2_type3 ON a2_type3.kind = 'type' AND a2_type3.code = e.Actor2Type3Code
