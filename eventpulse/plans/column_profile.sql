-- Reference SQL (DuckDB) for column_profile: rows, NULLs, blanks, distinct values and longest value of every column
SELECT 'GLOBALEVENTID' AS column_name, count(*) AS rows, count(*) - count(GLOBALEVENTID) AS nulls, count(*) FILTER (WHERE GLOBALEVENTID IS NOT NULL AND regexp_full_match(GLOBALEVENTID, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT GLOBALEVENTID) AS distinct_values, CAST(max(length(GLOBALEVENTID)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'SQLDATE' AS column_name, count(*) AS rows, count(*) - count(SQLDATE) AS nulls, count(*) FILTER (WHERE SQLDATE IS NOT NULL AND regexp_full_match(SQLDATE, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT SQLDATE) AS distinct_values, CAST(max(length(SQLDATE)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'MonthYear' AS column_name, count(*) AS rows, count(*) - count(MonthYear) AS nulls, count(*) FILTER (WHERE MonthYear IS NOT NULL AND regexp_full_match(MonthYear, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT MonthYear) AS distinct_values, CAST(max(length(MonthYear)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Year' AS column_name, count(*) AS rows, count(*) - count(Year) AS nulls, count(*) FILTER (WHERE Year IS NOT NULL AND regexp_full_match(Year, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Year) AS distinct_values, CAST(max(length(Year)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'FractionDate' AS column_name, count(*) AS rows, count(*) - count(FractionDate) AS nulls, count(*) FILTER (WHERE FractionDate IS NOT NULL AND regexp_full_match(FractionDate, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT FractionDate) AS distinct_values, CAST(max(length(FractionDate)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor1Code' AS column_name, count(*) AS rows, count(*) - count(Actor1Code) AS nulls, count(*) FILTER (WHERE Actor1Code IS NOT NULL AND regexp_full_match(Actor1Code, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor1Code) AS distinct_values, CAST(max(length(Actor1Code)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor1Name' AS column_name, count(*) AS rows, count(*) - count(Actor1Name) AS nulls, count(*) FILTER (WHERE Actor1Name IS NOT NULL AND regexp_full_match(Actor1Name, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor1Name) AS distinct_values, CAST(max(length(Actor1Name)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor1CountryCode' AS column_name, count(*) AS rows, count(*) - count(Actor1CountryCode) AS nulls, count(*) FILTER (WHERE Actor1CountryCode IS NOT NULL AND regexp_full_match(Actor1CountryCode, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor1CountryCode) AS distinct_values, CAST(max(length(Actor1CountryCode)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor1KnownGroupCode' AS column_name, count(*) AS rows, count(*) - count(Actor1KnownGroupCode) AS nulls, count(*) FILTER (WHERE Actor1KnownGroupCode IS NOT NULL AND regexp_full_match(Actor1KnownGroupCode, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor1KnownGroupCode) AS distinct_values, CAST(max(length(Actor1KnownGroupCode)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor1EthnicCode' AS column_name, count(*) AS rows, count(*) - count(Actor1EthnicCode) AS nulls, count(*) FILTER (WHERE Actor1EthnicCode IS NOT NULL AND regexp_full_match(Actor1EthnicCode, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor1EthnicCode) AS distinct_values, CAST(max(length(Actor1EthnicCode)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor1Religion1Code' AS column_name, count(*) AS rows, count(*) - count(Actor1Religion1Code) AS nulls, count(*) FILTER (WHERE Actor1Religion1Code IS NOT NULL AND regexp_full_match(Actor1Religion1Code, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor1Religion1Code) AS distinct_values, CAST(max(length(Actor1Religion1Code)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor1Religion2Code' AS column_name, count(*) AS rows, count(*) - count(Actor1Religion2Code) AS nulls, count(*) FILTER (WHERE Actor1Religion2Code IS NOT NULL AND regexp_full_match(Actor1Religion2Code, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor1Religion2Code) AS distinct_values, CAST(max(length(Actor1Religion2Code)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor1Type1Code' AS column_name, count(*) AS rows, count(*) - count(Actor1Type1Code) AS nulls, count(*) FILTER (WHERE Actor1Type1Code IS NOT NULL AND regexp_full_match(Actor1Type1Code, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor1Type1Code) AS distinct_values, CAST(max(length(Actor1Type1Code)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor1Type2Code' AS column_name, count(*) AS rows, count(*) - count(Actor1Type2Code) AS nulls, count(*) FILTER (WHERE Actor1Type2Code IS NOT NULL AND regexp_full_match(Actor1Type2Code, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor1Type2Code) AS distinct_values, CAST(max(length(Actor1Type2Code)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor1Type3Code' AS column_name, count(*) AS rows, count(*) - count(Actor1Type3Code) AS nulls, count(*) FILTER (WHERE Actor1Type3Code IS NOT NULL AND regexp_full_match(Actor1Type3Code, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor1Type3Code) AS distinct_values, CAST(max(length(Actor1Type3Code)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor2Code' AS column_name, count(*) AS rows, count(*) - count(Actor2Code) AS nulls, count(*) FILTER (WHERE Actor2Code IS NOT NULL AND regexp_full_match(Actor2Code, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor2Code) AS distinct_values, CAST(max(length(Actor2Code)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor2Name' AS column_name, count(*) AS rows, count(*) - count(Actor2Name) AS nulls, count(*) FILTER (WHERE Actor2Name IS NOT NULL AND regexp_full_match(Actor2Name, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor2Name) AS distinct_values, CAST(max(length(Actor2Name)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor2CountryCode' AS column_name, count(*) AS rows, count(*) - count(Actor2CountryCode) AS nulls, count(*) FILTER (WHERE Actor2CountryCode IS NOT NULL AND regexp_full_match(Actor2CountryCode, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor2CountryCode) AS distinct_values, CAST(max(length(Actor2CountryCode)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor2KnownGroupCode' AS column_name, count(*) AS rows, count(*) - count(Actor2KnownGroupCode) AS nulls, count(*) FILTER (WHERE Actor2KnownGroupCode IS NOT NULL AND regexp_full_match(Actor2KnownGroupCode, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor2KnownGroupCode) AS distinct_values, CAST(max(length(Actor2KnownGroupCode)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor2EthnicCode' AS column_name, count(*) AS rows, count(*) - count(Actor2EthnicCode) AS nulls, count(*) FILTER (WHERE Actor2EthnicCode IS NOT NULL AND regexp_full_match(Actor2EthnicCode, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor2EthnicCode) AS distinct_values, CAST(max(length(Actor2EthnicCode)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor2Religion1Code' AS column_name, count(*) AS rows, count(*) - count(Actor2Religion1Code) AS nulls, count(*) FILTER (WHERE Actor2Religion1Code IS NOT NULL AND regexp_full_match(Actor2Religion1Code, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor2Religion1Code) AS distinct_values, CAST(max(length(Actor2Religion1Code)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor2Religion2Code' AS column_name, count(*) AS rows, count(*) - count(Actor2Religion2Code) AS nulls, count(*) FILTER (WHERE Actor2Religion2Code IS NOT NULL AND regexp_full_match(Actor2Religion2Code, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor2Religion2Code) AS distinct_values, CAST(max(length(Actor2Religion2Code)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor2Type1Code' AS column_name, count(*) AS rows, count(*) - count(Actor2Type1Code) AS nulls, count(*) FILTER (WHERE Actor2Type1Code IS NOT NULL AND regexp_full_match(Actor2Type1Code, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor2Type1Code) AS distinct_values, CAST(max(length(Actor2Type1Code)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor2Type2Code' AS column_name, count(*) AS rows, count(*) - count(Actor2Type2Code) AS nulls, count(*) FILTER (WHERE Actor2Type2Code IS NOT NULL AND regexp_full_match(Actor2Type2Code, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor2Type2Code) AS distinct_values, CAST(max(length(Actor2Type2Code)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor2Type3Code' AS column_name, count(*) AS rows, count(*) - count(Actor2Type3Code) AS nulls, count(*) FILTER (WHERE Actor2Type3Code IS NOT NULL AND regexp_full_match(Actor2Type3Code, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor2Type3Code) AS distinct_values, CAST(max(length(Actor2Type3Code)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'IsRootEvent' AS column_name, count(*) AS rows, count(*) - count(IsRootEvent) AS nulls, count(*) FILTER (WHERE IsRootEvent IS NOT NULL AND regexp_full_match(IsRootEvent, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT IsRootEvent) AS distinct_values, CAST(max(length(IsRootEvent)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'EventCode' AS column_name, count(*) AS rows, count(*) - count(EventCode) AS nulls, count(*) FILTER (WHERE EventCode IS NOT NULL AND regexp_full_match(EventCode, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT EventCode) AS distinct_values, CAST(max(length(EventCode)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'EventBaseCode' AS column_name, count(*) AS rows, count(*) - count(EventBaseCode) AS nulls, count(*) FILTER (WHERE EventBaseCode IS NOT NULL AND regexp_full_match(EventBaseCode, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT EventBaseCode) AS distinct_values, CAST(max(length(EventBaseCode)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'EventRootCode' AS column_name, count(*) AS rows, count(*) - count(EventRootCode) AS nulls, count(*) FILTER (WHERE EventRootCode IS NOT NULL AND regexp_full_match(EventRootCode, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT EventRootCode) AS distinct_values, CAST(max(length(EventRootCode)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'QuadClass' AS column_name, count(*) AS rows, count(*) - count(QuadClass) AS nulls, count(*) FILTER (WHERE QuadClass IS NOT NULL AND regexp_full_match(QuadClass, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT QuadClass) AS distinct_values, CAST(max(length(QuadClass)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'GoldsteinScale' AS column_name, count(*) AS rows, count(*) - count(GoldsteinScale) AS nulls, count(*) FILTER (WHERE GoldsteinScale IS NOT NULL AND regexp_full_match(GoldsteinScale, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT GoldsteinScale) AS distinct_values, CAST(max(length(GoldsteinScale)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'NumMentions' AS column_name, count(*) AS rows, count(*) - count(NumMentions) AS nulls, count(*) FILTER (WHERE NumMentions IS NOT NULL AND regexp_full_match(NumMentions, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT NumMentions) AS distinct_values, CAST(max(length(NumMentions)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'NumSources' AS column_name, count(*) AS rows, count(*) - count(NumSources) AS nulls, count(*) FILTER (WHERE NumSources IS NOT NULL AND regexp_full_match(NumSources, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT NumSources) AS distinct_values, CAST(max(length(NumSources)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'NumArticles' AS column_name, count(*) AS rows, count(*) - count(NumArticles) AS nulls, count(*) FILTER (WHERE NumArticles IS NOT NULL AND regexp_full_match(NumArticles, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT NumArticles) AS distinct_values, CAST(max(length(NumArticles)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'AvgTone' AS column_name, count(*) AS rows, count(*) - count(AvgTone) AS nulls, count(*) FILTER (WHERE AvgTone IS NOT NULL AND regexp_full_match(AvgTone, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT AvgTone) AS distinct_values, CAST(max(length(AvgTone)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor1Geo_Type' AS column_name, count(*) AS rows, count(*) - count(Actor1Geo_Type) AS nulls, count(*) FILTER (WHERE Actor1Geo_Type IS NOT NULL AND regexp_full_match(Actor1Geo_Type, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor1Geo_Type) AS distinct_values, CAST(max(length(Actor1Geo_Type)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor1Geo_FullName' AS column_name, count(*) AS rows, count(*) - count(Actor1Geo_FullName) AS nulls, count(*) FILTER (WHERE Actor1Geo_FullName IS NOT NULL AND regexp_full_match(Actor1Geo_FullName, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor1Geo_FullName) AS distinct_values, CAST(max(length(Actor1Geo_FullName)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor1Geo_CountryCode' AS column_name, count(*) AS rows, count(*) - count(Actor1Geo_CountryCode) AS nulls, count(*) FILTER (WHERE Actor1Geo_CountryCode IS NOT NULL AND regexp_full_match(Actor1Geo_CountryCode, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor1Geo_CountryCode) AS distinct_values, CAST(max(length(Actor1Geo_CountryCode)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor1Geo_ADM1Code' AS column_name, count(*) AS rows, count(*) - count(Actor1Geo_ADM1Code) AS nulls, count(*) FILTER (WHERE Actor1Geo_ADM1Code IS NOT NULL AND regexp_full_match(Actor1Geo_ADM1Code, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor1Geo_ADM1Code) AS distinct_values, CAST(max(length(Actor1Geo_ADM1Code)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor1Geo_Lat' AS column_name, count(*) AS rows, count(*) - count(Actor1Geo_Lat) AS nulls, count(*) FILTER (WHERE Actor1Geo_Lat IS NOT NULL AND regexp_full_match(Actor1Geo_Lat, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor1Geo_Lat) AS distinct_values, CAST(max(length(Actor1Geo_Lat)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor1Geo_Long' AS column_name, count(*) AS rows, count(*) - count(Actor1Geo_Long) AS nulls, count(*) FILTER (WHERE Actor1Geo_Long IS NOT NULL AND regexp_full_match(Actor1Geo_Long, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor1Geo_Long) AS distinct_values, CAST(max(length(Actor1Geo_Long)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor1Geo_FeatureID' AS column_name, count(*) AS rows, count(*) - count(Actor1Geo_FeatureID) AS nulls, count(*) FILTER (WHERE Actor1Geo_FeatureID IS NOT NULL AND regexp_full_match(Actor1Geo_FeatureID, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor1Geo_FeatureID) AS distinct_values, CAST(max(length(Actor1Geo_FeatureID)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor2Geo_Type' AS column_name, count(*) AS rows, count(*) - count(Actor2Geo_Type) AS nulls, count(*) FILTER (WHERE Actor2Geo_Type IS NOT NULL AND regexp_full_match(Actor2Geo_Type, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor2Geo_Type) AS distinct_values, CAST(max(length(Actor2Geo_Type)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor2Geo_FullName' AS column_name, count(*) AS rows, count(*) - count(Actor2Geo_FullName) AS nulls, count(*) FILTER (WHERE Actor2Geo_FullName IS NOT NULL AND regexp_full_match(Actor2Geo_FullName, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor2Geo_FullName) AS distinct_values, CAST(max(length(Actor2Geo_FullName)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor2Geo_CountryCode' AS column_name, count(*) AS rows, count(*) - count(Actor2Geo_CountryCode) AS nulls, count(*) FILTER (WHERE Actor2Geo_CountryCode IS NOT NULL AND regexp_full_match(Actor2Geo_CountryCode, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor2Geo_CountryCode) AS distinct_values, CAST(max(length(Actor2Geo_CountryCode)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor2Geo_ADM1Code' AS column_name, count(*) AS rows, count(*) - count(Actor2Geo_ADM1Code) AS nulls, count(*) FILTER (WHERE Actor2Geo_ADM1Code IS NOT NULL AND regexp_full_match(Actor2Geo_ADM1Code, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor2Geo_ADM1Code) AS distinct_values, CAST(max(length(Actor2Geo_ADM1Code)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor2Geo_Lat' AS column_name, count(*) AS rows, count(*) - count(Actor2Geo_Lat) AS nulls, count(*) FILTER (WHERE Actor2Geo_Lat IS NOT NULL AND regexp_full_match(Actor2Geo_Lat, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor2Geo_Lat) AS distinct_values, CAST(max(length(Actor2Geo_Lat)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor2Geo_Long' AS column_name, count(*) AS rows, count(*) - count(Actor2Geo_Long) AS nulls, count(*) FILTER (WHERE Actor2Geo_Long IS NOT NULL AND regexp_full_match(Actor2Geo_Long, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor2Geo_Long) AS distinct_values, CAST(max(length(Actor2Geo_Long)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'Actor2Geo_FeatureID' AS column_name, count(*) AS rows, count(*) - count(Actor2Geo_FeatureID) AS nulls, count(*) FILTER (WHERE Actor2Geo_FeatureID IS NOT NULL AND regexp_full_match(Actor2Geo_FeatureID, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT Actor2Geo_FeatureID) AS distinct_values, CAST(max(length(Actor2Geo_FeatureID)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'ActionGeo_Type' AS column_name, count(*) AS rows, count(*) - count(ActionGeo_Type) AS nulls, count(*) FILTER (WHERE ActionGeo_Type IS NOT NULL AND regexp_full_match(ActionGeo_Type, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT ActionGeo_Type) AS distinct_values, CAST(max(length(ActionGeo_Type)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'ActionGeo_FullName' AS column_name, count(*) AS rows, count(*) - count(ActionGeo_FullName) AS nulls, count(*) FILTER (WHERE ActionGeo_FullName IS NOT NULL AND regexp_full_match(ActionGeo_FullName, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT ActionGeo_FullName) AS distinct_values, CAST(max(length(ActionGeo_FullName)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'ActionGeo_CountryCode' AS column_name, count(*) AS rows, count(*) - count(ActionGeo_CountryCode) AS nulls, count(*) FILTER (WHERE ActionGeo_CountryCode IS NOT NULL AND regexp_full_match(ActionGeo_CountryCode, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT ActionGeo_CountryCode) AS distinct_values, CAST(max(length(ActionGeo_CountryCode)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'ActionGeo_ADM1Code' AS column_name, count(*) AS rows, count(*) - count(ActionGeo_ADM1Code) AS nulls, count(*) FILTER (WHERE ActionGeo_ADM1Code IS NOT NULL AND regexp_full_match(ActionGeo_ADM1Code, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT ActionGeo_ADM1Code) AS distinct_values, CAST(max(length(ActionGeo_ADM1Code)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'ActionGeo_Lat' AS column_name, count(*) AS rows, count(*) - count(ActionGeo_Lat) AS nulls, count(*) FILTER (WHERE ActionGeo_Lat IS NOT NULL AND regexp_full_match(ActionGeo_Lat, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT ActionGeo_Lat) AS distinct_values, CAST(max(length(ActionGeo_Lat)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'ActionGeo_Long' AS column_name, count(*) AS rows, count(*) - count(ActionGeo_Long) AS nulls, count(*) FILTER (WHERE ActionGeo_Long IS NOT NULL AND regexp_full_match(ActionGeo_Long, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT ActionGeo_Long) AS distinct_values, CAST(max(length(ActionGeo_Long)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'ActionGeo_FeatureID' AS column_name, count(*) AS rows, count(*) - count(ActionGeo_FeatureID) AS nulls, count(*) FILTER (WHERE ActionGeo_FeatureID IS NOT NULL AND regexp_full_match(ActionGeo_FeatureID, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT ActionGeo_FeatureID) AS distinct_values, CAST(max(length(ActionGeo_FeatureID)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'DATEADDED' AS column_name, count(*) AS rows, count(*) - count(DATEADDED) AS nulls, count(*) FILTER (WHERE DATEADDED IS NOT NULL AND regexp_full_match(DATEADDED, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT DATEADDED) AS distinct_values, CAST(max(length(DATEADDED)) AS INTEGER) AS max_length FROM news_events
UNION ALL
SELECT 'SOURCEURL' AS column_name, count(*) AS rows, count(*) - count(SOURCEURL) AS nulls, count(*) FILTER (WHERE SOURCEURL IS NOT NULL AND regexp_full_match(SOURCEURL, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT SOURCEURL) AS distinct_values, CAST(max(length(SOURCEURL)) AS INTEGER) AS max_length FROM news_events
