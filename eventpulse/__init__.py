"""Spark jobs over a global log of news events.

The library reads the raw tab-separated feed, converts it to a typed columnar
event table, validates and decodes events against code dictionaries and builds,
for every country and day, month or year, the kinds of event that drew the most
articles with their average stability score and tone. It also keeps the keyed
serving store of those summaries (upsert, lookup, export) and runs data-quality
audits, percentiles and streaming refreshes, all as DataFrame plans that Spark
optimizes and distributes.
"""

__version__ = "0.1.0"
