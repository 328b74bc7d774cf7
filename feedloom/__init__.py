"""feedloom: news-feed analytics on Spark.

Feeds (RSS and Atom documents, pushed entries), fetched pages and the landing
table of past ingest runs are processed as DataFrames: publish dates are parsed
and localised, text is cleaned, pages are reduced to readable text, articles are
deduplicated, profiled, tokenised, chunked, classified and summarised.
"""

__version__ = "0.1.0"
