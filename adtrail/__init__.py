"""adtrail: ad impression and click attribution over search and click logs, on Spark.

Search log lines carry a JSON list of the ads shown; click lines name the ad that was
clicked.  The library decodes the separated wire format, expands every search into one
impression per ad, attaches the matching clicks and reports on the result, in batch over
whole log sets and in Structured Streaming over message topics and file streams.  Every
operator is a DataFrame -> DataFrame function built from Spark's own expressions, so the
same code runs on a laptop and on a cluster.
"""

__all__ = ["layout"]
