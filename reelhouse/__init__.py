"""reelhouse: batch analytics for a movie-viewing service and a book vendor, on Spark.

Raw deliveries (a session export, viewer and catalogue snapshots, nested vendor
JSON) are landed with their history, normalised into catalog tables by overwrite
or keyed upsert, and queried with built-in DataFrame and Spark SQL operations.
"""
