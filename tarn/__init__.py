"""A CSV data lake on Spark: keyed loads, table management, and trending-video and epidemic analytics."""
