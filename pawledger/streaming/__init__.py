"""Streaming queries that incrementally update stored tables as feed files arrive.

Records can arrive days to months late and must still be counted, so no query uses a watermark:
results are independent of arrival order, batch boundaries and restarts. Each ``start_*`` function
processes the available data and stops, or keeps running if given a trigger ``interval``.
"""
