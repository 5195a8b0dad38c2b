"""Structured Streaming jobs that keep stored tables up to date as pages, rows and files arrive.

Crawler data can be redelivered or arrive weeks late, and no such row may be lost, so these jobs set no
watermark. Their results are independent of micro-batch boundaries and arrival order, and a restart neither
loses nor duplicates data.
"""
