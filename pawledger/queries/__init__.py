"""Entry points for every job and analysis. Each takes a session and a data directory and returns a DataFrame.

The data directory contains the tables defined in ``pawledger.sources.tables``. Queries that write
output use their own scratch store and return the written data. To persist the output, call the job
in ``pawledger.jobs`` or ``pawledger.streaming`` with your own store.
"""
