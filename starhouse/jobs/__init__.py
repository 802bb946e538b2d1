"""Batch jobs that write data: bronze, silver and gold loads, incremental merges, and the export."""
