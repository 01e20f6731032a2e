"""Daily report tables, digests and chart data, and the jobs that publish them."""
