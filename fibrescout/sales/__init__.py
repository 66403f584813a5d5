"""Call lists, totals and benchmarks for the sales force."""
