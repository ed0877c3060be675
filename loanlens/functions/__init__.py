"""Column-level building blocks: dates, segments, versions and exact decimals."""
