"""Word-frequency and link-graph analytics for large sites, built on PySpark."""
