"""tessera: PySpark jobs for a retail data platform's ingestion, cleaning, enrichment,
aggregation and loading work.  See the README for the package layout."""
