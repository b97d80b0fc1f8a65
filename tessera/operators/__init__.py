"""DataFrame-to-DataFrame operators: cleaning, aggregation, joins, ordering, documents, logs, OCR tables."""
