"""Text-corpus operators: filters, searches, joins and writers for preparing
large document collections as training data."""
