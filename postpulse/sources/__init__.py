"""Table readers, document collections, CSV and JSON files."""
