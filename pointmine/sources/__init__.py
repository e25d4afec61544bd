"""Table readers with declared schemas, and parsers of raw landed text."""
