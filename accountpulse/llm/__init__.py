"""Text operators for preparing training corpora: cleaning, de-duplication, scoring, encoding and archives."""
