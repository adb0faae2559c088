"""PII detection in text, using regex patterns and a semi-Markov CRF for the cases they miss."""
