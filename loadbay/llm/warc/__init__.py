"""Web archives in the WARC format (ISO 28500): writing, reading and assembling captures."""
