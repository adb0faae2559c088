"""Retail ETL jobs that combine operators with each load's tables, rules and write order."""
