"""Ingestion jobs for crawled listings and sales register records."""
