"""Paginated JSON API ingestion: fetch, archive, scan and decode pages into typed records."""
