"""Readers for stored tables, downloaded report files, reports on storage and SQL databases."""
