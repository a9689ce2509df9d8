"""Readers and writers for feeds, landing folders, workbooks, CSV files, HTML pages and stored outputs."""
