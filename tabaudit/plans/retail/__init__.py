"""Retail sales pipelines: ingest workbooks, build consolidated tables and produce validated monthly deliveries."""
