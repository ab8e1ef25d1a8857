"""Streaming queries that update results as files arrive. No watermarks are used, so late rows are never dropped."""
