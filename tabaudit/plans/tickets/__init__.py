"""Audits of air-ticket tax record exports and their duplicate detection results."""
