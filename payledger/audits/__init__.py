"""Audits that reconcile stored state with its sources and check the ingestion service's health."""
