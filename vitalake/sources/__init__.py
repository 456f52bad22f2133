"""Readers and ingest steps for the landing tables of a clinical-record platform."""
