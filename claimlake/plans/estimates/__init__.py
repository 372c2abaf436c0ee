"""Estimate events: the event table, enrichment tasks and download tasks."""
