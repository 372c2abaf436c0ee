"""Platform event pipelines: event table loading, API enrichment and download tasks."""
