"""The sales feed: extraction, staging, quality checks and reports."""
