"""Data quality checks that flag potentially misleading report results before they are used."""
