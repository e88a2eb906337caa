"""Report and table writers that are safe to rerun or interrupt. They never delete files."""
