"""Readers for warehouse tables, exported files and the operational database, all with explicit schemas."""
