"""Supplier performance, stock availability and forecast accuracy reports."""
