"""Composed loads: warehouse tables, keyword-day loads, backfills and checks."""
