"""Incrementally update warehouse tables from the loader's syncs, without a full rebuild."""
