"""Readers and writers: warehouse tables, landed files, staging loads, services."""
