"""Readers and writers for feeds, CSV folders, warehouse tables and scratch storage."""
