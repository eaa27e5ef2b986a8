"""Readers and writers for warehouse tables, gzip deliveries, stored tables and scratch space."""
