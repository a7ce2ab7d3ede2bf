"""Readers and writers for input tables, store-managed tables and topics."""
