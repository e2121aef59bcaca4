"""Readers for the landing tables and provider payloads, and table sinks."""
