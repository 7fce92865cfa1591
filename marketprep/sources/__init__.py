"""Scans of landed tables and extraction of raw vendor payloads."""
