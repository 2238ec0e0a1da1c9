"""Readers and writers of every layer: snapshot tables, landing, cleansed and curated."""
