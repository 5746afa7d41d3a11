"""Readers and writers: saved API responses, the archive CSV, bulk-load exports, the warehouse."""
