"""Declared schemas, landed-feed readers and table stores."""
