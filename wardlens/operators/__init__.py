"""Reusable DataFrame operators: latest version per key, cleansing, grouped statistics."""
