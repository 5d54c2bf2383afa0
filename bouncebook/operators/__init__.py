"""Relational building blocks the report needs beyond single DataFrame calls."""
