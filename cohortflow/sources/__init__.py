"""Typed readers for the raw student tables and their derived views."""
