"""Readers for stored tables, raw play logs, text, catalog files and image folders."""
