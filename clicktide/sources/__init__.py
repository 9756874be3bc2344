"""Readers for the shop's tables, raw click files and message topics."""
