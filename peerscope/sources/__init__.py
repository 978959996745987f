"""Readers for tables, message topics and files written by devices and pollers."""
