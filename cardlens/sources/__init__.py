"""Readers for the account tables and their decode records."""
