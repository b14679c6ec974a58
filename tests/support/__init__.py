"""Brute-force reference implementations and edge-case tables for testing the library."""
