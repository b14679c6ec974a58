"""Tests for the table and file sinks."""
