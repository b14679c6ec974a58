"""Tests for the geometry functions."""
