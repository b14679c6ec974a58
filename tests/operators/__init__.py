"""Operator tests, with a focus on data skew and hot keys."""
