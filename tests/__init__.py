"""Test suite for gridmarket."""
