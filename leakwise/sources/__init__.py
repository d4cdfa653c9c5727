"""Readers, bronze loads and exports."""
