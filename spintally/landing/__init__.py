"""Validation and parsing of raw deliveries, represented as one row per landed file."""
