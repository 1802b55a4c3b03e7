"""Tests for the spintally library."""
