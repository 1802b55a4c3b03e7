"""End-to-end batch jobs that validate and transform input, load tables and archive files."""
