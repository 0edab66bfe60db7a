"""Readers and writers of the input tables and the bronze, silver and gold layers."""
