"""Readers for the network's tables and raw feeds, and writers for reports."""
