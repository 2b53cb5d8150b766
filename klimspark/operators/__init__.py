"""Reusable DataFrame operators over readings and stations."""
