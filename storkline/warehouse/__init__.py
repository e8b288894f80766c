"""Warehouse outputs for the birth register: star schema, staged exports and table loads."""
