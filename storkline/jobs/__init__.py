"""Batch jobs that write the raw zone, the silver layer and the register tables."""
