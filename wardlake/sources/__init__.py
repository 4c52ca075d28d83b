"""Scans, sinks and catalog registration for the pipeline's layers."""
