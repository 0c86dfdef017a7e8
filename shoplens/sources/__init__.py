"""Readers for raw invoice lines and the stored state tables."""
