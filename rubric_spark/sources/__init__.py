"""Readers for deliveries and uploads, and storage for results."""
