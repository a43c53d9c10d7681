"""Readers, validation with quarantine, and table storage."""
