"""Readers and writers for landed files: feeds, the company export, vendor downloads and records."""
