"""Reporting datasets and the reports that read them."""
