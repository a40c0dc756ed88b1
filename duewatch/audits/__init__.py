"""Audits of report coverage and source data quality."""
