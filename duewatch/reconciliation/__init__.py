"""Reconcile invoices and their messages into classified issues with review and accounting data."""
