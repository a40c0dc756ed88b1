"""Reporting metrics for exposure, message flow, carriers, errors and traffic."""
