"""Generic DataFrame operators with no invoice-specific logic.

All operators remain exact and distributed under heavy key skew.
"""
