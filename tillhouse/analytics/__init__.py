"""Profitability reports built on the sales fact tables."""
