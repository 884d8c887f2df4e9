"""Spend analysis by supplier and period, and supplier performance metrics."""
