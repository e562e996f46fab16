"""Composite plans: loading deliveries, the calendar, integrity rules and the analyses."""
