"""Readers for the landed inputs: raw feed deliveries, HTTP answers, marks and run logs."""
