"""Audits, repairs, tuning reports and models over a message log."""
