"""Readers and writers for declared tables, keyed logs, Kafka, replays and job-managed tables."""
