"""Readers and writers: telemetry, fault records, CSV deliveries, stored tables, models and alerts."""
