"""Readers and writers of telemetry, registers and result tables."""
