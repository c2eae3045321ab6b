"""Fixed-schema sources and sinks of the telemetry tables."""
