"""Sources and sinks: raw tables, rate-service payloads, mart writers."""
