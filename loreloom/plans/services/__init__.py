"""Service operations: call records, result caching, telemetry and logs."""
