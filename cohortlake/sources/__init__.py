"""Sources and sinks: Bronze tables, NDJSON resource lines and the layered lakehouse."""
