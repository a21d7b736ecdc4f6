"""Data sources and sinks: tables, file directories, versioned datasets and vector collections."""
