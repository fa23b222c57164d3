"""Row-level column expressions that run as generated JVM code."""
