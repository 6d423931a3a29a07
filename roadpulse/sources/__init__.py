"""Where readings come from and where results go: tables, topic, raw layer, sinks."""
