"""Sources and sinks: corpus tables, text folders and stored weight lines."""
