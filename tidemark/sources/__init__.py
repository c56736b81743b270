"""Sources and sinks: landing tables, topic records, database import and export."""
