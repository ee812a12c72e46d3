"""Sources and sinks: broker topic tables, raw tables, control tables and writers."""
