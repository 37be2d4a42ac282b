"""Sources and sinks for landing files, the data lake, databases and topics."""
