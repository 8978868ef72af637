"""Sources and sinks: table folders, the transaction topic, keyed JSON publishing and JDBC."""
