"""Sources and sinks for order data: tables, topics, landed files and SQL databases."""
