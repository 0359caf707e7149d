"""Reports for analysts and support operations, built from the gold table and the messages."""
