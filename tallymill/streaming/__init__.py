"""A file stream runner and exactly-once micro-batch sinks."""
