"""Jobs that analyze the message graph and linked accounts."""
