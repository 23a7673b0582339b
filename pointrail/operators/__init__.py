"""DataFrame-to-DataFrame operators, shared by the batch queries and the streaming jobs."""
