"""Column expressions and id generation shared by all jobs."""
