"""Jobs: the model chain over the raw tables and the reports built on it."""
