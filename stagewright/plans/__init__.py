"""The batch jobs, by subject. Each is a function of a session and a warehouse folder."""
