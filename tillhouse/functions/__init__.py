"""Column expressions shared by all jobs: money, keys, dates and times, and log fields."""
