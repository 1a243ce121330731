"""Structured Streaming jobs that keep a store up to date as files arrive.

Every job takes a streaming DataFrame and a store, starts the query and returns it. By default it processes
all available data and stops; with ``every="1 minute"`` it keeps running on that trigger interval. Progress
is checkpointed inside the store, so a restarted job resumes where it stopped.
"""
