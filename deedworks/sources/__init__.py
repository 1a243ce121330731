"""Readers and writers for deal files, exported tables, the versioned store and shared scratch space."""
