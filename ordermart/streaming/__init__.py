"""Structured Streaming jobs that keep mart tables current as source files arrive."""
