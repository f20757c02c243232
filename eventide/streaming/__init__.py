"""Structured Streaming: running queries, stateful processors and replays."""
