"""Readers and writers for case records, feed pages, subjects and model specs."""
