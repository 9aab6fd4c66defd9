"""Readers and writers: edge lists, vertex indexes, WAT archives, manifests, text sinks."""
