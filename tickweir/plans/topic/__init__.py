"""Topic jobs: wire format, retention, offsets and consumers."""
