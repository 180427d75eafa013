"""Incremental and streaming maintenance of reports while records arrive."""
