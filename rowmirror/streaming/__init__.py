"""streaming of rowmirror."""
