"""sources of rowmirror."""
