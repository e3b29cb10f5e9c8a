"""operators of rowmirror."""
