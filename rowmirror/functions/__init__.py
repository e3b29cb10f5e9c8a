"""functions of rowmirror."""
