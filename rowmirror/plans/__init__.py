"""plans of rowmirror."""
