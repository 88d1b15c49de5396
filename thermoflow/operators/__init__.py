"""DataFrame-to-DataFrame operators over readings, messages and text lines."""
