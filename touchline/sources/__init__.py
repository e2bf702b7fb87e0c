"""Table access, text decoding and text sinks."""
