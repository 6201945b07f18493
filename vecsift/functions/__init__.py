"""Column expressions (text, time, vectors) and text encoders."""
