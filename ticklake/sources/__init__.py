"""I/O layer: tables, lake layout and the message log."""
