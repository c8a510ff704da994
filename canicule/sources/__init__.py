"""Readers and writers: stored tables, text files, delivery archives, the
fixed-width parser, report sinks and the shared work folders jobs write to."""
