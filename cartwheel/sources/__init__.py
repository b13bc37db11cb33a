"""Table loaders, text and CSV readers, sinks and raw log-line parsing."""
