"""DataFrame-to-DataFrame operators over lines, records, observations and cells."""
