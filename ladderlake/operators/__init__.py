"""DataFrame-to-DataFrame operators over ladder snapshots, responses and lookups."""
