"""Reading and writing tables: scans, sinks, snapshots, marks and landing records."""
