"""Jobs over a folder of stored tables: one function per published result."""
