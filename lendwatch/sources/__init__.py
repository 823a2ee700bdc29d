"""Raw feed readers, and the tables and directories that the jobs write to."""
