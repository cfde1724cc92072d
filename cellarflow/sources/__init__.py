"""Where data comes from: raw tables, the raw-area listing and delimited export files."""
