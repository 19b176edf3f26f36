"""Writers for tables, text files, databases and the console."""
